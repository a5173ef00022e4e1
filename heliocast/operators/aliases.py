"""Ordered copy rules between sites ("aliases").

Rules apply in ascending ``rule_no``; the rows of one rule act together.  A
rule gives each target what its source carries at that point, if anything: its
own data, or what an earlier rule gave it.  So A->B then B->C gives C the data
of A, B->C then A->B leaves C with that of B, and later rules override earlier
ones.

Which data a target ends up with depends on who has any, but the order of
preference does not: first whatever the source of its last rule would carry
just before that rule, then that of the rule before, and at last its own.  The
rule table alone therefore gives each target an ordered list of donors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.operators.common import bounded_broadcast, keep_latest

OWN = -1
# Each step goes from a site to the sources of its rules before the last one
# taken.  The numbers of the rules taken, ended by -1 for own data, sort donors.
_DONORS = """
WITH RECURSIVE step(site, donor, before, taken) MAX RECURSION LEVEL {levels} AS (
    SELECT DISTINCT target_gtp, target_gtp, CAST(NULL AS INT), CAST(array() AS ARRAY<INT>) FROM {rules}
    UNION ALL
    SELECT s.site, r.source_gtp, r.rule_no, concat(s.taken, array(r.rule_no))
    FROM step s JOIN {rules} r ON r.target_gtp = s.donor AND (s.before IS NULL OR r.rule_no < s.before)
)
SELECT donor, site, max(concat(taken, array(-1))) AS preference FROM step GROUP BY donor, site
"""


def donor_lists(rules: DataFrame) -> DataFrame:
    """``(donor, site, preference)``: whose data each rule target takes, the greatest preference first."""
    rules = rules.select(F.col("rule_no").cast("int").alias("rule_no"), "source_gtp", "target_gtp").distinct()
    levels = rules.select("rule_no").distinct().count() + 1
    return rules.sparkSession.sql(_DONORS, rules=rules, levels=levels)


def carried_rows(own: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """The row that each site finally carries per ``keys``, from the sites' ``own`` rows.

    Adds ``origin``, the site that the row comes from, and ``rule_no``, the rule
    that set it (-1 for own data).  The list of donors is small, so this is one
    join without a shuffle and one choice per site and key.
    """
    targets = donor_lists(rules).groupBy(F.col("donor").alias("gtp")).agg(
        F.collect_list(F.struct("site", "preference")).alias("_targets"))
    itself = F.array(F.struct(F.col("gtp").alias("site"), F.array(F.lit(OWN)).alias("preference")))
    copies = (own.join(bounded_broadcast(targets), "gtp", "left")
                 .withColumn("_to", F.explode(F.when(F.col("_targets").isNull(), itself).otherwise(F.concat("_targets", itself))))
                 .withColumn("origin", F.col("gtp")).withColumn("gtp", F.col("_to.site")))
    kept = keep_latest(copies, ["gtp", *keys], [F.col("_to.preference").desc()])
    return kept.withColumn("rule_no", F.col("_to.preference")[0]).drop("_targets", "_to")


def alias_resolution(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Which site's own weather each rule target finally carries."""
    final = carried_rows(stations.select("gtp").distinct(), rules, [])
    return (final.where(F.col("rule_no") != F.lit(OWN))
                 .select(F.col("gtp").alias("target_gtp"), F.col("origin").alias("origin_gtp"), F.col("rule_no").cast("int").alias("rule_no")))
