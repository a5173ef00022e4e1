"""The weather history without superseded rows, divided by load date; and its repair batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliocast.constants import WEATHER_PARAMS
from heliocast.operators.common import keep_latest
from heliocast.sources.tables import LOAD_DATE

# Files that one load date is spread over at most.
FILES_PER_DATE = 8


def compacted(weather: DataFrame) -> DataFrame:
    """One row per site, hour and load time: that of the latest batch.

    Versions of different load times stay, so past runs can be repeated.
    """
    rows = keep_latest(weather, ["gtp", "datetime_msc", "loadtime"], [F.col("ingest_seq").desc()])
    return rows.withColumn(LOAD_DATE, F.to_date("loadtime"))


def write_by_load_date(rows: DataFrame, path: str) -> None:
    """Write a folder for each load date, each by a few tasks."""
    (rows.repartition(LOAD_DATE, F.pmod(F.hash("gtp"), F.lit(FILES_PER_DATE)))
         .sortWithinPartitions(LOAD_DATE, "gtp", "datetime_msc").write.partitionBy(LOAD_DATE).parquet(path))


def fingerprint(rows: DataFrame) -> tuple:
    """Row count and two sums over row hashes: equal for equal rows in any order."""
    names = sorted(rows.columns)
    hashes = (F.xxhash64(*names), F.xxhash64(F.lit(1), *names))
    return tuple(rows.agg(F.count(F.lit(1)), *(F.sum(h.cast("decimal(20,0)")) for h in hashes)).first())


def load_summary(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Per load date the stored rows, those of the compacted history, and those that are still current."""
    before = stored.groupBy(F.to_date("loadtime").alias(LOAD_DATE)).agg(F.count(F.lit(1)).alias("rows_before"))
    after = history.groupBy(LOAD_DATE).agg(F.count(F.lit(1)).alias("rows_after"))
    latest = history.groupBy("gtp", "datetime_msc").agg(F.max("loadtime").alias("loadtime"))
    current = latest.groupBy(F.to_date("loadtime").alias(LOAD_DATE)).agg(F.count(F.lit(1)).alias("current_rows"))
    return (before.join(after, LOAD_DATE, "left").join(current, LOAD_DATE, "left")
                  .select(LOAD_DATE, "rows_before", "rows_after", F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows")))


BATCH_HOUR = ["ingest_seq", "gtp", "datetime_msc"]


def matched_batches(stored: DataFrame, redone: DataFrame, params: tuple[str, ...] = WEATHER_PARAMS) -> DataFrame:
    """Each site-hour of some batches once: its latest stored row, its redone row, and how they compare.

    ``copies`` counts its stored rows.  ``status`` is added, kept (stored only),
    unchanged or changed; null differs from 0, NaN equals NaN.
    """
    row = F.struct("loadtime", *params)
    hour = Window.partitionBy(*BATCH_HOUR)
    old = (stored.withColumn("copies", F.count(F.lit(1)).over(hour))
                 .withColumn("_rank", F.row_number().over(hour.orderBy(F.col("loadtime").desc())))
                 .where(F.col("_rank") == 1).select(*BATCH_HOUR, "copies", row.alias("old")))
    both = old.join(redone.select(*BATCH_HOUR, row.alias("new")), BATCH_HOUR, "full_outer")
    return both.withColumn("status", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept")
                                      .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed"))


def repaired_rows(matched: DataFrame) -> DataFrame:
    """The rows of a repaired history: redone where there are any, else as stored."""
    return matched.select(*BATCH_HOUR, F.coalesce("new", "old").alias("_row")).select(*BATCH_HOUR, "_row.*")


def repair_summary(matched: DataFrame) -> DataFrame:
    """Per batch and site, the site-hours of each status and the surplus stored rows."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("added", "changed", "unchanged", "kept")]
    return matched.groupBy("ingest_seq", "gtp").agg(*counts, F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("removed"))
