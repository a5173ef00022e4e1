"""Early-stopped boosting over thousands of rounds: laws of the curve, and the model it keeps."""

import math

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from heliocast.operators import model as ML
from heliocast.plans import model as PM


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows in three partitions whose label follows two of three features."""
    rows = spark.range(0, 3000, 1, 3).select(F.col("id").alias("gtp"), F.lit(0).alias("datetime_msc"), F.rand(1).alias("a"),
                                             F.when(F.col("id") % 7 > 0, F.rand(2)).alias("b"), F.rand(3).alias("c"))
    rows = rows.withColumn("label", 100 * F.col("a") * F.coalesce("b", F.lit(2.0)) + F.randn(4))
    return ML.holdout_split(ML.assemble(rows, ("a", "b", "c")), 3).cache()


def test_default_limits_end_by_patience(spark):
    """A fit with the default 10,000 rounds ends within a minute or so, although every round needs the one before."""
    rows = PM.fit_early_stopped(spark, data_dir("sf0.01")).orderBy("round_no").collect()
    best = [r.round_no for r in rows if r.best]
    assert [r.round_no for r in rows] == list(range(1, len(rows) + 1))
    assert len(best) == 1 and len(rows) == min(best[0] + 200, 10_000)
    assert rows[best[0] - 1].valid_rmse == min(r.valid_rmse for r in rows)
