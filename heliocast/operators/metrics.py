"""Fit quality of predictions against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str,
                       group: list[str] | None = None) -> DataFrame:
    """Count, RMSE and R² per group (or overall), in one aggregation.

    R² is 1 - SSE / SST about the group's mean label, NULL when SST is 0.
    SST is n times the population variance, which Spark accumulates with a
    numerically stable central-moment update in the same single pass.
    """
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum((y - p) * (y - p)).alias("_sse"),
            F.var_pop(y).alias("_var")]
    agg = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    n = F.col("n")
    sst = F.col("_var") * n
    return agg.select(*(group or []), "n",
                      F.sqrt(F.col("_sse") / n).alias("rmse"),
                      F.when(sst != F.lit(0.0), F.lit(1.0) - F.col("_sse") / sst).alias("r2"))
