"""Generic operators: latest version per key, size-checked broadcast, audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.sources.sinks import materialize

# Largest dimension, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The whole last row per key under ``order_by`` (descending columns).

    Written as ``row_number() = 1`` so the optimizer inserts a per-partition
    group limit before the shuffle: only each task's current winner per key
    crosses the network, which matters when a key has many versions.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def run_column(df: DataFrame) -> list[str]:
    """The number of the ingest run, if ``df`` holds several runs that stay apart."""
    return [c for c in df.columns if c == "ingest_seq"]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    The frame is materialised once in the checkpoint folder, so the check
    and the join read the same computed rows and nothing upstream (a peak
    aggregation, say) runs twice.  Above the bound the materialised frame is
    returned unmarked and the join falls back to a shuffle join, where
    adaptive execution still picks the physical strategy from real sizes.
    """
    small = materialize(df)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def row_and_site_counts(df: DataFrame, site_col: str = "gtp") -> DataFrame:
    """One row: rows in ``df`` and distinct sites among them.

    Counting distinct sites replaces estimating them as rows per site-day.
    """
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.countDistinct(site_col).alias("site_count"))
