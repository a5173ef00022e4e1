"""A Parquet table that a stream writes batch by batch, merged now and then so that reads stay small.

A batch goes to ``batch_id=<n>``, which a replay overwrites.  Every
``MERGE_EVERY`` batches all rows up to the latest are merged into one copy,
``_merged/upto=<n>``.  Readers take the newest whole copy and the batches after
it, so older folders may be expired by the cluster at any time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.sources.sinks import finished_folders, is_single_file

MERGE_EVERY = 50


def write_batch(df: DataFrame, table_path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                merge_every: int = MERGE_EVERY) -> None:
    """Write one batch's rows; a replay of the same batch replaces them.

    ``merge`` makes one row per key of rows that have a ``batch_id``.  It has to
    give the same result whether it sees the batches or a merged copy of some.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    merged = _numbers(spark, f"{table_path}/_merged", "upto")
    if batch_id - max(merged, default=-1) >= merge_every:
        rows = merge(read_batches(spark, table_path))
        rows.drop("batch_id").write.mode("overwrite").parquet(f"{table_path}/_merged/upto={batch_id}")


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    found = (re.fullmatch(rf"{name}=(\d+)", x) for x in finished_folders(spark, folder))
    return sorted(int(x[1]) for x in found if x)


def read_batches(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Rows of the newest merged copy and of all later batches, with their ``batch_id``; None before the first batch."""
    upto = max(_numbers(spark, f"{table_path}/_merged", "upto"), default=-1)
    later = [f"{table_path}/batch_id={n}" for n in _numbers(spark, table_path, "batch_id") if n > upto]
    rows = None
    if upto >= 0:
        rows = spark.read.parquet(f"{table_path}/_merged/upto={upto}").withColumn("batch_id", F.lit(upto).cast("bigint"))
    if later:
        new = spark.read.option("basePath", table_path).parquet(*later).withColumn("batch_id", F.col("batch_id").cast("bigint"))
        rows = rows.unionByName(new) if rows is not None else new
    return rows


def stream_source(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """Folder to watch and file filter for a table stored as a folder or one file.

    A file source watches folders; a table written as a single Parquet file
    is watched through its parent folder, filtered to that file name.
    """
    path = table_path.rstrip("/")
    if is_single_file(spark, path):
        parent, _, name = path.rpartition("/")
        return parent, name
    return path, None
