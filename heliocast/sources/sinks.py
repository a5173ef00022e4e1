"""Append-only Parquet sinks.

The forecast and weather tables are append-only: a rerun appends again and
readers keep the latest version per key.  A job first materialises what it
is about to append (``checkpoint`` in the shared checkpoint folder), so the
rows written and the rows returned are the same rows and nothing upstream,
such as a model fit, runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliocast.session import work_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds anything besides markers and hidden files."""
    fs, place = _file_system(spark, path)
    return fs.exists(place) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(place))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write has ended."""
    fs, place = _file_system(spark, path)
    if not fs.exists(place):
        return []
    done = spark._jvm.org.apache.hadoop.fs.Path
    return [f.getPath().getName() for f in fs.listStatus(place) if fs.exists(done(f.getPath(), "_SUCCESS"))]


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one file instead of a folder."""
    fs, place = _file_system(spark, path)
    return fs.getFileStatus(place).isFile()


def append_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> None:
    """Append rows to a Parquet table folder, sorted within each file."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("append").parquet(path)
