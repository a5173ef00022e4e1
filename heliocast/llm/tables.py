"""The stored corpus tables, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.session import fresh_path, ship_package


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; the session's Python workers get the library, which most jobs over it run there."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored with a number for every row, and that column's name.

    It is stored because the numbers could differ each time ``df`` is computed.
    """
    row = unused_name(df, "row")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def stored(df: DataFrame, kind: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written as a Parquet table in the shared work folder and read again.

    For results that are large or read in parts; it cuts their lineage too.
    Tasks hold thousands of rows at a time while they write and read; where rows
    take megabytes each, ``rows_at_once`` sets a lower number.
    """
    path = fresh_path(df.sparkSession, kind)
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
