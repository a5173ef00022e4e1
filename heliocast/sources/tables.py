"""Declared schemas and readers of the job's input tables.

Every table is read with its declared schema and then narrowed to the
columns a job needs, so Parquet scans prune columns and receive pushed
filters.  A table folder holds one ``<name>.parquet`` dataset per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliocast.constants import WEATHER_PARAMS

_NTZ = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        T.StructField("geo_id", T.LongType()),
        T.StructField("gtp", T.StringType()),
    ]),
    "site_aliases": T.StructType([
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("source_gtp", T.StringType()),
        T.StructField("target_gtp", T.StringType()),
    ]),
    "weather_payloads": T.StructType([
        T.StructField("geo_id", T.LongType()),
        T.StructField("fetched_at", _NTZ),
        T.StructField("body", T.StringType()),
    ]),
    "archived_payloads": T.StructType([
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("geo_id", T.LongType()),
        T.StructField("fetched_at", _NTZ),
        T.StructField("body", T.StringType()),
    ]),
    "weather": T.StructType(
        [
            T.StructField("gtp", T.StringType()),
            T.StructField("datetime_msc", _NTZ),
            T.StructField("loadtime", _NTZ),
            T.StructField("ingest_seq", T.LongType()),
        ]
        + [T.StructField(p, T.DoubleType()) for p in WEATHER_PARAMS]
    ),
    "sites": T.StructType([
        T.StructField("gtp", T.StringType()),
        T.StructField("def_power", T.DoubleType()),
    ]),
    "points": T.StructType([
        T.StructField("ID_Point", T.LongType()),
        T.StructField("PointName", T.StringType()),
    ]),
    "point_params": T.StructType([
        T.StructField("ID_PP", T.LongType()),
        T.StructField("ID_Point", T.LongType()),
        T.StructField("ID_Param", T.IntegerType()),
    ]),
    "point_mains": T.StructType([
        T.StructField("ID_PP", T.LongType()),
        T.StructField("DT", _NTZ),
        T.StructField("Val", T.DoubleType()),
    ]),
}


# Where a table lives inside its folder; ``{name}`` is the table name.
DEFAULT_LAYOUT = "{name}.parquet"


def table_path(tables_dir: str, name: str, layout: str = DEFAULT_LAYOUT) -> str:
    return f"{tables_dir.rstrip('/')}/{layout.format(name=name)}"


def read_table(spark: SparkSession, tables_dir: str | list[str], name: str,
               layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Read one table with its declared schema.

    ``tables_dir`` may be a list of folders; the table is then the union of
    the datasets of that name in each (a read-only base plus appended
    batches, for example).  ``layout`` names the dataset inside a folder,
    ``{name}.parquet`` by default (a file or a folder of Parquet files).
    """
    dirs = [tables_dir] if isinstance(tables_dir, str) else list(tables_dir)
    paths = [table_path(d, name, layout) for d in dirs]
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


# Column by which a compacted weather history is divided into folders.
LOAD_DATE = "load_date"
# Time column that says when a row became known, per append-only table.
KNOWN_AT = {"weather": "loadtime", "point_mains": "DT", "weather_payloads": "fetched_at", "archived_payloads": "fetched_at"}


class Tables:
    """The job's tables under one folder, with optional extra history paths.

    ``weather_extra`` lists folders of weather batches appended by earlier
    ingests; they are read together with the stored history, and so are
    ``new_weather``, rows that are not stored yet.  ``weather_path`` names a
    history divided by load date (see ``plans.history``) that replaces the
    stored one.  ``as_of`` shows the append-only tables as they stood just
    before that instant (forecasts loaded, readings taken, responses fetched
    until then), for runs of past days.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 weather_extra: list[str] | None = None, as_of=None,
                 layout: str = DEFAULT_LAYOUT, weather_path: str | None = None,
                 new_weather: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.weather_extra = list(weather_extra or [])
        self.as_of = as_of
        self.layout = layout
        self.weather_path = weather_path
        self.new_weather = new_weather

    def at(self, as_of) -> Tables:
        """The same tables as they stood just before ``as_of``."""
        return Tables(self.spark, self.tables_dir, self.weather_extra, as_of, self.layout, self.weather_path, self.new_weather)

    def _known(self, name: str, df: DataFrame) -> DataFrame:
        if self.as_of is None or name not in KNOWN_AT:
            return df
        return df.where(F.col(KNOWN_AT[name]) < F.lit(self.as_of.isoformat(sep=" ")).cast("timestamp_ntz"))

    def read(self, name: str) -> DataFrame:
        return self._known(name, read_table(self.spark, self.tables_dir, name, self.layout))

    def weather(self) -> DataFrame:
        """Stored, appended and new weather; with ``load_date`` if the history is divided by it."""
        schema = SCHEMAS["weather"]
        if self.weather_path:
            rows = self.spark.read.schema(T.StructType([*schema, T.StructField(LOAD_DATE, T.DateType())])).parquet(self.weather_path)
        else:
            rows = read_table(self.spark, self.tables_dir, "weather", self.layout)
        more = [self.spark.read.schema(schema).parquet(*self.weather_extra)] if self.weather_extra else []
        more += [self.new_weather] if self.new_weather is not None else []
        for extra in more:
            rows = rows.unionByName(extra.withColumn(LOAD_DATE, F.to_date("loadtime")) if self.weather_path else extra)
        return self._known("weather", rows)
