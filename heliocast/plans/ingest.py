"""Weather ingest jobs: requests, decoding, rejects, alias copies, append, merge."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.constants import DEFAULT_RUN_TS, WEATHER_PARAMS
from heliocast.functions.columns import midnight_offset, ts_lit
from heliocast.operators import aliases as A
from heliocast.operators import ingest as I
from heliocast.operators.common import keep_latest, row_and_site_counts
from heliocast.operators.datasets import latest_first
from heliocast.session import work_root
from heliocast.sources import payloads as P
from heliocast.sources.sinks import append_table, materialize, table_exists
from heliocast.sources.tables import SCHEMAS, Tables

log = logging.getLogger(__name__)

# Files that one day of the current-weather table is spread over at most.
FILES_PER_DAY = 8


def series_requests(spark: SparkSession, tables_dir: str,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One provider request per station: series names and the D+1..D+3 range."""
    stations = Tables(spark, tables_dir).read("stations")
    names = F.array(*[F.lit(p) for p in WEATHER_PARAMS])
    series = F.array_join(F.transform(names, lambda p: F.concat(p, F.lit("_"),
                                                                 F.col("geo_id").cast("string"))), ",")
    fmt = "%d.%m.%Y"
    return stations.select(
        "geo_id", "gtp", series.alias("series"),
        F.lit(midnight_offset(run_ts, 1).strftime(fmt)).alias("date_from"),
        F.lit(midnight_offset(run_ts, 3).strftime(fmt)).alias("date_to"),
        F.lit("hour").alias("step"))


def decode_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows of 46 values from every provider response that decodes."""
    return P.decode_weather(Tables(spark, tables_dir).read("weather_payloads"))


def weather_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot be ingested, with the reason."""
    t = Tables(spark, tables_dir)
    return P.weather_rejects(P.validate_payloads(t.read("weather_payloads")), t.read("stations"))


def stamp_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows tagged with site and fetch time, missing values as 0."""
    t = Tables(spark, tables_dir)
    stamped = I.stamp_rows(P.decode_weather(t.read("weather_payloads")), t.read("stations"))
    return stamped.drop("geo_id")


def alias_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site whose own weather each alias target finally carries."""
    t = Tables(spark, tables_dir)
    return A.alias_resolution(t.read("stations"), t.read("site_aliases"))


@dataclass
class IngestRun:
    """What one ingest produces: the batch, its rejects and input count."""

    batch: DataFrame
    rejects: DataFrame
    payload_count: int

    def audit(self) -> DataFrame:
        counts = row_and_site_counts(self.batch)
        return counts.select("row_count", "site_count",
                             F.lit(self.payload_count).cast("long").alias("payload_count"),
                             F.lit(self.rejects.count()).cast("long").alias("reject_count"))


def build_ingest(spark: SparkSession, payloads: DataFrame, stations: DataFrame,
                 rules: DataFrame) -> IngestRun:
    """Decode, stamp, copy to aliases and dedupe the responses of one run, or of several numbered ones.

    The validated payloads feed both the batch and the rejects, so they are
    materialised once.
    """
    validated = materialize(P.validate_payloads(payloads))
    rejects = P.weather_rejects(validated, stations)
    rows = P.explode_rows(validated.where(F.col("reason").isNull()))
    batch = I.copy_to_aliases(I.latest_own_rows(I.stamp_rows(rows, stations)), rules)
    return IngestRun(batch=batch, rejects=rejects, payload_count=validated.count())


def _tables_key(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def weather_batches_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of weather batches appended on top of a read-only history."""
    return f"{work_root(spark)}/weather_batches/{_tables_key(tables_dir)}"


def history_tables(spark: SparkSession, tables_dir: str, batches_path: str | None = None) -> Tables:
    """The tables with weather read as stored history plus appended batches."""
    path = batches_path or weather_batches_path(spark, tables_dir)
    return Tables(spark, tables_dir, weather_extra=[path] if table_exists(spark, path) else [])


def next_ingest_seq(t: Tables) -> int:
    """A batch number above every batch, stored in the history or appended to it."""
    top = t.weather().agg(F.max("ingest_seq")).first()[0]
    return 1 if top is None else int(top) + 1


def _responses(t: Tables, fetched_before: dt.datetime | None) -> DataFrame:
    responses = t.read("weather_payloads")
    return responses if fetched_before is None else responses.where(F.col("fetched_at") < ts_lit(fetched_before))


def with_todays_weather(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables as an ingest of today's responses would leave them, without storing its batch."""
    t = Tables(spark, tables_dir)
    run = build_ingest(spark, t.read("weather_payloads"), t.read("stations"), t.read("site_aliases"))
    batch = run.batch.withColumn("ingest_seq", F.lit(next_ingest_seq(t)).cast("long")).select(*SCHEMAS["weather"].fieldNames())
    return Tables(spark, tables_dir, new_weather=materialize(batch))


def ingest_weather(spark: SparkSession, tables_dir: str, batches_path: str | None = None,
                   rejects_path: str | None = None, fetched_before: dt.datetime | None = None) -> DataFrame:
    """The ingest job: decode today's responses and append them to history.

    Undecodable responses and unknown stations are written to the rejects
    folder with their reason.  The batch gets one new ``ingest_seq`` above
    all stored ones; a rerun appends again, and readers keep the latest row
    per site-hour.  ``fetched_before`` leaves later responses to a later run.
    Returns the rows appended (without ``ingest_seq``).
    """
    t = history_tables(spark, tables_dir, batches_path)
    target = batches_path or weather_batches_path(spark, tables_dir)
    run = build_ingest(spark, _responses(t, fetched_before), t.read("stations"), t.read("site_aliases"))
    seq = next_ingest_seq(t)
    batch = materialize(run.batch.withColumn("ingest_seq", F.lit(seq).cast("long"))
                           .select(*SCHEMAS["weather"].fieldNames()))
    append_table(batch, target, ["gtp", "datetime_msc"])
    rejects_target = rejects_path or f"{work_root(spark)}/weather_rejects/{_tables_key(tables_dir)}"
    run.rejects.withColumn("ingest_seq", F.lit(seq).cast("long")).write.mode("append").parquet(rejects_target)
    counts = row_and_site_counts(batch).first()
    log.info("weather ingest %s: %s rows for %s sites", seq, counts["row_count"], counts["site_count"])
    return batch.drop("ingest_seq")


def weather_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and sites an ingest of today's responses writes, responses read and rejected."""
    t = Tables(spark, tables_dir)
    run = build_ingest(spark, t.read("weather_payloads"), t.read("stations"), t.read("site_aliases"))
    return run.audit()


def current_weather_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{work_root(spark)}/current_weather/{_tables_key(tables_dir)}"


def merge_current(spark: SparkSession, current_path: str, batch: DataFrame) -> None:
    """Merge a batch into the current-weather table, rewriting touched days only.

    The table is partitioned by forecast day; the batch's days are found with
    a semi-join (pruned to those partitions at run time), merged with the
    batch by the latest-version rule, materialised, and written back with
    dynamic partition overwrite.  Merging the same batch twice changes nothing.
    A batch whose columns differ from the table's fails, and the table stays.
    """
    merged = batch.withColumn("day", F.to_date("datetime_msc"))
    if table_exists(spark, current_path):
        current = spark.read.parquet(current_path)
        touched = current.join(merged.select("day").distinct(), "day", "left_semi")
        merged = materialize(keep_latest(touched.unionByName(merged), ["gtp", "datetime_msc"], latest_first()))
    # A day is written by a few tasks, not by all of them.
    (merged.repartition("day", F.pmod(F.hash("gtp"), F.lit(FILES_PER_DAY)))
           .sortWithinPartitions("day", "gtp", "datetime_msc").write
           .mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("day").parquet(current_path))


def upsert_latest_weather(spark: SparkSession, tables_dir: str,
                          current_path: str | None = None) -> DataFrame:
    """Keep the current-weather table up to date by merging what is new.

    New are today's batch and all rows stored since the last merge, appended
    batches included.  Today's batch is numbered right above the stored ones, so
    a batch stored later may have the highest merged number: rows of that number
    are merged again, which changes nothing.  Returns the merged table without
    its batch number.
    """
    path = current_path or current_weather_path(spark, tables_dir)
    t = history_tables(spark, tables_dir)
    stored = t.weather()
    if table_exists(spark, path):
        merged = spark.read.parquet(path).agg(F.max("ingest_seq")).first()[0]
        stored = stored.where(F.col("ingest_seq") >= merged)
    run = build_ingest(spark, t.read("weather_payloads"), t.read("stations"), t.read("site_aliases"))
    names = SCHEMAS["weather"].fieldNames()
    batch = run.batch.withColumn("ingest_seq", F.lit(next_ingest_seq(t)).cast("long")).select(*names)
    merge_current(spark, path, keep_latest(stored.unionByName(batch), ["gtp", "datetime_msc"], latest_first()))
    return spark.read.parquet(path).select(*[c for c in names if c != "ingest_seq"])
