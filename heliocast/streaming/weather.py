"""The weather ingest run continuously over responses landing as files.

Each micro-batch validates its responses (rejects are written with their
reason), stamps and dedupes its own rows, and stores them as a new version
of the *own-rows* table, partitioned by forecast day.  It then recomputes
the alias copies for the hours the batch touched from every stored own row
of those days (a pruned read), and writes them as a new version of the
*current* table.  Versions are chosen by load time, not arrival, so the
result does not depend on batch boundaries or delivery order; replays of a
batch overwrite their own version, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heliocast.constants import WEATHER_PARAMS
from heliocast.operators import ingest as I
from heliocast.operators.common import keep_latest
from heliocast.session import fresh_path
from heliocast.sources import payloads as P
from heliocast.sources.tables import SCHEMAS, Tables
from heliocast.sources.tables import table_path as table_path_of
from heliocast.streaming.versioned import read_batches, stream_source, write_batch


# Layout version of this stream's checkpointed state; a change of the
# aggregation or sink layout takes a new folder instead of an old checkpoint.
STATE_VERSION = "v2"


def _latest_batch(rows: DataFrame) -> DataFrame:
    return keep_latest(rows, ["gtp", "datetime_msc"], [F.col("batch_id").desc()])


def _process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, stations: DataFrame,
                   rules: DataFrame, root: str) -> None:
    validated = P.validate_payloads(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        P.weather_rejects(validated, stations).write.mode("overwrite").parquet(
            f"{root}/rejects/batch_id={batch_id}")
        rows = P.explode_rows(validated.where(F.col("reason").isNull()))
        own = I.latest_own_rows(I.stamp_rows(rows, stations)).withColumn("day", F.to_date("datetime_msc"))
        (own.write.mode("overwrite").partitionBy("day")
            .parquet(f"{root}/own/batch_id={batch_id}"))
    finally:
        validated.unpersist()
    # A batch of rejected responses alone leaves a folder without files to infer a schema from.
    fresh = spark.read.schema(own.schema).parquet(f"{root}/own/batch_id={batch_id}")
    if fresh.isEmpty():
        return
    stored = spark.read.schema(T.StructType([*own.schema, T.StructField("batch_id", T.LongType())])).parquet(f"{root}/own")
    hours = fresh.select("day", "datetime_msc").distinct()
    touched = stored.join(hours, ["day", "datetime_msc"], "left_semi").drop("batch_id", "day")
    current = I.copy_to_aliases(I.latest_own_rows(touched), rules)
    write_batch(current, f"{root}/current", batch_id, _latest_batch)


def start_weather_ingest(spark: SparkSession, payloads_dir: str, stations: DataFrame,
                         rules: DataFrame, root: str, checkpoint_path: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over response files landing in ``payloads_dir``."""
    reader = spark.readStream.schema(SCHEMAS["weather_payloads"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    payloads = reader.parquet(payloads_dir)
    stations = stations.select("geo_id", "gtp").persist()
    rules = rules.select("rule_no", "source_gtp", "target_gtp").persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        _process_batch(spark, batch, batch_id, stations, rules, root)

    writer = payloads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_weather(spark: SparkSession, root: str) -> DataFrame | None:
    """Current row per site-hour of the streamed ingest."""
    rows = read_batches(spark, f"{root}/current")
    if rows is None:
        return None
    return _latest_batch(rows).select("gtp", "datetime_msc", "loadtime", *WEATHER_PARAMS)


def stream_weather_ingest(spark: SparkSession, tables_dir: str, root: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """Run the ingest stream over the stored responses until caught up.

    Pass ``root`` (tables) and ``checkpoint_path`` to keep state across runs
    so that a rerun resumes; without them each call starts from a fresh
    folder under the work root.
    """
    base = root or fresh_path(spark, f"stream_weather_ingest-{STATE_VERSION}")
    ck = checkpoint_path or f"{base}/_checkpoint"
    t = Tables(spark, tables_dir)
    folder, name = stream_source(spark, table_path_of(tables_dir, "weather_payloads"))
    q = start_weather_ingest(spark, folder, t.read("stations"), t.read("site_aliases"), base, ck,
                             file_glob=name)
    q.awaitTermination()
    out = read_current_weather(spark, base)
    if out is None:
        return spark.createDataFrame([], SCHEMAS["weather"]).drop("ingest_seq")
    return out
