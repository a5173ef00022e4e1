"""Hourly site actuals kept current from a stream of meter readings.

Each micro-batch joins its readings to the static channel list (broadcast) and
writes their sums per site and calendar hour.  The sums of all batches are added
up on reading, and merged now and then.  So the stream itself keeps no state, and
a reading is never too late, even one stamped decades before the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliocast.functions.columns import hour_floor, round_energy
from heliocast.operators.common import bounded_broadcast
from heliocast.operators.meters import generation_points
from heliocast.session import fresh_path
from heliocast.sources.tables import SCHEMAS, Tables
from heliocast.sources.tables import table_path as table_path_of
from heliocast.streaming.versioned import MERGE_EVERY, read_batches, stream_source, write_batch


# Layout of this stream's table, whose batches hold sums to be added up; it stands apart from tables of other layouts.
LAYOUT = "hourly-sums"


def add_up(sums: DataFrame) -> DataFrame:
    """One row per site and hour from the sums of several batches."""
    return sums.groupBy("gtp", "hour_start").agg(F.min("dt").alias("dt"), F.sum("energy").alias("energy"))


def start_hourly_actuals(spark: SparkSession, readings_dir: str, channels: DataFrame,
                         table_path: str, checkpoint_path: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the rollup stream over Parquet files landing in ``readings_dir``.

    The sums of every ``merge_every`` batches are merged with the earlier ones.
    """
    reader = spark.readStream.schema(SCHEMAS["point_mains"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    readings = reader.parquet(readings_dir)
    dim = bounded_broadcast(channels.select("ID_PP", "gtp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(dim, "ID_PP").select("gtp", hour_floor("DT").alias("hour_start"), F.col("DT").alias("dt"), F.col("Val").alias("energy"))
        write_batch(add_up(rows), f"{table_path}/{LAYOUT}", batch_id, add_up, merge_every)

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_actuals(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Current hourly actuals: the sums of all batches per site and hour, rounded."""
    sums = read_batches(spark, f"{table_path}/{LAYOUT}")
    if sums is None:
        return None
    return add_up(sums).select("gtp", "dt", round_energy("energy").alias("fact"))


def stream_hourly_actuals(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """Run the rollup stream over the stored readings until caught up.

    The readings table of ``tables_dir`` is the stream's source.  Pass
    ``table_path`` to keep the result and progress across runs: a rerun then
    resumes where the last one stopped.  Progress is kept beside the sums unless
    ``checkpoint_path`` names another folder.  Without a table each call starts
    from a fresh folder under the work root.
    """
    table = table_path or fresh_path(spark, "stream_hourly_actuals")
    ck = checkpoint_path or f"{table}/{LAYOUT}/_checkpoint"
    t = Tables(spark, tables_dir)
    channels = generation_points(t.read("points"), t.read("point_params"))
    folder, name = stream_source(spark, table_path_of(tables_dir, "point_mains"))
    q = start_hourly_actuals(spark, folder, channels, table, ck, file_glob=name)
    q.awaitTermination()
    out = read_hourly_actuals(spark, table)
    if out is None:
        return spark.createDataFrame([], "gtp string, dt timestamp_ntz, fact double")
    return out
