"""Streaming jobs equal their batch counterparts across restarts and orders."""

import glob
import os
import shutil
from pathlib import Path

from compare import data_dir
from pyspark.sql import functions as F

from heliocast.operators.meters import generation_points
from heliocast.plans import ingest as PI
from heliocast.plans import meters as PM
from heliocast.sources.tables import Tables
from heliocast.streaming.actuals import LAYOUT, read_hourly_actuals, start_hourly_actuals
from heliocast.streaming.weather import read_current_weather, start_weather_ingest


def _land(df, folder, name):
    """Write ``df`` as one Parquet file that appears in ``folder`` at once."""
    staging = f"{folder}_staging/{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    src = glob.glob(f"{staging}/*.parquet")[0]
    Path(folder).mkdir(parents=True, exist_ok=True)
    hidden = f"{folder}/.{name}.tmp"
    shutil.copy(src, hidden)
    os.replace(hidden, f"{folder}/{name}.parquet")


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_hourly_actuals_stream_with_late_rows_and_restart(spark, scratch):
    d = data_dir("odd")
    t = Tables(spark, d)
    mains = t.read("point_mains").withColumn("_b", F.abs(F.xxhash64("ID_PP", "DT", "Val")) % 4)
    landing = f"{scratch}/landing"
    # Land the newest readings first, then older ones, as late deliveries.
    order = [3, 1, 0, 2]
    for i, b in enumerate(order[:2]):
        _land(mains.where(F.col("_b") == b).drop("_b").orderBy(F.desc("DT")), landing, f"part{i}")
    channels = generation_points(t.read("points"), t.read("point_params"))
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    start_hourly_actuals(spark, landing, channels, table, ck, max_files_per_trigger=1, merge_every=2).awaitTermination()
    for i, b in enumerate(order[2:], start=2):
        _land(mains.where(F.col("_b") == b).drop("_b"), landing, f"part{i}")
    start_hourly_actuals(spark, landing, channels, table, ck, max_files_per_trigger=1, merge_every=2).awaitTermination()
    start_hourly_actuals(spark, landing, channels, table, ck).awaitTermination()
    assert Path(f"{table}/{LAYOUT}/_merged/upto=1").is_dir() and Path(f"{table}/{LAYOUT}/_merged/upto=3").is_dir()
    # Batches that a merged copy holds are read no more: they may be gone.
    for merged in range(4):
        shutil.rmtree(f"{table}/{LAYOUT}/batch_id={merged}")
    _same(read_hourly_actuals(spark, table), PM.hourly_actuals_history(spark, d))


def test_weather_stream_any_arrival_order_and_redelivery(spark, scratch):
    d = data_dir("sf0.1")
    t = Tables(spark, d)
    payloads = t.read("weather_payloads").orderBy(F.desc("fetched_at")).collect()
    landing = f"{scratch}/landing"
    schema = t.read("weather_payloads").schema
    root, ck = f"{scratch}/weather", f"{scratch}/ck"
    half = len(payloads) // 2
    for i, row in enumerate(payloads[:half]):
        _land(spark.createDataFrame([row], schema), landing, f"p{i:03d}")
    start_weather_ingest(spark, landing, t.read("stations"), t.read("site_aliases"), root, ck,
                         max_files_per_trigger=2).awaitTermination()
    for i, row in enumerate(payloads[half:], start=half):
        _land(spark.createDataFrame([row], schema), landing, f"p{i:03d}")
    # One response delivered a second time under another file name.
    _land(spark.createDataFrame([payloads[0]], schema), landing, "p999")
    start_weather_ingest(spark, landing, t.read("stations"), t.read("site_aliases"), root, ck,
                         max_files_per_trigger=3).awaitTermination()
    want = PI.build_ingest(spark, t.read("weather_payloads"), t.read("stations"), t.read("site_aliases")).batch
    _same(read_current_weather(spark, root), want)


def test_forecast_can_use_the_maintained_actuals(spark, scratch):
    from heliocast.plans import forecast as PF
    from heliocast.plans import datasets as PD
    from heliocast.streaming.actuals import stream_hourly_actuals

    d = data_dir("sf0.01")
    stream_hourly_actuals(spark, d, f"{scratch}/table")
    # Progress is kept beside the table, so nothing is counted twice.
    kept = stream_hourly_actuals(spark, d, f"{scratch}/table")
    scored = PD.prepare_scoring_set(spark, d).withColumn("prediction", F.lit(100.0))
    a = PF.bound_predictions(spark, d, scored, forecast_table=f"{scratch}/f1")
    b = PF.bound_predictions(spark, d, scored, forecast_table=f"{scratch}/f2", history_actuals=kept)
    _same(a, b)
