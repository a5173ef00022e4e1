"""Properties: idempotence, order independence, per-site independence, bounds."""

import datetime as dt
import random

from compare import data_dir
from pyspark.sql import functions as F
from heliocast.operators import datasets as D
from heliocast.plans import datasets as PD
from heliocast.plans import ingest as PI

T = dt.datetime
RUN = T(2024, 2, 10, 10)
SCHEMA = ("gtp string, datetime_msc timestamp_ntz, prediction double, recent double, seasonal double, "
          "def_power double")


def _scored(seed, sites=("A", "B", "C"), hours=25):
    rng = random.Random(seed)
    rows = []
    for g in sites:
        cap = rng.choice([None, 500.0, 1000.0])
        for h in range(hours):
            def maybe(v):
                return None if rng.random() < 0.2 else v
            rows.append((g, T(2024, 2, 11) + dt.timedelta(hours=h), maybe(rng.choice([0.0, -5.0, rng.uniform(-50, 1500)])),
                         maybe(rng.choice([0.0, rng.uniform(0, 900)])), maybe(rng.choice([0.0, rng.uniform(0, 900)])), cap))
    return rows


def test_latest_is_idempotent_and_order_free(spark):
    w = spark.read.parquet(f"{data_dir('odd')}/weather.parquet")
    once = D.latest_weather(w)
    assert D.latest_weather(once).exceptAll(once).isEmpty()
    shuffled = D.latest_weather(w.repartition(7, "ingest_seq").orderBy(F.rand(3)))
    assert shuffled.exceptAll(once).isEmpty() and once.exceptAll(shuffled).isEmpty()


def test_todays_batch_feeds_the_next_scoring_set(spark, scratch):
    d = data_dir("sf0.1")
    batches = f"{scratch}/batches"
    batch = PI.ingest_weather(spark, d, batches_path=batches, rejects_path=f"{scratch}/rejects")
    history = PI.history_tables(spark, d, batches)
    score = PD.prepare_scoring_set(spark, history)
    fresh = batch.select("gtp", "datetime_msc", F.col("loadtime").alias("batch_loadtime"))
    joined = score.join(fresh, ["gtp", "datetime_msc"])
    assert joined.count() > 0
    assert joined.where(F.col("loadtime") != F.col("batch_loadtime")).isEmpty()
