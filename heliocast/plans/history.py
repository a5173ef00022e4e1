"""Compaction and repair of the append-only weather history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.operators import history as H
from heliocast.operators.common import bounded_broadcast
from heliocast.operators.datasets import latest_weather
from heliocast.plans.datasets import _tables
from heliocast.plans.ingest import build_ingest
from heliocast.session import fresh_path
from heliocast.sources.sinks import append_table, materialize, table_exists
from heliocast.sources.tables import LOAD_DATE, Tables


def _publish(spark: SparkSession, target: str, path: str) -> None:
    """Let readers of ``target`` use the history in ``path`` from now on."""
    versions = f"{target}/versions"
    number = spark.read.parquet(versions).count() if table_exists(spark, versions) else 0
    append_table(spark.createDataFrame([(number, path)], "number int, path string").coalesce(1), versions)


def compact_weather_history(spark: SparkSession, tables_dir: str | Tables, target: str | None = None) -> DataFrame:
    """Rewrite the weather history by load date and switch readers of ``target`` to it.

    The new table is written beside the old ones, which stay.  It is published
    only after its latest weather was found equal to that of the stored
    history; a run that fails before changes nothing for readers.  Returns the
    rows of each load date before and after.
    """
    target = target or fresh_path(spark, "weather-history")
    stored, path = _tables(spark, tables_dir).weather(), f"{target}/{uuid.uuid4().hex}"
    H.write_by_load_date(H.compacted(stored), path)
    written = Tables(spark, "", weather_path=path).weather()
    if H.fingerprint(latest_weather(stored)) != H.fingerprint(latest_weather(written)):
        raise ValueError(f"the latest weather of {path} differs from the stored history")
    _publish(spark, target, path)
    return H.load_summary(stored, written)


def compacted_tables(spark: SparkSession, tables_dir: str, target: str, weather_extra: list[str] | None = None) -> Tables:
    """The tables with weather from the history last published in ``target``.

    Batches in ``weather_extra`` that the history holds already do no harm:
    readers keep the latest version of each hour.
    """
    newest = spark.read.parquet(f"{target}/versions").orderBy(F.desc("number")).first()
    return Tables(spark, tables_dir, weather_extra, weather_path=newest.path)


def repair_weather_history(spark: SparkSession, tables_dir: str | Tables, target: str | None = None) -> DataFrame:
    """Redo past ingests from their archived responses and switch readers of ``target`` to the repaired history.

    Every archived run is ingested again, all in one pass, with the present
    stations and alias rules.  New rows replace those that the run's batch stores
    for the same site and hour; other hours keep their latest row, and other
    batches stay as they are.  The repaired history is written beside the old one
    and published only if no site-hour was lost.  Responses that can't be
    ingested go to ``target``/rejects with the reason.  Returns what changed per
    run and site.
    """
    target = target or fresh_path(spark, "weather-history")
    t, path = _tables(spark, tables_dir), f"{target}/{uuid.uuid4().hex}"
    responses, stored = t.read("archived_payloads"), t.weather().drop(LOAD_DATE)
    run = build_ingest(spark, responses, t.read("stations"), t.read("site_aliases"))
    runs = bounded_broadcast(responses.select("ingest_seq").distinct())
    matched = materialize(H.matched_batches(stored.join(runs, "ingest_seq", "left_semi"), run.batch))
    rows = stored.join(runs, "ingest_seq", "left_anti").unionByName(H.repaired_rows(matched))
    H.write_by_load_date(rows.withColumn(LOAD_DATE, F.to_date("loadtime")), path)
    written = Tables(spark, "", weather_path=path).weather()
    if not stored.join(written, H.BATCH_HOUR, "left_anti").isEmpty():
        raise ValueError(f"{path} lacks hours of the stored history")
    append_table(run.rejects, f"{target}/rejects")
    _publish(spark, target, path)
    return H.repair_summary(matched)
