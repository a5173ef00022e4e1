"""Reports on data quality: meter channels, weather versions, and what tomorrow's forecast has to go by."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.constants import DEFAULT_RUN_TS, RECENT_PEAK_LOOKBACK_DAYS, SOLAR_RADIATION, TRAINING_LOOKBACK_DAYS
from heliocast.functions.columns import midnight_offset, ts_lit
from heliocast.operators import bounds as B
from heliocast.operators import donors as W
from heliocast.operators import meters as M
from heliocast.operators import quality as Q
from heliocast.operators.datasets import latest_weather
from heliocast.plans import datasets as PD
from heliocast.plans.ingest import with_todays_weather
from heliocast.plans.meters import actuals_since
from heliocast.sources.sinks import materialize
from heliocast.sources.tables import Tables


def meter_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per generation channel, whole history: repeats, revisions, nulls, stamps."""
    t = Tables(spark, tables_dir)
    channels = M.generation_points(t.read("points"), t.read("point_params"))
    return Q.meter_data_quality(M.meter_readings(channels, t.read("point_mains")))


def weather_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: forecast hours, versions and radiation revisions in history."""
    return Q.weather_versions(Tables(spark, tables_dir).weather())


def weather_input_drift(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """How tomorrow's weather inputs compare with those the model learns from, parameter by parameter."""
    t = with_todays_weather(spark, tables_dir)
    return Q.input_drift(PD.prepare_training_set(spark, t, run_ts), PD.prepare_scoring_set(spark, t, run_ts))


def forecast_readiness(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per site: weather for tomorrow and its age, capacity, labels and ceilings."""
    t = with_todays_weather(spark, tables_dir)
    labelled = materialize(PD.prepare_training_set(spark, t, run_ts).select("gtp", "datetime_msc", "hour", "fact"))
    recent = B.recent_peak(labelled, run_ts, RECENT_PEAK_LOOKBACK_DAYS)
    scoring = B.forecast_ceiling(PD.prepare_scoring_set(spark, t, run_ts), recent, M.seasonal_peak(actuals_since(t, None)))
    channels = M.generation_points(t.read("points"), t.read("point_params"))
    return Q.forecast_readiness(PD.site_capacity(spark, t), channels, scoring, labelled, run_ts)


def suggest_weather_donors(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, min_hours: int = 168,
                           days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Per metered site, the station whose forecast radiation follows its generation best, beside the weather it has now.

    Donors are the sites with a station of their own that no alias rule overwrites.
    """
    t, since = Tables(spark, tables_dir), midnight_offset(run_ts, -days)
    actuals = materialize(actuals_since(t, since))
    facts = actuals.select("gtp", F.col("dt").alias("hour"), F.col("fact").alias("value"))
    versions = t.weather().where(F.col("datetime_msc") >= ts_lit(since)).select("gtp", "datetime_msc", "loadtime", "ingest_seq", SOLAR_RADIATION)
    radiation = materialize(latest_weather(versions).select("gtp", F.col("datetime_msc").alias("hour"), F.col(SOLAR_RADIATION).alias("value")))
    targets = t.read("site_aliases").select(F.col("target_gtp").alias("gtp"))
    donors = t.read("stations").select("gtp").distinct().join(targets, "gtp", "left_anti")
    best = W.best_donors(facts, radiation.join(donors, "gtp", "left_semi"), min_hours)
    return (actuals.select("gtp").distinct().join(best, "gtp", "left")
                   .join(W.own_correlation(facts, radiation, min_hours), "gtp", "left"))
