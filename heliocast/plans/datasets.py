"""Dataset reports: capacity, weather versions and the training/scoring sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.constants import (
    DEFAULT_RUN_TS,
    TRAINING_LOOKBACK_DAYS,
    WEATHER_PARAMS,
)
from heliocast.functions.columns import encode_site as site_code_of
from heliocast.functions.columns import midnight_offset
from heliocast.operators import datasets as D
from heliocast.plans.meters import actuals_since
from heliocast.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str | Tables) -> Tables:
    return tables_dir if isinstance(tables_dir, Tables) else Tables(spark, tables_dir)


def site_capacity(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Installed capacity in kW of the covered solar site families."""
    return D.site_capacity(_tables(spark, tables_dir).read("sites"))


def encode_site(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Numeric model code of each covered site; fails on a code that is not."""
    return D.site_codes(site_capacity(spark, tables_dir))


def latest_weather(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Current version of every site-hour forecast in the weather history."""
    return D.latest_weather(_tables(spark, tables_dir).weather())


def weather_lookback(spark: SparkSession, tables_dir: str | Tables,
                     run_ts: dt.datetime = DEFAULT_RUN_TS,
                     days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """History rows loaded within the training lookback, as stored."""
    return D.weather_lookback(_tables(spark, tables_dir).weather(), run_ts, days)


def prepare_training_set(spark: SparkSession, tables_dir: str | Tables,
                         run_ts: dt.datetime = DEFAULT_RUN_TS,
                         days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Labelled past site-hours: latest forecast, calendar, capacity, label."""
    t = _tables(spark, tables_dir)
    actuals = actuals_since(t, midnight_offset(run_ts, -days))
    return D.training_set(t.weather(), site_capacity(spark, t), actuals, run_ts, days)


def prepare_scoring_set(spark: SparkSession, tables_dir: str | Tables,
                        run_ts: dt.datetime = DEFAULT_RUN_TS,
                        days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Next-day site-hours to forecast: latest forecast, calendar, capacity."""
    t = _tables(spark, tables_dir)
    return D.scoring_set(t.weather(), site_capacity(spark, t), run_ts, days)


def label_coverage(spark: SparkSession, tables_dir: str | Tables,
                   run_ts: dt.datetime = DEFAULT_RUN_TS,
                   days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Per site: past weather hours, labelled hours and metered hours."""
    t = _tables(spark, tables_dir)
    actuals = actuals_since(t, midnight_offset(run_ts, -days))
    return D.label_coverage(t.weather(), actuals, run_ts, days)


def model_inputs(spark: SparkSession, tables_dir: str | Tables,
                 run_ts: dt.datetime = DEFAULT_RUN_TS,
                 days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Rows the model learns from: non-zero labels, site as a number."""
    return model_rows(prepare_training_set(spark, tables_dir, run_ts, days))


def model_rows(train: DataFrame) -> DataFrame:
    """The rows of a training set that a model is fitted on, with its features."""
    return train.where(F.col("fact") != F.lit(0.0)).select(
        "gtp", "datetime_msc", site_code_of("gtp").alias("site_code"), *WEATHER_PARAMS,
        "month", "hour", "def_power", F.col("fact").alias("label"))


def scoring_inputs(spark: SparkSession, tables_dir: str | Tables,
                   run_ts: dt.datetime = DEFAULT_RUN_TS,
                   days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Rows the model scores: every next-day site-hour, same 50 features."""
    score = prepare_scoring_set(spark, tables_dir, run_ts, days)
    return score.select("gtp", "datetime_msc", site_code_of("gtp").alias("site_code"),
                        *WEATHER_PARAMS, "month", "hour", "def_power")
