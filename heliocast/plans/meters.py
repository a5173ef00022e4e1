"""Meter reports: channels, readings, hourly actuals and seasonal peaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from heliocast.constants import DEFAULT_RUN_TS, READINGS_START, TRAINING_LOOKBACK_DAYS
from heliocast.functions.columns import midnight_offset
from heliocast.operators import meters as M
from heliocast.sources.tables import Tables


def _channels(t: Tables) -> DataFrame:
    return M.generation_points(t.read("points"), t.read("point_params"))


def point_site_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site code cut from every meter point's name."""
    return M.point_site_codes(Tables(spark, tables_dir).read("points"))


def generation_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation channels of covered solar sites, with their site code."""
    return _channels(Tables(spark, tables_dir))


def meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of a generation channel, whole history, with its site."""
    t = Tables(spark, tables_dir)
    return M.meter_readings(_channels(t), t.read("point_mains"))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded hourly energy per site, labelled by the hour's first reading."""
    t = Tables(spark, tables_dir)
    return M.hourly_rollup(M.meter_readings(_channels(t), t.read("point_mains")))


def actuals_since(t: Tables, since: dt.datetime | None) -> DataFrame:
    return M.hourly_actuals(_channels(t), t.read("point_mains"), since)


def hourly_actuals(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                   days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Hourly labels per site over the training lookback."""
    return actuals_since(Tables(spark, tables_dir), midnight_offset(run_ts, -days))


def hourly_actuals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly labels per site over all history, any reading date."""
    return actuals_since(Tables(spark, tables_dir), None)


def seasonal_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term ceiling: most ever generated per site, month and hour."""
    return M.seasonal_peak(actuals_since(Tables(spark, tables_dir), None))


def meter_outages(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                  since: dt.datetime = READINGS_START) -> DataFrame:
    """Periods in which a generation meter delivered nothing, and how many site labels they lower."""
    t = Tables(spark, tables_dir)
    return M.outages(_channels(t), t.read("point_mains"), run_ts, since)
