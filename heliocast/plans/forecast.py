"""Forecast reports: peaks, ceiling, bounding, audit and the forecast table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.constants import (
    DEFAULT_RUN_TS,
    FORECAST_ID,
    RECENT_PEAK_LOOKBACK_DAYS,
    TRAINING_LOOKBACK_DAYS,
)
from heliocast.operators import bounds as B
from heliocast.operators import meters as M
from heliocast.operators.common import keep_latest, row_and_site_counts
from heliocast.plans.datasets import _tables, prepare_scoring_set, prepare_training_set
from heliocast.plans.meters import actuals_since
from heliocast.session import work_root
from heliocast.sources.sinks import append_table, materialize, table_exists
from heliocast.sources.tables import Tables


def forecast_table_path(spark: SparkSession) -> str:
    """Default location of the append-only forecast table."""
    return f"{work_root(spark)}/forecast"


def recent_peak(spark: SparkSession, tables_dir: str | Tables,
                run_ts: dt.datetime = DEFAULT_RUN_TS,
                days: int = RECENT_PEAK_LOOKBACK_DAYS,
                training_days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Short-term ceiling: largest label per site and hour over recent days."""
    train = prepare_training_set(spark, tables_dir, run_ts, training_days)
    return B.recent_peak(train, run_ts, days)


def _ceilinged(spark: SparkSession, t: Tables, score: DataFrame, run_ts: dt.datetime,
               days: int, recent_days: int, history_actuals: DataFrame | None = None) -> DataFrame:
    train = prepare_training_set(spark, t, run_ts, days)
    recent = B.recent_peak(train, run_ts, recent_days)
    history = history_actuals if history_actuals is not None else actuals_since(t, None)
    seasonal = M.seasonal_peak(history)
    return B.forecast_ceiling(score, recent, seasonal)


def forecast_ceiling(spark: SparkSession, tables_dir: str | Tables,
                     run_ts: dt.datetime = DEFAULT_RUN_TS,
                     days: int = TRAINING_LOOKBACK_DAYS,
                     recent_days: int = RECENT_PEAK_LOOKBACK_DAYS) -> DataFrame:
    """Per scoring row: recent and seasonal peaks and the larger of the two."""
    t = _tables(spark, tables_dir)
    score = prepare_scoring_set(spark, t, run_ts, days)
    return _ceilinged(spark, t, score, run_ts, days, recent_days).select(
        "gtp", "datetime_msc", "recent", "seasonal", "ceiling")


def unbounded_scoring_sites(spark: SparkSession, tables_dir: str | Tables,
                            run_ts: dt.datetime = DEFAULT_RUN_TS,
                            days: int = TRAINING_LOOKBACK_DAYS,
                            recent_days: int = RECENT_PEAK_LOOKBACK_DAYS) -> DataFrame:
    """Scored sites with no history ceiling at all: only capacity binds them."""
    t = _tables(spark, tables_dir)
    score = prepare_scoring_set(spark, t, run_ts, days)
    return B.unbounded_sites(_ceilinged(spark, t, score, run_ts, days, recent_days))


def forecast_load_audit(spark: SparkSession, tables_dir: str | Tables,
                        run_ts: dt.datetime = DEFAULT_RUN_TS,
                        days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Rows a forecast run writes (one per scoring row) and sites covered."""
    return row_and_site_counts(prepare_scoring_set(spark, tables_dir, run_ts, days))


def fill_predictions(spark: SparkSession, tables_dir: str | Tables, scored: DataFrame,
                     run_ts: dt.datetime = DEFAULT_RUN_TS,
                     days: int = TRAINING_LOOKBACK_DAYS,
                     recent_days: int = RECENT_PEAK_LOOKBACK_DAYS) -> DataFrame:
    """Floor, mask and fill each site's predictions, stopping before the cap.

    ``scored`` is the scoring set with a ``prediction`` column.
    """
    t = _tables(spark, tables_dir)
    ceilinged = _ceilinged(spark, t, scored, run_ts, days, recent_days)
    return B.filled_forecast(ceilinged, F.col("prediction")).select(
        "gtp", "datetime_msc", "filled")


def bound_predictions(spark: SparkSession, tables_dir: str | Tables, scored: DataFrame,
                      run_ts: dt.datetime = DEFAULT_RUN_TS,
                      days: int = TRAINING_LOOKBACK_DAYS,
                      recent_days: int = RECENT_PEAK_LOOKBACK_DAYS,
                      forecast_table: str | None = None,
                      forecast_id: str = FORECAST_ID,
                      history_actuals: DataFrame | None = None) -> DataFrame:
    """Bound raw predictions and append them to the forecast table.

    ``scored`` is the scoring set with a ``prediction`` column.  Seasonal
    peaks come from all metered history; pass ``history_actuals`` (for
    example the table kept by the streaming rollup) to use hourly actuals
    that are already maintained instead of rescanning every reading.
    Returns the rows appended, computed once.
    """
    t = _tables(spark, tables_dir)
    ceilinged = _ceilinged(spark, t, scored, run_ts, days, recent_days, history_actuals)
    rows = materialize(B.bound_forecast(ceilinged, F.col("prediction"), run_ts, forecast_id))
    append_forecast(spark, rows, forecast_table or forecast_table_path(spark))
    return rows


def append_forecast(spark: SparkSession, rows: DataFrame, forecast_table: str) -> None:
    """Append a run to the forecast table, numbered after the appends before it."""
    number = 1
    if table_exists(spark, forecast_table):
        number += spark.read.parquet(forecast_table).agg(F.max("append_no")).first()[0]
    append_table(rows, f"{forecast_table}/append_no={number}", ["gtp", "dt"])


def forecast_write_audit(rows: DataFrame) -> DataFrame:
    """Rows written by a forecast run and the distinct sites among them."""
    return row_and_site_counts(rows)


def latest_forecast(spark: SparkSession, forecast_table: str) -> DataFrame:
    """Current forecast per site-hour and model: the latest run's value.

    Runs overlap (each covers 25 hours, and reruns repeat a day), so the
    table is read as versions: the latest ``load_time`` wins, and of several
    runs for one day the one appended last.
    """
    rows = spark.read.parquet(forecast_table)
    return keep_latest(rows, ["gtp", "dt", "id_foreca"], [F.col("load_time").desc(), F.col("append_no").desc()]).drop("append_no")
