"""Model jobs: folds, bags, fits, importance and the day-ahead forecast."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliocast.constants import (
    BIAS_COEFFICIENT,
    DEFAULT_RUN_TS,
    DEFAULT_TREES,
    EARLY_STOPPING_PATIENCE,
    FORECAST_ID,
    RECENT_PEAK_LOOKBACK_DAYS,
    TRAINING_LOOKBACK_DAYS,
)
from heliocast.functions.columns import encode_site as site_code_of
from heliocast.functions.columns import midnight_offset
from heliocast.operators import bounds as B
from heliocast.operators import meters as M
from heliocast.operators import model as ML
from heliocast.operators.common import row_and_site_counts
from heliocast.operators.long_boosting import early_stopped
from heliocast.operators.site_trees import SiteModels
from heliocast.plans import datasets as PD
from heliocast.plans import forecast as PF
from heliocast.plans import ingest as PI
from heliocast.plans.meters import actuals_since
from heliocast.session import fresh_path, work_root
from heliocast.sources.sinks import materialize
from heliocast.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_SEED = 1500
# Round limit of an early-stopped fit; patience usually ends it long before.
DEFAULT_ROUNDS = 10_000


def holdout_split(spark: SparkSession, tables_dir: str | Tables, seed: int = DEFAULT_SEED,
                  share: float = 0.8,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Seeded fitting/validation fold of every model row."""
    rows = PD.model_inputs(spark, tables_dir, run_ts).select("gtp", "datetime_msc")
    return ML.holdout_split(rows, seed, share)


def bootstrap_bags(spark: SparkSession, tables_dir: str | Tables, seed: int = DEFAULT_SEED,
                   bags: int = 3,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Seeded bootstrap count of every model row in each bag."""
    rows = PD.model_inputs(spark, tables_dir, run_ts).select("gtp", "datetime_msc")
    return ML.bootstrap_weights(rows, seed, bags).select("gtp", "datetime_msc", "bag", "weight")


def fit_boosted(spark: SparkSession, tables_dir: str | Tables, n_trees: int = DEFAULT_TREES,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Raw prediction of one boosted-tree model for every scoring row."""
    train = ML.feature_frame(PD.model_inputs(spark, tables_dir, run_ts))
    model = ML.fit_boosted(train, ML.BoostConfig(n_trees=n_trees))
    train.unpersist()
    score = ML.assemble(PD.scoring_inputs(spark, tables_dir, run_ts))
    return model.transform(score).select("gtp", "datetime_msc", "prediction")


def _bagged_models(spark: SparkSession, tables_dir: str | Tables, run_ts: dt.datetime,
                   n_trees: int, seed: int, bags: int, days: int = TRAINING_LOOKBACK_DAYS):
    train = ML.feature_frame(PD.model_inputs(spark, tables_dir, run_ts, days))
    models = ML.fit_bagged(train, ML.BoostConfig(n_trees=n_trees), seed, bags)
    train.unpersist()
    return models


def bagged_predictions(spark: SparkSession, tables_dir: str | Tables,
                       run_ts: dt.datetime = DEFAULT_RUN_TS, n_trees: int = DEFAULT_TREES,
                       seed: int = DEFAULT_SEED, bags: int = 3, models=None,
                       days: int = TRAINING_LOOKBACK_DAYS, bias: float = BIAS_COEFFICIENT,
                       site_models: dict[str, list] | SiteModels | None = None) -> DataFrame:
    """Scoring set with the bagged ensemble's raw prediction × bias coefficient.

    Sites in ``site_models`` are predicted by their own models.
    """
    models = models or _bagged_models(spark, tables_dir, run_ts, n_trees, seed, bags, days)
    score = PD.prepare_scoring_set(spark, tables_dir, run_ts, days)
    rows = ML.assemble(score.withColumn("site_code", site_code_of("gtp")))
    scored = (site_models.predict(models, rows) if isinstance(site_models, SiteModels)
              else ML.predict_by_site(models, site_models or {}, rows))
    return scored.withColumn("prediction", F.col("prediction") * F.lit(bias)).drop(
        "features", "site_code")


def fit_bagged(spark: SparkSession, tables_dir: str | Tables, n_trees: int = DEFAULT_TREES,
               seed: int = DEFAULT_SEED, bags: int = 3,
               run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Mean raw prediction of the bagged ensemble for every scoring row."""
    return bagged_predictions(spark, tables_dir, run_ts, n_trees, seed, bags).select(
        "gtp", "datetime_msc", "prediction")


def fit_early_stopped(spark: SparkSession, tables_dir: str | Tables, rounds: int = DEFAULT_ROUNDS,
                      patience: int = EARLY_STOPPING_PATIENCE, seed: int = DEFAULT_SEED,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per boosting round, the validation RMSE, up to the stopping round."""
    rows = ML.feature_frame(ML.holdout_split(PD.model_inputs(spark, tables_dir, run_ts), seed))
    _, curve, best = early_stopped(rows, ML.BoostConfig(), rounds, patience)
    rows.unpersist()
    schema = T.StructType([T.StructField("round_no", T.IntegerType()),
                           T.StructField("valid_rmse", T.DoubleType()),
                           T.StructField("best", T.BooleanType())])
    return spark.createDataFrame([(i + 1, float(v), i + 1 == best) for i, v in enumerate(curve)], schema)


def feature_importance(spark: SparkSession, tables_dir: str | Tables, n_trees: int = DEFAULT_TREES,
                       seed: int = DEFAULT_SEED, bags: int = 3,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Splits per feature over every tree of every bag.

    The models are saved to the work folder and their node tables are
    counted with a Spark aggregation.
    """
    models = _bagged_models(spark, tables_dir, run_ts, n_trees, seed, bags)
    return ML.split_counts(spark, ML.save_models(models, fresh_path(spark, "models")))


@dataclass
class FittedRun:
    """What a forecast run learns from its past: the bagged models and both peaks per site."""

    models: list
    recent: DataFrame
    seasonal: DataFrame

    def save(self, path: str) -> None:
        ML.save_models(self.models, f"{path}/models")
        self.recent.write.parquet(f"{path}/recent-peak")
        self.seasonal.write.parquet(f"{path}/seasonal-peak")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedRun:
        return cls(ML.load_models(spark, f"{path}/models"), spark.read.parquet(f"{path}/recent-peak"),
                   spark.read.parquet(f"{path}/seasonal-peak"))


def fit_run(spark: SparkSession, tables_dir: str | Tables, run_ts: dt.datetime = DEFAULT_RUN_TS,
            config: ML.BoostConfig | None = None, seed: int = DEFAULT_SEED, days: int = TRAINING_LOOKBACK_DAYS,
            recent_days: int = RECENT_PEAK_LOOKBACK_DAYS, history_actuals: DataFrame | None = None, bags: int = 3) -> FittedRun:
    """Fit the bags and take both peaks; the training set is built once for all of them."""
    t = PD._tables(spark, tables_dir)
    train = PD.prepare_training_set(spark, t, run_ts, days).persist()
    rows = ML.feature_frame(PD.model_rows(train))
    recent = materialize(B.recent_peak(train, run_ts, recent_days))
    models = ML.fit_bagged(rows, config or ML.BoostConfig(n_trees=DEFAULT_TREES), seed, bags)
    rows.unpersist()
    train.unpersist()
    history = history_actuals if history_actuals is not None else actuals_since(t, None)
    return FittedRun(models, recent, materialize(M.seasonal_peak(history)))


def forecast_with(spark: SparkSession, tables_dir: str | Tables, fitted: FittedRun, run_ts: dt.datetime = DEFAULT_RUN_TS,
                  days: int = TRAINING_LOOKBACK_DAYS, forecast_id: str = FORECAST_ID,
                  load_time: dt.datetime | None = None, bias: float = BIAS_COEFFICIENT,
                  site_models: dict[str, list] | SiteModels | None = None) -> DataFrame:
    """Tomorrow's bounded forecast from what a run has fitted, computed once and not appended."""
    scored = bagged_predictions(spark, tables_dir, run_ts, models=fitted.models, days=days, bias=bias, site_models=site_models)
    ceilinged = B.forecast_ceiling(scored, fitted.recent, fitted.seasonal)
    return materialize(B.bound_forecast(ceilinged, F.col("prediction"), load_time or run_ts, forecast_id))


def _append(spark: SparkSession, rows: DataFrame, forecast_table: str | None) -> None:
    PF.append_forecast(spark, rows, forecast_table or PF.forecast_table_path(spark))
    counts = row_and_site_counts(rows).first()
    log.info("forecast: %s rows for %s sites", counts["row_count"], counts["site_count"])


def day_ahead_forecast(spark: SparkSession, tables_dir: str | Tables,
                       run_ts: dt.datetime = DEFAULT_RUN_TS, n_trees: int = DEFAULT_TREES,
                       seed: int = DEFAULT_SEED, forecast_table: str | None = None,
                       days: int = TRAINING_LOOKBACK_DAYS,
                       recent_days: int = RECENT_PEAK_LOOKBACK_DAYS,
                       forecast_id: str = FORECAST_ID,
                       history_actuals: DataFrame | None = None,
                       fitted_path: str | None = None, config: ML.BoostConfig | None = None,
                       bias: float = BIAS_COEFFICIENT, site_models: dict[str, list] | SiteModels | None = None) -> DataFrame:
    """The forecast job: fit bags, predict tomorrow, bound and append.

    ``history_actuals`` may supply maintained hourly actuals (see
    ``streaming.actuals``) for the seasonal ceiling.  With ``fitted_path`` the
    models and peaks are saved there, so the day can be forecast again without
    a fit.  ``config`` replaces the production settings, for example by
    ``tuning.stored_config``; ``bias`` and ``site_models`` may come from
    ``calibration.stored_bias`` and ``calibration.stored_site_models``.  Returns
    the rows appended to the forecast table.
    """
    fitted = fit_run(spark, tables_dir, run_ts, config or ML.BoostConfig(n_trees=n_trees), seed, days, recent_days, history_actuals)
    if fitted_path:
        fitted.save(fitted_path)
    rows = forecast_with(spark, tables_dir, fitted, run_ts, days, forecast_id, bias=bias, site_models=site_models)
    _append(spark, rows, forecast_table)
    return rows


def forecast_unmetered_sites(spark: SparkSession, tables_dir: str | Tables, run_ts: dt.datetime = DEFAULT_RUN_TS,
                             n_trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED, forecast_table: str | None = None) -> DataFrame:
    """Tomorrow's forecast of the sites without any meter history, appended to the forecast table.

    In each month and hour such a site is taken to generate at most the largest
    part of its capacity that a metered site has ever generated then, so it gets
    no output at night.  Returns the rows with that ceiling.
    """
    t = PD._tables(spark, tables_dir)
    fitted = fit_run(spark, t, run_ts, ML.BoostConfig(n_trees=n_trees), seed)
    scored = bagged_predictions(spark, t, run_ts, models=fitted.models).select(
        "gtp", "datetime_msc", "month", "hour", "def_power", "prediction")
    ceilinged = materialize(B.forecast_ceiling(scored, fitted.recent, fitted.seasonal))
    unmetered = ceilinged.join(B.unbounded_sites(ceilinged).select("gtp"), "gtp", "left_semi")
    shares = B.capacity_shares(fitted.seasonal, PD.site_capacity(spark, t))
    bounded = materialize(B.capped_forecast(B.with_borrowed_ceiling(unmetered, shares), F.col("prediction")))
    _append(spark, B.forecast_rows(bounded, run_ts), forecast_table)
    return B.forecast_rows(bounded, run_ts, extra=("ceiling",))


def daily_forecast_run(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       n_trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED,
                       batches_path: str | None = None, forecast_table: str | None = None,
                       days: int = TRAINING_LOOKBACK_DAYS,
                       history_actuals: DataFrame | None = None, fitted_path: str | None = None,
                       fetched_before: dt.datetime | None = None) -> DataFrame:
    """The whole daily job: ingest today's responses, then forecast.

    The forecast stage reads the stored history (with the batch just
    appended), so it can be rerun alone with ``day_ahead_forecast`` on
    ``history_tables`` without fetching again.
    """
    PI.ingest_weather(spark, tables_dir, batches_path, fetched_before=fetched_before)
    history = PI.history_tables(spark, tables_dir, batches_path)
    return day_ahead_forecast(spark, history, run_ts, n_trees, seed, forecast_table, days,
                              history_actuals=history_actuals, fitted_path=fitted_path)


def reissue_forecast(spark: SparkSession, tables_dir: str, morning: DataFrame, fitted_path: str, batches_path: str,
                     run_ts: dt.datetime, update_ts: dt.datetime, forecast_table: str | None = None,
                     days: int = TRAINING_LOOKBACK_DAYS) -> DataFrame:
    """Ingest what was fetched before ``update_ts`` and forecast again with the saved run of ``run_ts``.

    Each row comes with the load time of its weather and the value of
    ``morning``, the rows of the earlier run.
    """
    PI.ingest_weather(spark, tables_dir, batches_path, fetched_before=update_ts)
    history = PI.history_tables(spark, tables_dir, batches_path)
    rows = forecast_with(spark, history, FittedRun.load(spark, fitted_path), run_ts, days, load_time=update_ts)
    _append(spark, rows, forecast_table)
    used = PD.prepare_scoring_set(spark, history, run_ts, days).select(
        "gtp", F.col("datetime_msc").alias("dt"), F.col("loadtime").alias("weather_time"))
    return (rows.join(used, ["gtp", "dt"]).join(morning.select("gtp", "dt", F.col("value").alias("morning_value")), ["gtp", "dt"], "left")
                .select(*rows.columns, "weather_time", "morning_value"))


def intraday_forecast(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      update_ts: dt.datetime = DEFAULT_RUN_TS + dt.timedelta(hours=2), n_trees: int = DEFAULT_TREES,
                      seed: int = DEFAULT_SEED, work_path: str | None = None) -> DataFrame:
    """The morning run, and tomorrow's forecast reissued from the weather that came in since.

    Batches, the fitted run and the forecast table are kept under ``work_path``.
    """
    work = work_path or fresh_path(spark, "intraday")
    morning = daily_forecast_run(spark, tables_dir, run_ts, n_trees, seed, f"{work}/weather", f"{work}/forecast",
                                 fitted_path=f"{work}/fitted", fetched_before=run_ts)
    return reissue_forecast(spark, tables_dir, morning, f"{work}/fitted", f"{work}/weather", run_ts, update_ts, f"{work}/forecast")


def _past_runs(spark: SparkSession, tables_dir: str | Tables, instants: list[dt.datetime], n_trees: int, seed: int,
               parallelism: int) -> DataFrame:
    """What runs at these instants would have forecast; a fit is a chain of short jobs, so some runs share the cluster."""
    t = PD._tables(spark, tables_dir)

    def run(then: dt.datetime) -> DataFrame:
        past = t.at(then)
        return forecast_with(spark, past, fit_run(spark, past, then, ML.BoostConfig(n_trees=n_trees), seed), then)

    with ThreadPoolExecutor(parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, instants))


def backfill_forecasts(spark: SparkSession, tables_dir: str | Tables, first_date: dt.date = dt.date(2024, 6, 12),
                       last_date: dt.date = dt.date(2024, 6, 14), n_trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED,
                       run_time: dt.time = dt.time(10), forecast_table: str | None = None, parallelism: int = 3) -> DataFrame:
    """The forecasts that the runs of missed days would have made, appended to the forecast table together.

    Each run sees the weather loaded and the readings taken before its own
    instant.  Some runs share the cluster at a time.
    """
    days = [first_date + dt.timedelta(days=i) for i in range((last_date - first_date).days + 1)]
    instants = [dt.datetime.combine(day, run_time) for day in days]
    rows = _past_runs(spark, tables_dir, instants, n_trees, seed, parallelism)
    _append(spark, rows, forecast_table)
    return rows


def latest_forecast(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    n_trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED,
                    forecast_table: str | None = None) -> DataFrame:
    """Current forecast per site-hour after the previous and today's runs.

    Runs the forecast for the day before and for the run day side by side and
    appends both to one forecast table, so their shared midnight overlaps, then
    reads the table back as versions.
    """
    table = forecast_table or fresh_path(spark, "forecast")
    rows = _past_runs(spark, tables_dir, [run_ts - dt.timedelta(days=1), run_ts], n_trees, seed, parallelism=2)
    _append(spark, rows, table)
    return PF.latest_forecast(spark, table)


def default_forecast_table(spark: SparkSession) -> str:
    return f"{work_root(spark)}/forecast"


def forecast_backtest(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                      days_back: int = 7, n_trees: int = DEFAULT_TREES,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Error of the forecast a past run would have made, against metered actuals.

    The forecast job runs as of ``run_ts - days_back``: it sees only weather
    loaded and readings taken by then (seasonal peaks included).  Its rows
    are then joined to the hourly actuals metered since, per site and hour.
    """
    past = run_ts - dt.timedelta(days=days_back)
    then = Tables(spark, tables_dir, as_of=past)
    rows = day_ahead_forecast(spark, then, past, n_trees, seed,
                              forecast_table=fresh_path(spark, "backtest"))
    now = Tables(spark, tables_dir)
    actuals = actuals_since(now, midnight_offset(past, 1)).select(
        "gtp", "dt", F.col("fact").alias("actual"))
    err = F.col("value") - F.col("actual")
    scored = rows.join(actuals, ["gtp", "dt"]).where(
        F.col("actual").isNotNull() & F.col("value").isNotNull())
    return scored.groupBy("gtp").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.sum("actual").alias("actual_energy"),
        F.sum("value").alias("forecast_energy"))
