"""Runs that start from stored state: saved fits, missed days, compacted history; and their checks."""

import contextlib
import datetime as dt
import io
import threading
import time

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from heliocast.operators import history as H
from heliocast.operators import quality as Q
from heliocast.operators.datasets import latest_weather
from heliocast.plans import datasets as PD
from heliocast.plans import history as PH
from heliocast.plans import model as PM
from heliocast.plans import quality as PQ
from heliocast.sources.tables import Tables

RUN = dt.datetime(2024, 6, 15, 10)


def test_lookback_on_a_compacted_history_reads_only_its_days(spark, scratch):
    d = data_dir("odd")
    PH.compact_weather_history(spark, d, scratch)
    again = PH.compact_weather_history(spark, PH.compacted_tables(spark, d, scratch), scratch)
    assert again.where("rows_before <> rows_after").isEmpty()
    t = PH.compacted_tables(spark, d, scratch)
    assert spark.read.parquet(f"{scratch}/versions").count() == 2
    lookback = PD.weather_lookback(spark, t)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        lookback.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(load_date" in out.getvalue() and "load_date" not in lookback.columns
    for as_of in (RUN, dt.datetime(2024, 5, 3, 9)):
        old, new = (latest_weather(x.at(as_of).weather()) for x in (Tables(spark, d), t))
        assert old.columns == new.columns and H.fingerprint(old) == H.fingerprint(new)
    a, b = (PD.prepare_training_set(spark, x) for x in (d, t))
    assert H.fingerprint(a) == H.fingerprint(b)


def test_a_reissued_forecast_changes_only_with_its_weather(spark, scratch):
    d = data_dir("sf0.1")
    rows = PM.intraday_forecast(spark, d, n_trees=3, work_path=scratch).collect()
    assert rows and {r.load_time for r in rows} == {dt.datetime(2024, 6, 15, 12)}
    fetched_later = {r.gtp for r in rows if r.weather_time >= RUN}
    assert all(r.value == r.morning_value for r in rows if r.gtp not in fetched_later)
    stored = spark.read.parquet(f"{scratch}/forecast")
    assert stored.where(F.col("load_time") == F.lit("2024-06-15 12:00:00").cast("timestamp_ntz")).count() == len(rows)
    from heliocast.plans.ingest import history_tables
    again = PM.forecast_with(spark, history_tables(spark, d, f"{scratch}/weather"), PM.FittedRun.load(spark, f"{scratch}/fitted"), RUN)
    assert {(r.gtp, r.dt): r.value for r in again.collect()} == {(r.gtp, r.dt): r.value for r in rows}


def test_missed_days_see_only_their_past(spark, scratch):
    d, day = data_dir("sf0.01"), dt.date(2024, 6, 13)
    several = PM.backfill_forecasts(spark, d, day, dt.date(2024, 6, 14), n_trees=2, forecast_table=f"{scratch}/all")
    # The same tables without anything that came in later.
    for name in ("weather", "point_mains"):
        time_col = {"weather": "loadtime", "point_mains": "DT"}[name]
        Tables(spark, d).read(name).where(F.col(time_col) < F.lit("2024-06-13 10:00:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/past/{name}.parquet")
    for name in ("sites", "points", "point_params"):
        Tables(spark, d).read(name).write.parquet(f"{scratch}/past/{name}.parquet")
    alone = PM.backfill_forecasts(spark, f"{scratch}/past", day, day, n_trees=2, forecast_table=f"{scratch}/one")
    first = several.where(F.to_date("load_time") == F.lit(day))
    assert first.count() and H.fingerprint(first) == H.fingerprint(alone)
    assert spark.read.parquet(f"{scratch}/all").count() == several.count() > first.count()


def test_input_drift_skips_null_and_nan(spark):
    schema = "a double, b double, c double"
    nan = float("nan")
    train = spark.createDataFrame([(0.0, 1.0, None), (-0.0, 3.0, nan), (2.0, nan, None), (None, 5.0, None)], schema)
    score = spark.createDataFrame([(0.0, 0.0, 1.0), (2.5, 5.0, 2.0), (nan, None, 0.0)], schema)
    got = {r.feature: tuple(r)[1:] for r in Q.input_drift(train, score, ("a", "b", "c")).collect()}
    assert got == {"a": (3, 2, 0.0, 2.0, pytest.approx(2 / 3), 0.5, 1), "b": (3, 2, 1.0, 5.0, 0.0, 0.5, 1),
                   "c": (0, 3, None, None, None, pytest.approx(1 / 3), None)}
    assert Q.input_drift(train, score.limit(0), ("a",)).first().outside == 0


def test_readiness_counts_match_the_sets(spark):
    d = data_dir("sf0.1")
    rows = {r.gtp: r for r in PQ.forecast_readiness(spark, d).collect()}
    capacity = {r.gtp: r.def_power for r in PD.site_capacity(spark, d).collect()}
    assert set(capacity) <= set(rows) and all(rows[g].def_power == p for g, p in capacity.items())
    labelled = {r.gtp: r["count"] for r in PD.prepare_training_set(spark, d).groupBy("gtp").count().collect()}
    assert {g: r.labelled_hours for g, r in rows.items() if r.labelled_hours} == labelled
    assert all(0 <= r.fresh_hours <= r.scoring_hours <= 25 and r.ceiling_hours <= r.scoring_hours for r in rows.values())
    assert all((r.oldest_load is None) == (r.scoring_hours == 0) for r in rows.values())


@pytest.fixture(scope="module")
def feature_rows(spark):
    from heliocast.operators import model as ML
    return ML.feature_frame(PD.model_inputs(spark, data_dir("sf0.001")))


def test_both_runs_of_the_latest_forecast_are_fitted_at_once(spark, scratch, monkeypatch):
    both, fit = threading.Barrier(2), PM.fit_run

    def met(*args, **kwargs):
        both.wait(60)
        return fit(*args, **kwargs)

    monkeypatch.setattr(PM, "fit_run", met)
    rows = PM.latest_forecast(spark, data_dir("sf0.001"), n_trees=1, forecast_table=scratch)
    assert 0 < rows.count() < spark.read.parquet(scratch).count()
