"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest
from compare import data_dir

from heliocast.plans import datasets, forecast, meters


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tree_of(plan: str) -> list[str]:
    return plan.split("\n\n")[0].splitlines()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.1")


def test_dedupe_limits_each_key_before_the_shuffle(spark, tables):
    tree = tree_of(plan_of(datasets.latest_weather(spark, tables)))
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    exchange = [i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line]
    assert len(limits) == 2 and exchange
    assert limits[0] < exchange[0] < limits[1]


def test_lookback_and_window_reach_the_scan(spark, tables):
    plan = plan_of(datasets.prepare_training_set(spark, tables))
    assert "GreaterThanOrEqual(loadtime,2024-03-27T00:00)" in plan
    assert "LessThanOrEqual(datetime_msc,2024-06-15T10:00)" in plan
    assert "GreaterThanOrEqual(DT,2024-03-27T00:00)" in plan
    score = plan_of(datasets.prepare_scoring_set(spark, tables))
    assert "GreaterThanOrEqual(datetime_msc,2024-06-16T00:00)" in score
    assert "LessThanOrEqual(datetime_msc,2024-06-17T00:00)" in score


def test_readings_are_not_shuffled_for_the_channel_join(spark, tables):
    plan = plan_of(meters.meter_readings(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_rollup_aggregates_before_the_shuffle(spark, tables):
    tree = tree_of(plan_of(meters.hourly_rollup(spark, tables)))
    aggs = [i for i, line in enumerate(tree) if "HashAggregate" in line]
    exchange = [i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line]
    assert len(aggs) == 2 and aggs[0] < exchange[0] < aggs[1]


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(meters.seasonal_peak(spark, tables))
    assert "ReadSchema: struct<ID_PP:bigint,DT:timestamp_ntz,Val:double>" in plan


@pytest.mark.parametrize("job", [datasets.prepare_training_set, forecast.forecast_ceiling,
                                 meters.hourly_actuals_history, datasets.label_coverage])
def test_no_python_in_the_plan(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
