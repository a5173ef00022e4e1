"""Hand-worked cases for the operators of the forecasting job."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from heliocast.functions.columns import encode_site, round_energy, site_code_from_name
from heliocast.operators import datasets as D
from heliocast.operators import meters as M
from heliocast.operators.common import keep_latest
from heliocast.operators.metrics import regression_metrics

T = dt.datetime
RUN = T(2024, 2, 10, 10, 0)


def test_site_code_from_name(spark):
    df = spark.createDataFrame(
        [("Генерация 5 {GVIE0011}",), ("Генерация 5 {GVIE0011}   ",), ("x",), ("",),
         ("abc",), ("Генерация {GVIE0011} (рез)",), ("ab\t",)], "n string")
    got = [r[0] for r in df.select(site_code_from_name("n")).collect()]
    assert got == ["GVIE0011", "GVIE0011", "", "", "ab", "11} (рез", "ab"]


def test_round_energy_ties_to_even(spark):
    df = spark.createDataFrame([(v,) for v in [50.0, 51.0, 150.0, 250.0, -50.0, -150.0]], "v double")
    got = [r[0] for r in df.select(round_energy("v")).collect()]
    assert got == [0.0, 100.0, 200.0, 200.0, 0.0, -200.0]
    assert all(math.copysign(1, g) == 1 for g in got if g == 0)


def test_encode_site(spark):
    ok = spark.createDataFrame([("GVIE0011",), ("GKZ00001",), ("GROZ0002",)], "gtp string")
    assert [r[0] for r in ok.select(encode_site("gtp")).collect()] == [10011, 200001, 30002]
    bad = spark.createDataFrame([("GXXX0001",)], "gtp string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        bad.select(encode_site("gtp")).collect()


def test_generation_points_pattern_and_exclusions(spark):
    points = spark.createDataFrame(
        [(1, "Генерация СЭС А {GVIE0011}"), (2, "Генерация СЭС Б {GVIE0012}"),
         (3, "Генерация СЭС В {GKZ00001}"), (4, "генерация СЭС Г {GVIE0020}"),
         (5, "Потребление {GVIE0030}")], "ID_Point long, PointName string")
    params = spark.createDataFrame(
        [(10, 1, 153), (11, 1, 154), (20, 2, 153), (30, 3, 153), (40, 4, 153), (50, 5, 153), (60, 9, 153)],
        "ID_PP long, ID_Point long, ID_Param int")
    got = M.generation_points(points, params).collect()
    assert [(r.ID_PP, r.gtp) for r in got] == [(10, "GVIE0011")]


def test_hourly_rollup_labels_hour_by_first_reading(spark):
    channels = spark.createDataFrame([(1, "GVIE0011")], "ID_PP long, gtp string")
    mains = spark.createDataFrame(
        [(1, T(2024, 2, 9, 10, 0), 120.0), (1, T(2024, 2, 9, 10, 30), 130.0),
         (1, T(2024, 2, 9, 11, 30), 160.0), (2, T(2024, 2, 9, 11, 0), 999.0)],
        "ID_PP long, DT timestamp_ntz, Val double")
    got = sorted((r.dt, r.fact) for r in M.hourly_actuals(channels, mains).collect())
    assert got == [(T(2024, 2, 9, 10, 0), 200.0), (T(2024, 2, 9, 11, 30), 200.0)]
    raw = M.hourly_rollup(M.meter_readings(channels, mains)).collect()
    assert sorted((r.fact, r.readings) for r in raw) == [(160.0, 1), (250.0, 2)]


def test_seasonal_peak_floor(spark):
    act = spark.createDataFrame(
        [("A", T(2023, 2, 1, 12, 0), 700.0), ("A", T(2024, 2, 3, 12, 0), 500.0),
         ("A", T(2024, 2, 3, 1, 0), -100.0), ("A", T(2024, 2, 4, 2, 0), None)],
        "gtp string, dt timestamp_ntz, fact double")
    got = {(r.month, r.hour): r.fact for r in M.seasonal_peak(act).collect()}
    assert got == {(2, 12): 700.0, (2, 1): 0.0, (2, 2): None}


def test_keep_latest_prefers_load_time_then_batch(spark):
    rows = [("A", T(2024, 1, 1), T(2023, 12, 8), 9, 1.0), ("A", T(2024, 1, 1), T(2023, 12, 9), 1, 2.0),
            ("A", T(2024, 1, 1), T(2023, 12, 9), 2, None)]
    df = spark.createDataFrame(rows, "gtp string, datetime_msc timestamp_ntz, loadtime timestamp_ntz, "
                                     "ingest_seq long, v double")
    got = D.latest_weather(df).collect()
    assert len(got) == 1 and got[0].ingest_seq == 2 and got[0].v is None
    assert keep_latest(df, ["gtp"], [F.col("ingest_seq").desc()]).first().v == 1.0


def test_site_capacity_and_scoring_window(spark):
    sites = spark.createDataFrame([("GVIE0011", 1.5), ("GXXX0001", 2.0), ("gvie0001", 1.0), ("GKZ00002", None)],
                                  "gtp string, def_power double")
    cap = {r.gtp: r.def_power for r in D.site_capacity(sites).collect()}
    assert cap == {"GVIE0011": 1500.0, "GKZ00002": None}
    hours = [T(2024, 2, 10) + dt.timedelta(hours=h) for h in range(96)]
    weather = spark.createDataFrame(
        [(g, h, T(2024, 2, 9, 8), 1) for g in ("GVIE0011", "GXXX0001") for h in hours],
        "gtp string, datetime_msc timestamp_ntz, loadtime timestamp_ntz, ingest_seq long")
    for p in D.WEATHER_PARAMS:
        weather = weather.withColumn(p, F.lit(1.0))
    score = D.scoring_set(weather, D.site_capacity(sites), RUN, 20)
    per_site = {r.gtp: (r.n, r.lo, r.hi, r.cap) for r in score.groupBy("gtp").agg(
        F.count("*").alias("n"), F.min("datetime_msc").alias("lo"), F.max("datetime_msc").alias("hi"),
        F.max("def_power").alias("cap")).collect()}
    assert per_site["GVIE0011"] == (25, T(2024, 2, 11), T(2024, 2, 12), 1500.0)
    assert per_site["GXXX0001"] == (25, T(2024, 2, 11), T(2024, 2, 12), None)


def test_regression_metrics(spark):
    df = spark.createDataFrame([("A", 1.0, 1.0), ("A", 2.0, 2.0), ("A", 3.0, 5.0), ("B", 4.0, 4.0)],
                               "gtp string, y double, p double")
    got = {r.gtp: r for r in regression_metrics(df, "y", "p", ["gtp"]).collect()}
    assert got["A"].n == 3 and got["A"].rmse == pytest.approx(math.sqrt(4 / 3))
    assert got["A"].r2 == pytest.approx(-1.0)
    assert got["B"].r2 is None


def test_latest_with_a_hot_key_of_copies(spark):
    # One site-hour carries a third of all rows as repeated copies of two
    # versions; the others have one version each.
    hot = [("HOT", T(2024, 1, 1), T(2023, 12, 30), 5, 1.0)] * 6000 + \
          [("HOT", T(2024, 1, 1), T(2023, 12, 31), 7, 2.0)] * 4000
    cold = [("C%03d" % (i % 500), T(2024, 1, 1) + dt.timedelta(hours=i // 500), T(2023, 12, 31), 1, float(i))
            for i in range(20000)]
    df = spark.createDataFrame(hot + cold, "gtp string, datetime_msc timestamp_ntz, loadtime timestamp_ntz, "
                                           "ingest_seq long, v double").repartition(8)
    out = D.latest_weather(df)
    assert out.count() == 20001
    assert out.where("gtp = 'HOT'").first().v == 2.0


def test_rollup_with_a_hot_hour(spark):
    channels = spark.createDataFrame([(1, "HOT"), (2, "COLD")], "ID_PP long, gtp string")
    rows = [(1, T(2024, 1, 1, 10, m % 60, m % 7), 1.0) for m in range(9000)] + \
           [(2, T(2024, 1, 1) + dt.timedelta(minutes=30 * i), 2.0) for i in range(18000)]
    mains = spark.createDataFrame(rows, "ID_PP long, DT timestamp_ntz, Val double").repartition(8)
    got = {r.gtp: r for r in M.hourly_rollup(M.meter_readings(channels, mains)).where("gtp = 'HOT'").collect()}
    assert got["HOT"].fact == 9000.0 and got["HOT"].readings == 9000
    assert got["HOT"].dt == T(2024, 1, 1, 10, 0, 0)


def test_hour_floor_ignores_the_session_zone(spark):
    from heliocast.functions.columns import hour_floor

    df = spark.createDataFrame([(T(2024, 3, 31, 2, 30, 7),), (T(1900, 1, 1, 4, 59),)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = [r[0] for r in df.select(hour_floor("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [T(2024, 3, 31, 2, 0), T(1900, 1, 1, 4, 0)]
