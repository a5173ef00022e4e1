"""Later batches, reruns and damaged responses: what a second run must not lose."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from heliocast.constants import WEATHER_PARAMS
from heliocast.plans import forecast, ingest
from heliocast.sources import payloads as P
from heliocast.sources.tables import SCHEMAS
from heliocast.streaming import weather as W

FETCHED = dt.datetime(2024, 6, 15, 7)


def body(value, hour="2024-06-16 00:00"):
    return json.dumps({"headers": [], "data": [[hour, *[value] * len(WEATHER_PARAMS)]]})


def payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["weather_payloads"])


def weather(spark, rows):
    """Rows of (site, hour, load hour, batch, value)."""
    return spark.createDataFrame(
        [(g, dt.datetime(2024, 6, 16, h), dt.datetime(2024, 6, 14, load), *[float(v)] * len(WEATHER_PARAMS), seq)
         if SCHEMAS["weather"].fieldNames()[-1] == "ingest_seq"
         else (g, dt.datetime(2024, 6, 16, h), dt.datetime(2024, 6, 14, load), seq, *[float(v)] * len(WEATHER_PARAMS))
         for g, h, load, seq, v in rows], SCHEMAS["weather"])


def test_stream_goes_on_after_a_batch_of_rejected_responses(spark, scratch):
    stations = spark.createDataFrame([(1, "GVIE0001")], "geo_id bigint, gtp string")
    rules = spark.createDataFrame([], "rule_no int, source_gtp string, target_gtp string")
    for text, value in ((body(1), 1.0), ("<html>busy</html>", 1.0), (body(2, "2024-06-16 01:00"), 2.0)):
        payloads(spark, [(1, FETCHED, text)]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        W.start_weather_ingest(spark, f"{scratch}/in", stations, rules, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        assert W.read_current_weather(spark, f"{scratch}/out").agg(F.max(WEATHER_PARAMS[0])).first()[0] == value
    assert W.read_current_weather(spark, f"{scratch}/out").count() == 2


def test_merge_with_other_columns_fails_and_keeps_the_table(spark, scratch):
    path = f"{scratch}/current"
    ingest.merge_current(spark, path, weather(spark, [("A", 0, 1, 1, 1), ("B", 0, 1, 1, 1)]))
    with pytest.raises(AnalysisException):
        ingest.merge_current(spark, path, weather(spark, [("A", 0, 2, 2, 2)]).withColumn("more", F.lit(1)))
    assert {r.gtp for r in spark.read.parquet(path).collect()} == {"A", "B"}


def test_rows_stored_after_a_merge_reach_the_current_table(spark, scratch):
    tables = f"{scratch}/tables"
    weather(spark, [("A", 0, 1, 25, 1), ("B", 0, 1, 25, 1)]).write.parquet(f"{tables}/weather.parquet")
    payloads(spark, [(1, FETCHED, body(5))]).write.parquet(f"{tables}/weather_payloads.parquet")
    spark.createDataFrame([(1, "A")], SCHEMAS["stations"]).write.parquet(f"{tables}/stations.parquet")
    spark.createDataFrame([], SCHEMAS["site_aliases"]).write.parquet(f"{tables}/site_aliases.parquet")

    def current():
        rows = ingest.upsert_latest_weather(spark, tables, f"{scratch}/current").collect()
        return {r.gtp: r[WEATHER_PARAMS[0]] for r in rows}

    assert current() == {"A": 5.0, "B": 1.0} == current()
    weather(spark, [("B", 0, 2, 26, 3), ("C", 0, 2, 27, 4)]).write.mode("append").parquet(f"{tables}/weather.parquet")
    assert current() == {"A": 5.0, "B": 3.0, "C": 4.0}


def test_batches_are_numbered_above_history_and_appended_batches(spark, scratch):
    tables = f"{scratch}/tables"
    weather(spark, [("A", 0, 1, 25, 1)]).write.parquet(f"{tables}/weather.parquet")
    weather(spark, [("A", 0, 1, 16, 1)]).write.parquet(f"{scratch}/batches")
    assert ingest.next_ingest_seq(ingest.history_tables(spark, tables, f"{scratch}/batches")) == 26


@pytest.mark.parametrize("text", [
    body(1) + " trailing", body(1) + body(1), body(1) + "," + body(1), body(1) + "] x", body(1, "2024-06-16 00:00\n"), "[1]"])
def test_damaged_responses_do_not_decode(spark, text):
    # Made-up responses, damaged on purpose.
    assert P.decode_weather(payloads(spark, [(1, FETCHED, text), (2, FETCHED, " " + body(1) + "\n")])).count() == 1


def test_responses_are_parsed_once(spark):
    plan = P.decode_weather(payloads(spark, [(1, FETCHED, body(1))]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 1


def test_last_appended_forecast_of_a_day_wins(spark, scratch):
    hour = dt.datetime(2024, 6, 16, 1)
    for value in (1.0, 2.0, 3.0):
        rows = spark.createDataFrame([("A", hour, 1, FETCHED, value)], "gtp string, dt timestamp_ntz, id_foreca int, load_time timestamp_ntz, value double")
        forecast.append_forecast(spark, rows, f"{scratch}/forecast")
    assert [r.value for r in forecast.latest_forecast(spark, f"{scratch}/forecast").collect()] == [3.0]
