"""Weather side: capacity, latest forecasts and the training and scoring sets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.constants import MW_TO_KW, SITE_FAMILY_DIGITS, WEATHER_PARAMS
from heliocast.functions.columns import encode_site, midnight_offset, ts_lit
from heliocast.operators.common import bounded_broadcast, keep_latest
from heliocast.sources.tables import LOAD_DATE


def latest_first() -> list:
    """Version order of the weather history: latest load, then latest batch."""
    return [F.col("loadtime").desc(), F.col("ingest_seq").desc()]


def site_capacity(sites: DataFrame, families: tuple[str, ...] | None = None,
                  factor: float = MW_TO_KW) -> DataFrame:
    """Registered solar sites with capacity in kW; unknown capacity stays NULL.

    A code qualifies if it contains a family literally and case-sensitively.
    """
    families = families or tuple(f for f, _ in SITE_FAMILY_DIGITS)
    keep = reduce(lambda a, b: a | b, [F.col("gtp").contains(f) for f in families])
    return sites.where(keep).select("gtp", (F.col("def_power") * F.lit(factor)).alias("def_power"))


def site_codes(capacity: DataFrame) -> DataFrame:
    """Numeric model code of every covered site."""
    return capacity.select("gtp", encode_site("gtp").alias("site_code"))


def latest_weather(weather: DataFrame) -> DataFrame:
    """Current version of each site-hour: latest load, then latest batch."""
    return keep_latest(weather, ["gtp", "datetime_msc"], latest_first()).drop(LOAD_DATE)


def weather_lookback(weather: DataFrame, run_ts: dt.datetime, days: int) -> DataFrame:
    """History rows loaded since midnight ``days`` before the run date.

    The cut is on load time, as a filter the Parquet scan receives.  A history
    divided by load date is read from the folders of those days alone.
    """
    since = midnight_offset(run_ts, -days)
    if LOAD_DATE in weather.columns:
        weather = weather.where(F.col(LOAD_DATE) >= F.lit(since.date())).drop(LOAD_DATE)
    return weather.where(F.col("loadtime") >= ts_lit(since))


def with_calendar(df: DataFrame, time_col: str = "datetime_msc") -> DataFrame:
    return (df.withColumn("month", F.month(time_col).cast("int"))
              .withColumn("hour", F.hour(time_col).cast("int")))


def _latest_in_lookback(weather: DataFrame, run_ts: dt.datetime, days: int,
                        hour_filter) -> DataFrame:
    # The hour filter is on the dedupe key, so it is applied before the
    # window: rows outside the needed hours are never shuffled.
    return latest_weather(weather_lookback(weather, run_ts, days).where(hour_filter))


def training_weather(weather: DataFrame, run_ts: dt.datetime, days: int) -> DataFrame:
    """Latest forecast of every past site-hour (at or before the run instant)."""
    return with_calendar(_latest_in_lookback(
        weather, run_ts, days, F.col("datetime_msc") <= ts_lit(run_ts)))


def scoring_window(run_ts: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Next day, both midnights included: 25 hours."""
    return midnight_offset(run_ts, 1), midnight_offset(run_ts, 2)


def scoring_set(weather: DataFrame, capacity: DataFrame, run_ts: dt.datetime,
                days: int) -> DataFrame:
    """Latest forecast of every next-day site-hour, with capacity.

    Every site with weather is scored, registered or not.
    """
    lo, hi = scoring_window(run_ts)
    latest = with_calendar(_latest_in_lookback(
        weather, run_ts, days, F.col("datetime_msc").between(ts_lit(lo), ts_lit(hi))))
    joined = latest.join(bounded_broadcast(capacity), "gtp", "left")
    return joined.select("gtp", "datetime_msc", "loadtime", *WEATHER_PARAMS,
                         "month", "hour", "def_power")


def attach_actuals(weather_rows: DataFrame, actuals: DataFrame) -> DataFrame:
    """Weather rows with the label of exactly the same site and hour.

    An hour labelled by a reading after :00 matches nothing and is dropped.
    Both sides are one row per site-hour, so this is a shuffle join on
    ``(gtp, datetime_msc)``, the key the weather dedupe already partitioned on.
    """
    labels = actuals.where(F.col("fact").isNotNull()).select(
        "gtp", F.col("dt").alias("datetime_msc"), "fact")
    return weather_rows.join(labels, ["gtp", "datetime_msc"], "inner")


def training_set(weather: DataFrame, capacity: DataFrame, actuals: DataFrame,
                 run_ts: dt.datetime, days: int) -> DataFrame:
    """Labelled past site-hours with their latest forecast and capacity."""
    labelled = attach_actuals(training_weather(weather, run_ts, days), actuals)
    joined = labelled.join(bounded_broadcast(capacity), "gtp", "left")
    return joined.select("gtp", "datetime_msc", *WEATHER_PARAMS, "month", "hour",
                         "def_power", "fact")


def label_coverage(weather: DataFrame, actuals: DataFrame, run_ts: dt.datetime,
                   days: int) -> DataFrame:
    """Per site: past weather hours, those that get a label, and label hours."""
    hours = training_weather(weather, run_ts, days).select("gtp", "datetime_msc")
    labels = actuals.select("gtp", F.col("dt").alias("datetime_msc"),
                            F.col("fact").isNotNull().alias("_has_label"))
    per_site = (hours.join(labels, ["gtp", "datetime_msc"], "left")
                     .groupBy("gtp")
                     .agg(F.count(F.lit(1)).alias("hours"),
                          F.count(F.when(F.col("_has_label"), F.lit(1))).alias("labelled")))
    actual_hours = actuals.groupBy("gtp").agg(F.count(F.lit(1)).alias("actual_hours"))
    return (per_site.join(actual_hours, "gtp", "left")
                    .select("gtp", "hours", "labelled",
                            F.coalesce("actual_hours", F.lit(0)).cast("long").alias("actual_hours")))
