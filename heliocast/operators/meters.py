"""Meter side: generation channels, readings and hourly site actuals."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliocast.constants import (
    EXCLUDED_METER_CODES,
    GENERATION_NAME_PATTERN,
    GENERATION_PARAM_ID,
    SEASONAL_PEAK_FLOOR,
)
from heliocast.functions.columns import (
    hour_floor,
    round_energy,
    site_code_from_name,
    ts_lit,
    zero_below,
)
from heliocast.operators.common import bounded_broadcast


def point_site_codes(points: DataFrame) -> DataFrame:
    """Each meter point with the site code cut from the end of its name."""
    return points.select("ID_Point", site_code_from_name("PointName").alias("gtp"))


def generation_points(points: DataFrame, point_params: DataFrame,
                      pattern: str = GENERATION_NAME_PATTERN,
                      excluded: tuple[str, ...] = EXCLUDED_METER_CODES,
                      param_id: int = GENERATION_PARAM_ID) -> DataFrame:
    """Channels measuring a solar site's active generation.

    Name pattern and exclusions are literal and case-sensitive.
    """
    name = F.col("PointName")
    keep = name.like(pattern)
    if excluded:
        keep = keep & ~reduce(lambda a, b: a | b, [name.contains(code) for code in excluded])
    named = points.where(keep).select("ID_Point", "PointName")
    channels = point_params.where(F.col("ID_Param") == F.lit(param_id)).select("ID_PP", "ID_Point")
    return (channels.join(named, "ID_Point")
                    .select("ID_PP", "ID_Point", "PointName",
                            site_code_from_name("PointName").alias("gtp")))


def meter_readings(channels: DataFrame, point_mains: DataFrame,
                   since: dt.datetime | None = None) -> DataFrame:
    """Readings of generation channels with their site code.

    The channel list is a dimension bounded by the number of meters; it is
    broadcast after a size check, so the reading table is never shuffled for
    this join.  ``since`` filters on reading time and reaches the scan.
    """
    readings = point_mains
    if since is not None:
        readings = readings.where(F.col("DT") >= ts_lit(since))
    dim = bounded_broadcast(channels.select("ID_PP", "gtp"))
    return readings.join(dim, "ID_PP").select("ID_PP", "gtp", "DT", "Val")


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Per site and calendar hour: earliest reading time, energy sum, count.

    A partial aggregate runs before the shuffle, so even a site reading every
    minute sends one row per hour and task; the key includes the hour, so a
    very large site spreads over many reducers.
    """
    return (readings.groupBy("gtp", hour_floor("DT").alias("_hour"))
                    .agg(F.min("DT").alias("dt"),
                         F.sum("Val").alias("fact"),
                         F.count(F.lit(1)).alias("readings"))
                    .select("gtp", "dt", "fact", "readings"))


def hourly_actuals(channels: DataFrame, point_mains: DataFrame,
                   since: dt.datetime | None = None) -> DataFrame:
    """Hourly metered generation per site, rounded to hundreds (the label)."""
    rolled = hourly_rollup(meter_readings(channels, point_mains, since))
    return rolled.select("gtp", "dt", round_energy("fact").alias("fact"))


def seasonal_peak(actuals: DataFrame, floor: float = SEASONAL_PEAK_FLOOR) -> DataFrame:
    """Largest hourly generation per site, month and hour of day, all years."""
    return (actuals.groupBy("gtp",
                            F.month("dt").alias("month"),
                            F.hour("dt").alias("hour"))
                   .agg(F.max("fact").alias("fact"))
                   .select("gtp", "month", "hour", zero_below("fact", floor).alias("fact")))


def outages(channels: DataFrame, point_mains: DataFrame, run_ts: dt.datetime, since: dt.datetime) -> DataFrame:
    """Runs of hours in which a channel delivered nothing, from its first reading on.

    Runs lie between an hour with readings and the next one, so empty hours are
    never listed.  Hours are numbered per site over all its channels; the
    numbers skipped between two readings of one channel are the hours in which
    only others delivered.  A run that reaches the last full hour is ongoing.
    """
    end = run_ts.replace(minute=0, second=0, microsecond=0)
    counted = meter_readings(channels, point_mains.where((F.col("DT") < ts_lit(end)) & F.col("Val").isNotNull()), since)
    hours = counted.select("ID_PP", "gtp", hour_floor("DT").alias("hour")).distinct()
    site, channel = Window.partitionBy("gtp"), Window.partitionBy("gtp", "ID_PP").orderBy("hour")
    hour = F.expr("INTERVAL '1' HOUR")
    runs = (hours.withColumn("number", F.dense_rank().over(site.orderBy("hour")))
                 .withColumn("next", F.coalesce(F.lead("hour").over(channel), ts_lit(end)))
                 .withColumn("next_number", F.coalesce(F.lead("number").over(channel), F.max("number").over(site) + 1))
                 .where(F.col("next") > F.col("hour") + hour))
    apart = F.datediff("next", "hour") * 24 + F.hour("next") - F.hour("hour")
    return runs.select("ID_PP", "gtp", (F.col("hour") + hour).alias("first_hour"), (F.col("next") - hour).alias("last_hour"),
                       (apart - 1).cast("long").alias("hours"), (F.col("next") == ts_lit(end)).alias("ongoing"),
                       (F.col("next_number") - F.col("number") - 1).cast("long").alias("partial_hours"))
