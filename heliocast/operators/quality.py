"""Data-quality reports over the meter readings and the weather history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.constants import SOLAR_RADIATION, WEATHER_PARAMS
from heliocast.functions.columns import midnight_offset, ts_lit

# Readings stamped before this instant carry a placeholder date, not a time.
PLACEHOLDER_BEFORE = dt.datetime(1901, 1, 1)


def meter_data_quality(readings: DataFrame) -> DataFrame:
    """Per generation channel: the defects that cost labels or distort them.

    ``repeated`` counts whole rows beyond their first copy, ``revised_times``
    reading times with more than one distinct value, ``off_grid`` readings
    not at :00 or :30 on the second.  Aggregation runs in three levels
    (row, reading time, channel); every level is keyed finer than the
    channel, so a channel holding a large share of rows still spreads.
    """
    per_row = readings.groupBy("ID_PP", "gtp", "DT", "Val").agg(F.count(F.lit(1)).alias("_n"))
    per_time = per_row.groupBy("ID_PP", "gtp", "DT").agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_repeated"),
        F.countDistinct("Val").alias("_values"),
        F.sum(F.when(F.col("Val").isNull(), F.col("_n")).otherwise(0)).alias("_nulls"),
        F.sum(F.when(F.col("Val") < 0, F.col("_n")).otherwise(0)).alias("_negative"))
    placeholder = F.col("DT") < ts_lit(PLACEHOLDER_BEFORE)
    off_grid = ~F.minute("DT").isin(0, 30) | (F.second("DT") != 0)
    real_dt = F.when(~placeholder, F.col("DT"))
    return per_time.groupBy("ID_PP", "gtp").agg(
        F.sum("_rows").cast("long").alias("readings"),
        F.sum("_repeated").cast("long").alias("repeated"),
        F.count(F.when(F.col("_values") > 1, F.lit(1))).cast("long").alias("revised_times"),
        F.sum("_nulls").cast("long").alias("null_values"),
        F.sum("_negative").cast("long").alias("negative_values"),
        F.sum(F.when(placeholder, F.col("_rows")).otherwise(0)).cast("long").alias("placeholder_stamps"),
        F.sum(F.when(off_grid & ~placeholder, F.col("_rows")).otherwise(0)).cast("long").alias("off_grid"),
        F.min(real_dt).alias("first_dt"), F.max(real_dt).alias("last_dt"))


def weather_versions(weather: DataFrame, param: str = SOLAR_RADIATION) -> DataFrame:
    """Per site: forecast hours, versions per hour and revisions of ``param``.

    Whole repeated rows are one version.  ``revised_hours`` counts hours
    whose latest version changed ``param`` against the version before it.
    Only the two latest versions per hour are kept by the window (a group
    limit applied before the shuffle).
    """
    versions = weather.select("gtp", "datetime_msc", "loadtime", "ingest_seq", param).dropDuplicates(
        ["gtp", "datetime_msc", "loadtime", "ingest_seq"])
    counts = versions.groupBy("gtp", "datetime_msc").agg(F.count(F.lit(1)).alias("_versions"))
    w = Window.partitionBy("gtp", "datetime_msc").orderBy(F.col("loadtime").desc(), F.col("ingest_seq").desc())
    top2 = versions.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    pair = top2.groupBy("gtp", "datetime_msc").agg(
        F.max(F.when(F.col("_r") == 2, F.lit(True))).alias("_has_prev"),
        F.first(F.when(F.col("_r") == 1, F.col(param)), ignorenulls=True).alias("_last"),
        F.first(F.when(F.col("_r") == 2, F.col(param)), ignorenulls=True).alias("_prev"),
        F.max(F.when(F.col("_r") == 1, F.col(param).isNull())).alias("_last_null"),
        F.max(F.when(F.col("_r") == 2, F.col(param).isNull())).alias("_prev_null"))
    changed = F.col("_has_prev") & ~(
        (F.col("_last_null") & F.col("_prev_null"))
        | (~F.col("_last_null") & ~F.col("_prev_null") & (F.col("_last") == F.col("_prev"))))
    per_hour = pair.join(counts, ["gtp", "datetime_msc"])
    return per_hour.groupBy("gtp").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("_versions").cast("long").alias("versions"),
        F.max("_versions").cast("long").alias("max_versions"),
        F.count(F.when(changed, F.lit(1))).alias("revised_hours"))


def input_drift(train: DataFrame, score: DataFrame, params: tuple[str, ...] = WEATHER_PARAMS) -> DataFrame:
    """Per weather parameter the range the model learned from, and how many scoring values leave it.

    Each set is read once for all parameters.  Null and NaN are not values.
    """
    def values(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    def per_param(rows: DataFrame, stats: Callable[[str], dict[str, Column]]) -> DataFrame:
        structs = [F.struct(F.lit(p).alias("feature"), *(c.alias(name) for name, c in stats(p).items())) for p in params]
        return rows.agg(F.array(*structs).alias("stats")).select(F.inline("stats"))

    def zero_share(name: str) -> Column:
        return F.avg((values(name) == 0).cast("double"))

    learned = per_param(train, lambda p: {
        "train_values": F.count(values(p)), "train_min": F.min(values(p)), "train_max": F.max(values(p)), "train_zero_share": zero_share(p)})
    # One row per parameter.
    known = {r.feature: r for r in learned.collect()}

    def beyond(name: str) -> Column:
        if not known[name].train_values:
            return F.lit(None).cast("long")
        return F.count_if((values(name) < known[name].train_min) | (values(name) > known[name].train_max))

    scored = per_param(score, lambda p: {
        "score_values": F.count(values(p)), "score_zero_share": zero_share(p), "outside": beyond(p)})
    return train.sparkSession.createDataFrame(list(known.values()), learned.schema).join(scored, "feature").select(
        "feature", "train_values", "score_values", "train_min", "train_max", "train_zero_share", "score_zero_share", "outside")


def forecast_readiness(capacity: DataFrame, channels: DataFrame, scoring: DataFrame, labelled: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Per site, what tomorrow's forecast has to go by.

    ``scoring`` are the scoring rows with their ceiling, ``labelled`` the training rows.
    """
    fresh = F.col("loadtime") >= ts_lit(midnight_offset(run_ts, 0))
    hours = scoring.groupBy("gtp").agg(
        F.count(F.lit(1)).alias("scoring_hours"), F.count_if(fresh).alias("fresh_hours"),
        F.min("loadtime").alias("oldest_load"), F.count("ceiling").alias("ceiling_hours"))
    labels = labelled.groupBy("gtp").agg(F.count(F.lit(1)).alias("labelled_hours"))
    sites = capacity.select("gtp").union(channels.select("gtp")).union(hours.select("gtp")).distinct()
    found = sites.join(capacity, "gtp", "left").join(hours, "gtp", "left").join(labels, "gtp", "left")
    return found.na.fill(0, ["scoring_hours", "fresh_hours", "labelled_hours", "ceiling_hours"]).select(
        "gtp", "def_power", "scoring_hours", "fresh_hours", "oldest_load", "labelled_hours", "ceiling_hours")
