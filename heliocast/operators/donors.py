"""Which station's forecast radiation follows a site's generation best.

Every site is compared with every donor.  Series are at most a lookback long,
so sites and donors are dealt into blocks, and each task correlates one block
of sites with one block of donors by a few matrix products.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Series in one block: 256 series of 80 days of hours are 4 MB.
BLOCK_SERIES = 256
# Correlations this close count as equal.
TIE = 1e-9
PAIRED = "gtp string, donor_gtp string, hours long, correlation double"


def _finite(name: str) -> F.Column:
    return F.abs(F.col(name)) < F.lit(math.inf)


def _blocks(series: DataFrame, block: str) -> tuple[DataFrame, int]:
    """One row per site with its hours and values, in blocks of bounded size."""
    rows = series.where(_finite("value")).groupBy("gtp").agg(F.collect_list(F.struct("hour", "value")).alias("_series"))
    rows = rows.select("gtp", F.col("_series.hour").alias("hours"), F.col("_series.value").alias("values"))
    count = max(1, math.ceil(series.select("gtp").distinct().count() / BLOCK_SERIES))
    return rows.withColumn(block, F.pmod(F.xxhash64("gtp"), F.lit(count)).cast("int")), count


def _matrix(rows: pd.DataFrame, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values around each series' mean, 0 where an hour is missing, and which hours are there."""
    values, there = np.zeros((len(rows), len(hours))), np.zeros((len(rows), len(hours)))
    for i, (at, series) in enumerate(zip(rows["hours"], rows["values"])):
        places = np.searchsorted(hours, at)
        values[i, places] = np.asarray(series) - np.mean(series)
        there[i, places] = 1.0
    return values, there


def correlations(sites: pd.DataFrame, donors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hours that each site and donor share, and Pearson's correlation over them; NaN if a side is constant."""
    hours = np.unique(np.concatenate([*sites["hours"], *donors["hours"]]))
    x, in_x = _matrix(sites, hours)
    y, in_y = _matrix(donors, hours)
    n = in_x @ in_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ in_y.T, in_x @ y.T
        raw_x, raw_y = (x * x) @ in_y.T, in_x @ (y * y).T
        var_x, var_y = raw_x - sum_x ** 2 / n, raw_y - sum_y ** 2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    # Where rounding may hide or feign a constant side, look at the shared values themselves.
    for i, j in np.argwhere((n > 0) & ((var_x <= 1e-6 * raw_x) | (var_y <= 1e-6 * raw_y))):
        shared = (in_x[i] > 0) & (in_y[j] > 0)
        a, b = x[i, shared], y[j, shared]
        constant = a.min() == a.max() or b.min() == b.max()
        found[i, j] = np.nan if constant else np.corrcoef(a, b)[0, 1]
    return n, found


def best_donors(facts: DataFrame, radiation: DataFrame, min_hours: int) -> DataFrame:
    """Per site, the donor whose radiation correlates best with its generation.

    Both sides have ``gtp``, ``hour`` and ``value``, one row per site and hour.
    Of several within ``TIE`` of the best, the first code wins.
    """
    sites, site_blocks = _blocks(facts, "site_block")
    donors, donor_blocks = _blocks(radiation, "donor_block")
    sites = sites.withColumn("donor_block", F.explode(F.sequence(F.lit(0), F.lit(donor_blocks - 1))))
    donors = donors.withColumn("site_block", F.explode(F.sequence(F.lit(0), F.lit(site_blocks - 1))))

    nothing = pd.DataFrame()

    def compare(site: pd.DataFrame, donor: pd.DataFrame) -> pd.DataFrame:
        if site.empty or donor.empty:
            return nothing
        n, found = correlations(site, donor)
        found[n < min_hours] = np.nan
        best = np.max(np.where(np.isnan(found), -np.inf, found), axis=1, keepdims=True)
        i, j = np.nonzero(found >= best - TIE)
        if not len(i):
            return nothing
        return pd.DataFrame({"gtp": site["gtp"].to_numpy()[i], "donor_gtp": donor["gtp"].to_numpy()[j],
                             "hours": n[i, j].astype("int64"), "correlation": found[i, j]})

    keys = ["site_block", "donor_block"]
    pairs = sites.groupBy(*keys).cogroup(donors.groupBy(*keys)).applyInPandas(compare, PAIRED)
    best = pairs.withColumn("_best", F.max("correlation").over(Window.partitionBy("gtp")))
    return (best.where(F.col("correlation") >= F.col("_best") - F.lit(TIE))
                .groupBy("gtp").agg(F.min_by(F.struct("donor_gtp", "hours", "correlation"), "donor_gtp").alias("_donor"))
                .select("gtp", "_donor.*"))


def own_correlation(facts: DataFrame, radiation: DataFrame, min_hours: int) -> DataFrame:
    """Correlation of each site's generation with the radiation stored under its own code."""
    pairs = (facts.where(_finite("value")).select("gtp", "hour", F.col("value").alias("x"))
                  .join(radiation.where(_finite("value")).select("gtp", "hour", F.col("value").alias("y")), ["gtp", "hour"]))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return (pairs.groupBy("gtp").agg(F.when((F.count(F.lit(1)) >= min_hours) & varies, F.corr("x", "y")).alias("current_correlation")))
