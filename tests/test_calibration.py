"""Bias calibration, models per site, and forecasts of sites without meters."""

import datetime as dt
import math

import pytest
from compare import data_dir
from heliocast.plans import forecast as PF
from heliocast.plans import model as PM

RUN = dt.datetime(2024, 6, 15, 10)


def test_unmetered_sites_stay_under_the_borrowed_ceiling(spark, scratch):
    d = data_dir("sf0.01")
    rows = PM.forecast_unmetered_sites(spark, d, n_trees=2, forecast_table=scratch)
    found = rows.collect()
    sites = {r.gtp: r for r in PF.unbounded_scoring_sites(spark, d).collect()}
    assert found and {r.gtp for r in found} == set(sites) and len(found) == sum(s.row_count for s in sites.values())
    assert all(r.value <= r.ceiling and (r.ceiling > 0 or r.value == 0) for r in found if r.ceiling is not None)
    assert spark.read.parquet(scratch).count() == len(found)
