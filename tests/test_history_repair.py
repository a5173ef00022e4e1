"""Repair of the weather history, checked run by run and hour by hour; and the choice of weather donors."""

import math

import numpy as np
import pandas as pd
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from heliocast.constants import WEATHER_PARAMS
from heliocast.operators import donors as W
from heliocast.operators import history as H
from heliocast.plans import history as PH
from heliocast.plans import ingest as PI
from heliocast.sources.tables import Tables


def _same(a, b):
    """Equal values; null differs from 0, NaN equals NaN."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def brute_repair(spark, t, runs):
    """Ingest each run on its own, and compare its rows with the stored ones in plain Python."""
    responses, found = t.read("archived_payloads"), {}
    for seq in runs:
        run = PI.build_ingest(spark, responses.where(F.col("ingest_seq") == seq).drop("ingest_seq"), t.read("stations"), t.read("site_aliases"))
        new = {(r.gtp, r.datetime_msc): (r.loadtime, *(r[p] for p in WEATHER_PARAMS)) for r in run.batch.collect()}
        old, stored = {}, t.weather().where(F.col("ingest_seq") == seq).collect()
        for r in sorted(stored, key=lambda r: r.loadtime):
            old[r.gtp, r.datetime_msc] = (r.loadtime, *(r[p] for p in WEATHER_PARAMS))
        for key in set(new) | set(old):
            counts = found.setdefault((seq, key[0]), dict.fromkeys(("added", "changed", "unchanged", "kept", "removed"), 0))
            same = key in new and key in old and all(map(_same, new[key], old[key]))
            counts["kept" if key not in new else "added" if key not in old else "unchanged" if same else "changed"] += 1
            counts["removed"] -= key in old
        for r in stored:
            found[seq, r.gtp]["removed"] += 1
    return found


def test_repair_matches_a_run_by_run_version_and_settles(spark, scratch):
    d = data_dir("odd")
    rows = PH.repair_weather_history(spark, d, scratch).collect()
    some = sorted({r.ingest_seq for r in rows})[:3]
    assert {(r.ingest_seq, r.gtp): {k: r[k] for k in ("added", "changed", "unchanged", "kept", "removed")}
            for r in rows if r.ingest_seq in some} == brute_repair(spark, Tables(spark, d), some)
    assert sum(r.added + r.changed for r in rows) > 0
    repaired = PH.compacted_tables(spark, d, scratch)
    runs = Tables(spark, d).read("archived_payloads").select("ingest_seq").distinct()
    before, after = (t.weather().drop("load_date").join(runs, "ingest_seq", "left_anti") for t in (Tables(spark, d), repaired))
    assert H.fingerprint(before) == H.fingerprint(after)
    again = PH.repair_weather_history(spark, repaired, scratch)
    assert again.where("added + changed + removed > 0").isEmpty() and again.count() == len(rows)
    reasons = spark.read.parquet(f"{scratch}/rejects")
    assert reasons.where("reason IS NULL OR ingest_seq IS NULL").isEmpty() and not reasons.isEmpty()


def test_rows_compare_by_value(spark):
    schema = "ingest_seq long, gtp string, datetime_msc int, loadtime int, a double"
    nan = float("nan")
    old = spark.createDataFrame([(1, "x", 1, 5, -0.0), (1, "x", 2, 5, nan), (1, "x", 3, 5, None), (1, "x", 4, 5, 1.0),
                                 (1, "x", 4, 6, 2.0), (1, "x", 5, 5, 1.0), (1, "x", 5, 5, 1.0)], schema)
    new = spark.createDataFrame([(1, "x", 1, 5, 0.0), (1, "x", 2, 5, nan), (1, "x", 3, 5, 0.0), (1, "x", 6, 5, 1.0)], schema)
    matched = H.matched_batches(old, new, ("a",))
    assert {r.datetime_msc: r.status for r in matched.collect()} == {
        1: "unchanged", 2: "unchanged", 3: "changed", 4: "kept", 5: "kept", 6: "added"}
    assert {(r.datetime_msc, r.loadtime, r.a) for r in H.repaired_rows(matched).where("datetime_msc > 2").collect()} == {
        (3, 5, 0.0), (4, 6, 2.0), (5, 5, 1.0), (6, 5, 1.0)}
    assert tuple(H.repair_summary(matched).first()) == (1, "x", 1, 1, 2, 2, 2)


def test_block_correlations_equal_pairwise_ones():
    draw = np.random.default_rng(3)

    def series(constant=False):
        hours = np.sort(draw.choice(60, 40, replace=False))
        return {"hours": hours, "values": np.full(40, 1e6 + 0.1) if constant else 1e6 + draw.normal(size=40)}

    sites, donors = (pd.DataFrame([series(), series(), series(constant=True)]) for _ in range(2))
    n, found = W.correlations(sites, donors)
    for i, s in sites.iterrows():
        for j, d in donors.iterrows():
            both = pd.Series(s["values"], s["hours"]).to_frame("a").join(pd.Series(d["values"], d["hours"]).rename("b"), how="inner")
            assert n[i, j] == len(both)
            if 2 in (i, j):
                assert math.isnan(found[i, j])
            else:
                assert found[i, j] == pytest.approx(np.corrcoef(both["a"], both["b"])[0, 1], abs=1e-9)


def test_the_first_of_equal_donors_wins_whatever_the_block(spark, monkeypatch):
    monkeypatch.setattr(W, "BLOCK_SERIES", 1)
    schema = "gtp string, hour int, value double"
    facts = spark.createDataFrame([(g, h, float(h * h)) for g in ("s1", "s2") for h in range(6)] + [("s3", 0, 1.0)], schema)
    radiation = spark.createDataFrame([(g, h, float(h * h * k)) for g, k in (("d9", 1), ("d2", 3), ("d5", 2)) for h in range(6)]
                                      + [("d1", h, float(h)) for h in range(6)] + [("d0", h, None) for h in range(6)], schema)
    got = {r.gtp: (r.donor_gtp, r.hours) for r in W.best_donors(facts, radiation, 3).collect()}
    assert got == {"s1": ("d2", 6), "s2": ("d2", 6)}
