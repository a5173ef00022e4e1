"""Weather ingest checked against a direct, row-by-row reading of its rules."""

import datetime as dt
import json
import random
import re

import pandas as pd
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from heliocast.constants import WEATHER_PARAMS
from heliocast.operators.aliases import alias_resolution
from heliocast.plans import ingest as PI
from heliocast.sources import payloads as P

T = dt.datetime
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")


def brute_aliases(holders, rules):
    """Apply rules one rule number at a time, as the job's users describe it."""
    origin = {g: (g, None) for g in holders}
    for no in sorted({r[0] for r in rules}):
        before = dict(origin)
        for _, src, tgt in [r for r in rules if r[0] == no]:
            if src in before:
                origin[tgt] = (before[src][0], no)
    return {t: v for t, v in origin.items() if v[1] is not None}


def brute_decode(body, width):
    try:
        doc = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return None
    out = []
    for row in doc["data"]:
        if not isinstance(row, list) or len(row) != width:
            return None
        if not isinstance(row[0], str) or not TIME.match(row[0]):
            return None
        try:
            when = dt.datetime.strptime(row[0], "%Y-%m-%d %H:%M")
        except ValueError:
            return None
        vals = row[1:]
        if any(v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))) for v in vals):
            return None
        out.append((when, [None if v is None else float(v) for v in vals]))
    return out


def brute_ingest(payloads, stations, rules):
    """Decode, stamp, copy rule by rule replacing the target's hours, dedupe."""
    site_of = dict(stations)
    rows = []  # (gtp, hour, loadtime, elem, values)
    for geo_id, fetched_at, body in payloads:
        decoded = brute_decode(body, len(WEATHER_PARAMS) + 1)
        if decoded is None or geo_id not in site_of:
            continue
        for i, (when, vals) in enumerate(decoded):
            rows.append((site_of[geo_id], when, fetched_at, i, [0.0 if v is None else v for v in vals]))
    for no in sorted({r[0] for r in rules}):
        before = list(rows)
        for _, src, tgt in [r for r in rules if r[0] == no]:
            copies = [(tgt,) + r[1:] for r in before if r[0] == src]
            hours = {r[1] for r in copies}
            rows = [r for r in rows if not (r[0] == tgt and r[1] in hours)] + copies
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or (r[2], r[3]) > (best[key][2], best[key][3]):
            best[key] = r
    return {k: (v[2], v[4]) for k, v in best.items()}


@pytest.mark.parametrize("order", ["chain", "override"])
def test_alias_golden(spark, order):
    rules = [(1, "A", "B"), (2, "B", "C")] if order == "chain" else [(1, "B", "C"), (2, "A", "B")]
    st = spark.createDataFrame([("A",), ("B",)], "gtp string")
    rl = spark.createDataFrame(rules, "rule_no int, source_gtp string, target_gtp string")
    got = {r.target_gtp: (r.origin_gtp, r.rule_no) for r in alias_resolution(st, rl).collect()}
    assert got == brute_aliases(["A", "B"], rules)
    assert got["C"][0] == ("A" if order == "chain" else "B")


def test_alias_rules_of_one_number_act_together(spark):
    rules = [(1, "X", "A"), (3, "A", "B"), (3, "B", "C"), (4, "Z", "D"), (5, "C", "E"), (6, "E", "F"),
             (2, "B", "G"), (7, "F", "B")]
    st = spark.createDataFrame([("A",), ("B",), ("X",)], "gtp string")
    rl = spark.createDataFrame(rules, "rule_no int, source_gtp string, target_gtp string")
    got = {r.target_gtp: (r.origin_gtp, r.rule_no) for r in alias_resolution(st, rl).collect()}
    assert got == brute_aliases(["A", "B", "X"], rules)


def test_alias_rules_in_any_order_match_one_by_one(spark):
    rnd = random.Random(6)
    for _ in range(12):
        targets = {(rnd.randint(1, 9), t): rnd.choice("ABCDEFG") for t in rnd.choices("ABCDEFG", k=9)}
        rules = [(no, source, target) for (no, target), source in targets.items()]
        holders = rnd.sample("ABCDEFG", 3)
        rl = spark.createDataFrame(rules, "rule_no int, source_gtp string, target_gtp string")
        st = spark.createDataFrame([(h,) for h in holders], "gtp string")
        got = {r.target_gtp: (r.origin_gtp, r.rule_no) for r in alias_resolution(st, rl).collect()}
        assert got == brute_aliases(holders, rules), (holders, rules)


def test_repeated_members_besides_data_are_ignored(spark):
    body = _body([_row("2024-02-11 01:00", 1)])
    twice = '{"headers": [1], "headers": [2], ' + body[body.index('"data"'):]
    rows = P.decode_weather(spark.createDataFrame([(1, T(2024, 2, 10, 8), twice)], "geo_id long, fetched_at timestamp_ntz, body string"))
    assert rows.count() == 1


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_alias_resolution_on_tables(spark, folder):
    got = {r.target_gtp: (r.origin_gtp, r.rule_no) for r in PI.alias_resolution(spark, data_dir(folder)).collect()}
    st = [r.gtp for r in spark.read.parquet(f"{data_dir(folder)}/stations.parquet").collect()]
    rules = [tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/site_aliases.parquet").collect()]
    assert got == brute_aliases(st, rules)


def _body(rows):
    return json.dumps({"headers": ["Date"], "data": rows})


def _row(when, v, width=46):
    return [when] + [v] * width


def test_decode_rejects_and_values(spark):
    # Made-up provider responses for the test, good and broken.
    good = _body([["2024-02-11 01:00", 1.5, None] + [2] * 44])
    cases = [(1, T(2024, 2, 10, 8), good), (2, T(2024, 2, 10, 8), "{oops"), (3, T(2024, 2, 10, 8), ""),
             (4, T(2024, 2, 10, 8), _body([])), (5, T(2024, 2, 10, 8), _body([_row("2024-02-11 01:00", 1)[:-1]])),
             (6, T(2024, 2, 10, 8), _body([_row("2024-02-11 1:00", 1)])),
             (7, T(2024, 2, 10, 8), _body([_row("2024-02-11 01:00", True)])),
             (8, T(2024, 2, 10, 8), "<html>502</html>"), (9, T(2024, 2, 10, 8), '{"error": "quota"}'),
             (10, T(2024, 2, 10, 8), _body([_row("2024-02-11 01:00", "2")])),
             (11, T(2024, 2, 10, 8), '{"data": [["2024-02-11 01:00", 1.5')]
    payloads = spark.createDataFrame(cases, "geo_id long, fetched_at timestamp_ntz, body string")
    rows = P.decode_weather(payloads).collect()
    assert len(rows) == 1 and rows[0].geo_id == 1
    assert rows[0][WEATHER_PARAMS[0]] == 1.5 and rows[0][WEATHER_PARAMS[1]] is None
    stations = spark.createDataFrame([(g, f"S{g}") for g in range(1, 12)], "geo_id long, gtp string")
    rejects = {r.geo_id: r.reason for r in P.weather_rejects(P.validate_payloads(payloads), stations).collect()}
    assert set(rejects) == {2, 3, 5, 6, 7, 8, 9, 10, 11}
    assert all(rejects.values())


def _spark_batch(spark, payloads, stations, rules):
    p = spark.createDataFrame(payloads, "geo_id long, fetched_at timestamp_ntz, body string")
    s = spark.createDataFrame(stations, "geo_id long, gtp string")
    r = spark.createDataFrame(rules, "rule_no int, source_gtp string, target_gtp string")
    return PI.build_ingest(spark, p, s, r).batch


def _compare(batch, want):
    got = {(r.gtp, r.datetime_msc): (r.loadtime, [r[p] for p in WEATHER_PARAMS]) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_ingest_copies_per_hour(spark):
    # Made-up responses: A holds hours 1-3 (fetched twice, revised), B holds
    # hours 2-4, C none; rules copy A->B, then B->C, then C->D.
    f1, f2 = T(2024, 2, 10, 8), T(2024, 2, 10, 11)
    a1 = _body([_row(f"2024-02-11 0{h}:00", float(h)) for h in (1, 2, 3)])
    a2 = _body([_row(f"2024-02-11 0{h}:00", 10.0 + h) for h in (2, 3)] + [_row("2024-02-11 03:00", 99.0)])
    b = _body([_row(f"2024-02-11 0{h}:00", 20.0 + h) for h in (2, 3, 4)])
    payloads = [(1, f1, a1), (1, f2, a2), (2, f1, b), (3, f1, "{bad")]
    stations = [(1, "A"), (2, "B"), (3, "C")]
    rules = [(1, "A", "B"), (2, "B", "C"), (3, "C", "D"), (3, "D", "E")]
    _compare(_spark_batch(spark, payloads, stations, rules), brute_ingest(payloads, stations, rules))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ingest_on_tables(spark, folder):
    d = data_dir(folder)
    payloads = [tuple(r) for r in spark.read.parquet(f"{d}/weather_payloads.parquet").collect()]
    stations = [tuple(r) for r in spark.read.parquet(f"{d}/stations.parquet").collect()]
    rules = [tuple(r) for r in spark.read.parquet(f"{d}/site_aliases.parquet").collect()]
    _compare(_spark_batch(spark, payloads, stations, rules), brute_ingest(payloads, stations, rules))


def test_ingest_appends_and_rerun_appends_again(spark, scratch):
    d = data_dir("sf0.01")
    target = f"{scratch}/batches"
    first = PI.ingest_weather(spark, d, batches_path=target, rejects_path=f"{scratch}/rejects")
    n = first.count()
    PI.ingest_weather(spark, d, batches_path=target, rejects_path=f"{scratch}/rejects")
    stored = spark.read.parquet(target)
    assert stored.count() == 2 * n
    seqs = sorted(r[0] for r in stored.select("ingest_seq").distinct().collect())
    base_top = spark.read.parquet(f"{d}/weather.parquet").agg(F.max("ingest_seq")).first()[0]
    assert seqs == [base_top + 1, base_top + 2]


def test_upsert_is_idempotent(spark, scratch):
    d = data_dir("sf0.01")
    path = f"{scratch}/current"
    once = PI.upsert_latest_weather(spark, d, current_path=path).toPandas()
    twice = PI.upsert_latest_weather(spark, d, current_path=path).toPandas()
    key = ["gtp", "datetime_msc"]
    pd.testing.assert_frame_equal(once.sort_values(key).reset_index(drop=True),
                                  twice.sort_values(key).reset_index(drop=True))
    assert not once.duplicated(key).any()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rejects_on_tables_match_a_direct_reading(spark, folder):
    d = data_dir(folder)
    payloads = [tuple(r) for r in spark.read.parquet(f"{d}/weather_payloads.parquet").collect()]
    known = {r.geo_id for r in spark.read.parquet(f"{d}/stations.parquet").collect()}
    want = {(g, f) for g, f, body in payloads
            if brute_decode(body, len(WEATHER_PARAMS) + 1) is None or g not in known}
    got = {(r.geo_id, r.fetched_at) for r in PI.weather_rejects(spark, d).collect()}
    assert got == want
