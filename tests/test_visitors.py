"""Exact, running, Bloom-counted and estimated unique visitors."""

import datetime as dt
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from clickstrand.operators.visitors import (
    bloom_uv_pv, bloom_uv_pv_running, hourly_visitors, rolling_visitors, uv_pv, uv_pv_approx, uv_pv_running, visitors_between,
)
from clickstrand.plans import activity, behavior

KEYS = ["activity_id", "event_type"]
SCHEMA = "seq bigint, user_id string, activity_id string, event_type string"


def test_running_uv_pv_golden(spark):
    rows = [(1, "u001", "A1", "1"), (2, "u001", "A1", "1"), (3, "u001", "A1", "2"), (4, "u002", "A1", "1"),
            (5, "u002", "A2", "1"), (6, "u002", "A2", "1"), (7, "u002", "A2", "2")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.uv, r.pv) for r in uv_pv_running(df, KEYS, width=2).orderBy("seq").collect()]
    assert got == [(1, 1), (1, 2), (1, 1), (2, 3), (1, 1), (1, 2), (1, 1)]
    final = {(r.activity_id, r.event_type): (r.uv, r.pv) for r in uv_pv(df, KEYS).collect()}
    assert final == {("A1", "1"): (2, 3), ("A1", "2"): (1, 1), ("A2", "1"): (1, 2), ("A2", "2"): (1, 1)}


def _positions(user, hashes, bits):
    return [int(hashlib.md5(f"{i}:{user}".encode()).hexdigest()[:15], 16) % bits for i in range(hashes)]


def _sequential_bloom(rows, hashes, bits):
    """One filter per key, fed row by row in seq order."""
    filters, uv, pv, trace = {}, {}, {}, {}
    for seq, user, act, ev in sorted(rows):
        key = (act, ev)
        f = filters.setdefault(key, set())
        pos = _positions(user, hashes, bits)
        if any(p not in f for p in pos):
            uv[key] = uv.get(key, 0) + 1
        f.update(pos)
        pv[key] = pv.get(key, 0) + 1
        trace[seq] = (uv.get(key, 0), pv[key])
    return uv, pv, trace


def test_bloom_matches_sequential_filter(spark):
    rnd = random.Random(3)
    rows = [(i, f"u{rnd.randint(0, 60):07d}", rnd.choice(["A1", "A2"]), rnd.choice(["1", "2"])) for i in range(400)]
    for bits in (64, 72_984_448):
        uv, pv, trace = _sequential_bloom(rows, 5, bits)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {(r.activity_id, r.event_type): (r.uv_bloom, r.pv) for r in bloom_uv_pv(df, KEYS, bits=bits).collect()}
        assert got == {k: (uv.get(k, 0), pv[k]) for k in pv}
        running = {r.seq: (r.uv_bloom, r.pv)
                   for r in bloom_uv_pv_running(df, KEYS, bits=bits, width=50).collect()}
        assert running == trace
    exact = {(r.activity_id, r.event_type): r.uv for r in uv_pv(df, KEYS).collect()}
    small = {(r.activity_id, r.event_type): r.uv_bloom for r in bloom_uv_pv(df, KEYS, bits=64).collect()}
    assert all(small[k] <= exact[k] for k in exact) and any(small[k] < exact[k] for k in exact)


def _within(approx, exact):
    return abs(approx - exact) <= max(2, 0.05 * exact) and approx >= 1


def test_hll_estimates_within_bound(spark, sf001):
    est = {(r.activity_id, r.event_type): (r.uv_approx, r.pv)
           for r in activity.activity_uv_hll(spark, sf001).collect()}
    exact = {(r.activity_id, r.event_type): (r.uv, r.pv) for r in activity.activity_uv_pv(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k][1] == exact[k][1] for k in exact)
    ok = sum(_within(est[k][0], exact[k][0]) for k in exact)
    assert ok >= 0.99 * len(exact)


def test_hourly_item_estimates_within_bound(spark, sf001):
    est = {(r.item_id, r.hour_start): (r.uv_approx, r.pv)
           for r in behavior.item_hourly_uv_approx(spark, sf001).collect()}
    exact = {(r.item_id, r.hour_start): (r.uv, r.pv) for r in behavior.item_hourly_uv_pv(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k][1] == exact[k][1] for k in exact)
    assert sum(_within(est[k][0], exact[k][0]) for k in exact) >= 0.99 * len(exact)


def test_estimate_ignores_partitioning(spark):
    rows = [(i, f"u{i % 997}", "A1", "1") for i in range(5000)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = uv_pv_approx(df.repartition(1), KEYS).first()
    b = uv_pv_approx(df.repartition(7, F.col("seq")), KEYS).first()
    assert a == b


def test_hourly_summaries_merge_over_any_hours(spark):
    draw = np.random.default_rng(2)
    rows = [("hot", f"u{draw.integers(9000)}", int(h)) for h in draw.integers(0, 60, 20_000)] + [("", "", 3), ("", "", 3), ("", "v", 26), ("rare", "u", 59)]
    df = spark.createDataFrame(rows, "item_id string, user_id string, h int").select("item_id", "user_id", F.timestamp_millis(F.col("h") * 3_600_000 + 5).alias("ts"))
    hourly = hourly_visitors(df.repartition(5), ["item_id"]).cache()
    rolling = {(r.item_id, r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp() // 3600): (r.pv, r.uv_approx) for r in rolling_visitors(hourly, ["item_id"]).collect()}
    assert set(rolling) == {(i, h) for i, _, h in rows}

    def near(got, item, first, last):
        users = [u for i, u, h in rows if i == item and first <= h <= last]
        assert got[0] == len(users) and abs(got[1] - len(set(users))) <= max(2, 0.05 * len(set(users)))
    for (item, hour), got in rolling.items():
        near(got, item, hour - 23, hour)
    for first, last in ((0, 59), (7, 8), (20, 55)):
        for r in visitors_between(hourly, ["item_id"], first, last).collect():
            near((r.pv, r.uv_approx), r.item_id, first, last)
    again = rolling_visitors(hourly_visitors(df.orderBy(F.desc("user_id")).coalesce(1), ["item_id"]), ["item_id"])
    assert {(r.item_id, r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp() // 3600): (r.pv, r.uv_approx) for r in again.collect()} == rolling
