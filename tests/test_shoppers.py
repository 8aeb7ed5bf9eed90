"""Visits, recommendations, purchases, retention and the event history on hand-worked rows."""

import datetime as dt
import itertools
from fractions import Fraction

import numpy as np
import pytest

from clickstrand.operators.baskets import items_with_same_buyers, views_before_purchase
from clickstrand.operators.sessions import merged_pieces, session_of_slot, session_pieces, summed_sessions
from clickstrand.plans import activity, shoppers
from clickstrand.plans.landing import write_table

T0 = dt.datetime(2024, 3, 4, 23, 45)
MINUTE = 60_000


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _ms(t: dt.datetime) -> int:
    return round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def behavior(spark, rows):
    """Rows of (user, item, behavior, minutes after T0)."""
    return spark.createDataFrame([(u, i, b, at(m)) for u, i, b, m in rows], "user_id string, item_id string, behavior string, ts timestamp")


def line_folder(spark, tmp_path, **tables):
    for name, lines in tables.items():
        spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "seq long, file string, value string") \
            .write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


# --- visits -------------------------------------------------------------------------

def test_visits_end_after_more_than_half_an_hour(spark):
    rows = behavior(spark, [
        ("a", "i1", "pv", 0), ("a", "i1", "buy", 30), ("a", "i2", "PV", 60), ("a", "i1", "pv", 60),  # exactly 30 minutes apart, over midnight
        ("a", "i1", "pv", 90 + 1 / 60_000),                                                           # a millisecond more
        ("", "i1", "pv", 5), ("b", "i1", "buy", 29.99), ("b", "i2", "buy", 30.01)])
    pieces = session_pieces(rows)
    got = summed_sessions(pieces.join(session_of_slot(pieces), ["user_id", "slot"])).collect()
    late = at(90) + dt.timedelta(milliseconds=1)
    assert sorted(map(tuple, got)) == [
        ("", at(5), at(5), 1, 1, 0, 1),
        ("a", at(0), at(60), 4, 2, 1, 2), ("a", late, late, 1, 1, 0, 1),
        ("b", at(29.99), at(30.01), 2, 0, 2, 2)]


def test_pieces_of_parts_add_up_to_those_of_the_whole(spark):
    draw = np.random.default_rng(3)
    rows = behavior(spark, [(f"u{draw.integers(3)}", f"i{draw.integers(4)}", "pv", float(m)) for m in draw.integers(0, 2000, 300)]).cache()
    halves = session_pieces(rows.where("item_id < 'i2' OR ts < '2024-03-05'")).unionByName(session_pieces(rows.where("item_id >= 'i2' AND ts >= '2024-03-05'")))
    assert sorted(map(tuple, merged_pieces(halves).collect())) == sorted(map(tuple, session_pieces(rows).collect()))


# --- recommendations -------------------------------------------------------------------

def brute_force(bought):
    """The three most similar items of each, comparing all pairs."""
    buyers = {}
    for user, item in bought:
        buyers.setdefault(item, set()).add(user)
    out = []
    for a in buyers:
        near = [(-Fraction(len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b])), b) for b in buyers if a != b and buyers[a] & buyers[b]]
        out += [(a, n, b, len(buyers[a] & buyers[b]), float(-s)) for n, (s, b) in enumerate(sorted(near)[:3])]
    return sorted(out)


@pytest.mark.parametrize("part", [1, 3, 512])
def test_recommendations_equal_comparing_all_pairs(spark, tmp_path, part):
    draw = np.random.default_rng(part)
    bought = [(f"u{draw.integers(25)}", f"i{int(draw.exponential(6))}") for _ in range(120)]
    bought += [("crawler", f"i{i}") for i in range(60)] + [("other crawler", f"i{i}") for i in range(20, 90)] + [("", ""), ("", "i1"), ("lone", "only")]
    df = spark.createDataFrame(bought * 2, "user_id string, item_id string")
    found = items_with_same_buyers(df, lambda t, name: write_table(t, str(tmp_path / name)), part=part)
    assert sorted(map(tuple, found.collect())) == brute_force(bought)


def test_a_large_basket_is_spread(spark, tmp_path):
    """Baskets whose items all differ in their buyers: no group of the join holds more than two parts."""
    bought = [("crawler", f"i{i}") for i in range(64)] + [(f"u{i}", f"i{i}") for i in range(64)]
    df = spark.createDataFrame(bought, "user_id string, item_id string")
    found = items_with_same_buyers(df, lambda t, name: write_table(t, str(tmp_path / name)), part=4)
    assert sorted(map(tuple, found.collect())) == brute_force(bought)


# --- purchases --------------------------------------------------------------------------

def test_views_count_for_the_next_purchase(spark):
    rows = behavior(spark, [
        ("a", "x", "pv", 1), ("a", "x", "pv", 1), ("a", "x", "pv", 2), ("a", "x", "buy", 2), ("a", "x", "buy", 3), ("a", "x", "pv", 3.5),
        ("a", "x", "buy", 4), ("a", "x", "pv", 5), ("a", "y", "pv", 1), ("b", "x", "buy", 1), ("b", "x", "cart", 0)])
    assert sorted(map(tuple, views_before_purchase(rows).collect())) == [
        ("a", "x", at(2), 2, at(1), at(2)), ("a", "x", at(3), 0, None, None), ("a", "x", at(4), 1, at(3.5), at(3.5)),
        ("b", "x", at(1), 0, None, None)]


def test_categories_by_share_of_viewers_who_bought(spark, tmp_path):
    day = lambda hours: _ms(dt.datetime(2024, 3, 4) + dt.timedelta(hours=hours))
    lines = [f"{u},i,{c},{b},{day(h)}" for u, c, b, h in [
        ("a", "c1", "buy", 0), ("a", "c1", "pv", 23.9), ("b", "c1", "pv", 1), ("b", "c1", "pv", 1), ("b", "c1", "buy", 24),
        ("a", "c2", "pv", 1), ("a", "c2", "buy", 2), ("b", "", "pv", 1), ("b", "", "buy", 3), ("z", "c3", "buy", 3)]]
    got = shoppers.category_conversion_daily(spark, line_folder(spark, tmp_path, behavior_log=lines)).collect()
    monday = dt.date(2024, 3, 4)
    assert sorted(map(tuple, got)) == [(monday, 0, "", 1, 1, 1.0), (monday, 1, "c2", 1, 1, 1.0), (monday, 2, "c1", 2, 1, 0.5)]


# --- history ------------------------------------------------------------------------------

def test_history_holds_each_event_once_and_can_be_repeated(spark, tmp_path):
    a, b = _ms(at(0)), _ms(at(60))
    data = line_folder(spark, tmp_path / "in", behavior_log=[f"u,i,c,pv,{b}", f"u,i,c,pv,{a}", f"u,i,c,pv,{a},again", f"u,i,c,PV,{a}", f"u,i,,pv,{a}", "broken"],
                       behavior_feed=[f'{{"userId":"u","itemId":"i","categoryId":"c","type":"pv","timestamp":{a},"counts":5}}',
                                      f'{{"itemId":"i","type":"pv","timestamp":"{a}"}}', f'{{"userId":"u","itemId":"i","type":"pv","timestamp":{a}}}', "{"])
    monday, tuesday = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    want = [(monday, "u", "i", "c", "pv", at(0), 2, 1), (monday, "u", "i", "c", "PV", at(0), 1, 0), (monday, "u", "i", "", "pv", at(0), 1, 0),
            (monday, None, "i", None, "pv", at(0), 0, 1), (monday, "u", "i", None, "pv", at(0), 0, 1), (tuesday, "u", "i", "c", "pv", at(60), 1, 0)]
    out = str(tmp_path / "out")
    for _ in range(2):
        got = shoppers.behavior_history(spark, data, out)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    # a later run with one day's lines leaves the other day alone
    later = line_folder(spark, tmp_path / "later", behavior_log=[f"v,i,c,pv,{b}"], behavior_feed=["x"])
    got = shoppers.behavior_history(spark, later, out)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([*want[:-1], (tuesday, "v", "i", "c", "pv", at(60), 1, 0)], key=repr)


def test_retention_follows_newcomers_of_each_day(spark, tmp_path):
    days = {"a": [1, 1, 3], "b": [1, 2, 3], "c": [2], "d": [3]}
    lines = [f"{u},A1,2024-03-0{d} 10:00:00,{i % 3},p" for u, own in days.items() for i, d in enumerate(own)] + ["a,A2,soon,1,p", "a,A1"]
    got = activity.activity_retention(spark, line_folder(spark, tmp_path, activity_log=lines)).collect()
    day = "2024-03-0{}".format
    want = [("A1", day(1), day(1), 2, 2, 1.0), ("A1", day(1), day(2), 1, 2, 0.5), ("A1", day(1), day(3), 2, 2, 1.0),
            ("A1", day(2), day(2), 1, 1, 1.0), ("A1", day(3), day(3), 1, 1, 1.0), ("A2", "soon", "soon", 1, 1, 1.0)]
    assert sorted(map(tuple, got)) == want


def test_brute_force_itself():
    """Two hand-worked items keep the comparison above honest."""
    assert brute_force([("u", "a"), ("v", "a"), ("u", "b")]) == [("a", 0, "b", 1, 0.5), ("b", 0, "a", 1, 0.5)]
    assert list(itertools.islice(brute_force([("u", "a")]), 1)) == []
