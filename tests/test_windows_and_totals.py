"""Sliding windows, rankings, reports, running totals and prefix sums."""

import datetime as dt
import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickstrand.operators.prefix import prior_max, running_sums
from clickstrand.operators.totals import category_running_totals, category_totals
from clickstrand.operators.windows import leaderboard_reports, sliding_window_counts, top_n
from clickstrand.plans import behavior

ROWS = [("u1", "a", 1000), ("u2", "a", 2000), ("u1", "b", 3000), ("u3", "c", 4000), ("u2", "b", 5000)]


def _views(spark):
    return spark.createDataFrame(ROWS, "user_id string, item_id string, ms bigint") \
        .withColumn("ts", F.timestamp_millis("ms"))


def _ranked(spark, order):
    counts = sliding_window_counts(_views(spark), "ts", ["item_id"], 10_000, 5_000)
    ranked = top_n(counts, ["window_end"], "view_count", "item_id", 2, order)
    out = {}
    for r in ranked.orderBy("window_end", "rank_no").collect():
        out.setdefault(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), []).append(r.item_id)
    return out


def test_top_and_bottom_per_window(spark):
    assert _ranked(spark, "desc") == {5000: ["a", "b"], 10000: ["a", "b"], 15000: ["b"]}
    assert _ranked(spark, "asc") == {5000: ["b", "c"], 10000: ["c", "a"], 15000: ["b"]}


def test_window_count_law(spark):
    counts = sliding_window_counts(_views(spark), "ts", ["item_id"], 60_000, 5_000)
    assert counts.agg(F.sum("view_count")).first()[0] == 12 * len(ROWS)
    assert counts.count() == 37
    assert counts.select("window_end").distinct().count() == 13


def test_windows_are_counted_by_their_start(spark):
    """The same windows as Spark's own, also before 1970 and for sizes that are no multiple of the slide,
    while a task holds one number per window."""
    rows = spark.createDataFrame([("a", ms) for ms in (-7001, -1, 0, 4999, 5000, 12_345, None)], "item_id string, ms bigint").withColumn("ts", F.timestamp_millis("ms"))
    for size in (10_000, 12_000, 3_000):
        counts = sliding_window_counts(rows, "ts", ["item_id"], size, min(size, 5_000))
        own = rows.groupBy(F.window("ts", f"{size} milliseconds", f"{min(size, 5_000)} milliseconds").alias("w"), "item_id").count()
        assert sorted(counts.collect()) == sorted(own.select("w.start", "w.end", "item_id", "count").collect())
        assert "keys=[_start" in counts._jdf.queryExecution().executedPlan().toString()


def test_rows_are_counted_before_they_unfold_into_windows(spark):
    """A task never holds a count per row and window; keys can be null."""
    rows = spark.createDataFrame([(None, 1000), ("a", 1000), ("a", 59_999), ("a", 60_000)], "item_id string, ms bigint").withColumn("ts", F.timestamp_millis("ms"))
    for size, slide in ((60_000, 5_000), (86_400_000, 1_800_000)):
        counts = sliding_window_counts(rows, "ts", ["item_id"], size, slide)
        above_the_counting = counts._jdf.queryExecution().executedPlan().toString().split("HashAggregate")[0]
        assert "Generate posexplode" in above_the_counting and "Exchange" not in above_the_counting
        own = rows.groupBy(F.window("ts", f"{size} milliseconds", f"{slide} milliseconds").alias("w"), "item_id").count()
        assert sorted(counts.collect(), key=str) == sorted(own.select("w.start", "w.end", "item_id", "count").collect(), key=str)


def test_leaderboard_text(spark):
    ranked = spark.createDataFrame(
        [(dt.datetime(2024, 3, 4, 10, 0, 5), 0, "i1", 5), (dt.datetime(2024, 3, 4, 10, 0, 5), 1, "i2", 3)],
        "window_end timestamp, rank_no int, item_id string, view_count bigint")
    report = leaderboard_reports(ranked).first().report
    assert report == ("-" * 19 + "时间：2024-03-04 10:00:05.0\n"
                      "No: 0商品ID  i1: 浏览量5\nNo: 1商品ID  i2: 浏览量3\n")


def test_category_totals_and_running_map(spark):
    trades = spark.createDataFrame(
        [(1, "A", 3), (2, "B", 5), (3, "A", 2), (4, "C", 10), (5, None, 4), (6, "a", None), (6, "a", None)],
        "trade_id bigint, category string, qty bigint")
    totals = {(r.category, r.is_total): r.total for r in category_totals(trades).collect()}
    assert totals == {("A", False): 5, ("B", False): 5, ("C", False): 10, (None, False): 4,
                      ("a", False): 0, (None, True): 24}
    run = category_running_totals(trades, width=2).orderBy("trade_id").collect()
    assert [r.running_sum for r in run] == [3, 5, 5, 10, 0, 0]
    assert [r.grand_total for r in run] == [3, 8, 10, 20, 20, 20]
    assert run[3].totals == {"A": 5, "B": 5, "C": 10}
    assert run[5].totals == {"A": 5, "B": 5, "C": 10, "a": 0}


def test_running_sums_match_plain_window(spark):
    rnd = random.Random(7)
    data = [(i * 3 + rnd.randint(0, 2), rnd.choice(["x", "y", None]), rnd.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(data, "seq bigint, k string, v bigint")
    got = running_sums(df, ["k"], ["seq"], {"s": F.col("v"), "n": F.lit(1)}, width=16)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("v").over(w)).withColumn("n", F.count(F.lit(1)).over(w))
    cols = ["seq", "k", "v", "s", "n"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    prior = prior_max(df, "seq", F.col("v"), "m", width=10).orderBy("seq").collect()
    best = None
    for r in prior:
        assert r.m == best
        best = r.v if best is None else max(best, r.v)


def test_running_map_without_categories(spark):
    trades = spark.createDataFrame([(1, None, 3)], "trade_id bigint, category string, qty bigint")
    out = category_running_totals(trades)
    assert out.count() == 0
    assert out.columns == ["trade_id", "category", "running_sum", "totals", "grand_total"]


def test_running_map_with_many_copies(spark):
    # a trade redelivered many times, regenerated in several chunks
    trades = spark.createDataFrame([(1, "A", 2)] + [(2, "B", 3)] * 25 + [(3, "A", 1)],
                                   "trade_id bigint, category string, qty bigint")
    run = category_running_totals(trades, width=2, copies_per_task=4).orderBy("trade_id", "running_sum").collect()
    assert [r.running_sum for r in run] == [2] + [3 * k for k in range(1, 26)] + [3]
    assert [r.grand_total for r in run] == [2] + [2 + 3 * k for k in range(1, 26)] + [78]
    assert run[5].totals == {"A": 2, "B": 15} and run[-1].totals == {"A": 3, "B": 75}


def test_running_map_with_hundreds_of_categories(spark):
    rnd = random.Random(5)
    rows = [(i * 7, f"c{rnd.randint(0, 300)}", rnd.randint(0, 9)) for i in range(1500)]
    run = category_running_totals(spark.createDataFrame(rows, "trade_id bigint, category string, qty bigint"), width=64)
    totals = {}
    for (_, category, qty), got in zip(rows, run.orderBy("trade_id").collect(), strict=True):
        totals[category] = totals.get(category, 0) + qty
        assert (got.running_sum, got.totals, got.grand_total) == (totals[category], totals, sum(totals.values()))


def test_report_time_where_the_session_zone_skips_an_hour(spark):
    from clickstrand.functions.timefmt import utc_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(1710037800000, -100)) ms").select(utc_text(F.timestamp_millis("ms")).alias("t"))
        assert [r.t for r in times.collect()] == ["2024-03-10 02:30:00.0", "1969-12-31 23:59:59.9"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_behavior_ranking_parses_each_line_once(spark, tmp_path, monkeypatch):
    """The lines are made up for the test, the broken ones on purpose."""
    def line(item, kind, ts):
        return json.dumps({"userId": "u", "itemId": item, "categoryId": "c", "type": kind, "timestamp": ts})

    good = [line("b", "pv", 600_000), line("a", "pv", "600001"), line("b", "pv", 659_999), line(7, "PV", 600_000)]
    odd = ["", " ", None, "{", good[0] + " x", "[]", line(None, "pv", 600_000), line("b", None, 600_000), line("b", "pv", "soon"), line("b", "pv", None)]
    spark.createDataFrame([(i, "f", v) for i, v in enumerate(good + odd)], "seq bigint, file string, value string") \
        .write.parquet(str(tmp_path / "behavior_feed.parquet"))
    parses, write = [], behavior.write_table

    def counted(df, path):
        parses.append(df._jdf.queryExecution().optimizedPlan().toString().count("parseJson"))
        return write(df, path)

    monkeypatch.setattr(behavior, "write_table", counted)
    got = behavior.behavior_top_n(spark, str(tmp_path), str(tmp_path / "out"))
    assert sum(parses) == 2  # as an array's element and as an object's member
    ranked = got.select(F.unix_seconds("window_start"), "behavior", "rank_no", "item_id", "view_count").collect()
    assert sorted(tuple(r) for r in ranked) == sorted(
        (start, *row) for start in range(60, 601, 60) for row in [("PV", 0, "7", 1), ("pv", 0, "b", 2), ("pv", 1, "a", 1)])
