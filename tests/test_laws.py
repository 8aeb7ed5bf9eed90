"""Laws the job outputs obey on the sf0.01 tables, and tokenizer properties."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstrand.functions.text import first_token, line_tokens
from clickstrand.plans import activity, behavior, text
from clickstrand.sources.tables import read_table


def _seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_parsed_and_rejected_cover_every_line(spark, sf001):
    for table, rows, rejects in (("behavior_log", behavior.parse_behavior_csv, behavior.behavior_log_rejects),
                                 ("behavior_feed", behavior.parse_behavior_json, behavior.behavior_feed_rejects)):
        assert sorted(_seqs(rows(spark, sf001)) + _seqs(rejects(spark, sf001))) == \
            _seqs(read_table(spark, sf001, table))


def test_visitor_laws(spark, sf001):
    exact = {(r.activity_id, r.event_type): (r.uv, r.pv) for r in activity.activity_uv_pv(spark, sf001).collect()}
    assert all(1 <= uv <= pv for uv, pv in exact.values())
    bloom = {(r.activity_id, r.event_type): (r.uv_bloom, r.pv)
             for r in activity.activity_uv_bloom(spark, sf001).collect()}
    assert all(bloom[k][0] <= exact[k][0] and bloom[k][1] == exact[k][1] for k in exact)
    daily = activity.activity_daily_uv_pv(spark, sf001).groupBy("activity_id", "event_type").agg(F.sum("pv"))
    assert {(r[0], r[1]): r[2] for r in daily.collect()} == {k: v[1] for k, v in exact.items()}
    running = activity.activity_uv_pv_running(spark, sf001)
    last = running.groupBy("activity_id", "event_type").agg(F.max_by(F.struct("uv", "pv"), "seq").alias("s"))
    assert {(r[0], r[1]): (r.s.uv, r.s.pv) for r in last.collect()} == exact


def test_text_laws(spark, sf001):
    tokens = text.tokenize(spark, sf001).count()
    assert text.word_count(spark, sf001).agg(F.sum("n")).first()[0] == tokens
    lines = read_table(spark, sf001, "text_lines").count()
    assert text.first_token_count(spark, sf001).agg(F.sum("n")).first()[0] == lines
    numbered = text.text_scan(spark, sf001)
    per_file = numbered.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("m"),
                                            F.count_distinct("line_no").alias("d"))
    assert per_file.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_window_laws(spark, sf001):
    views = behavior.filter_page_views(spark, sf001).count()
    counts = behavior.item_window_counts(spark, sf001)
    assert counts.agg(F.sum("view_count")).first()[0] == 12 * views
    ranked = behavior.hot_items(spark, sf001)
    lagged = ranked.alias("a").join(ranked.alias("b"), (F.col("a.window_end") == F.col("b.window_end"))
                                    & (F.col("a.rank_no") + 1 == F.col("b.rank_no")))
    assert lagged.where(F.col("a.view_count") < F.col("b.view_count")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "\u00e9", "e\u0301", " ", "\t", "\r", "\u5b57", "x"]),
                         max_size=12).map("".join), min_size=1, max_size=20))
def test_tokens_rebuild_the_line(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "value string").select(
        "value", line_tokens(F.col("value")).alias("t"), first_token(F.col("value")).alias("f")).collect()
    for r in rows:
        stripped = r.value.rstrip(" ")
        if r.value == "":
            assert r.t == [""]
        elif stripped == "":
            assert r.t == []
        else:
            assert " ".join(r.t) == stripped and len(r.t) == stripped.count(" ") + 1
        assert r.f == r.value.split(" ", 1)[0]
