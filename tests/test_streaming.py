"""Stream jobs on small landing folders built by the tests: results equal the
batch operators, survive a stop and restart, and do not depend on how the
input is cut into micro-batches."""

import os
import random
import time

from pyspark.sql import functions as F

from clickstrand.operators import parse as P
from clickstrand.operators.lateness import dropped_window_pairs, with_prior_max
from clickstrand.operators.text import tokenize, word_count
from clickstrand.operators.visitors import bloom_uv_pv, uv_pv
from clickstrand.streaming import callbacks as CB
from clickstrand.streaming import counts as C
from clickstrand.streaming.sources import line_stream, trade_stream
from clickstrand.streaming.visitors import stream_bloom_uv_pv, stream_uv_pv
from clickstrand.streaming.windows import ArrivalWindowCounts


def _land(spark, rows, schema, folder, pieces):
    """Write ``rows`` as ``pieces`` files, one after another, into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // pieces)
    for i in range(pieces):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        tmp = f"{folder}/.tmp-{i}"
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.link(f"{tmp}/{name}", f"{folder}/part-{i:04d}.parquet")
        time.sleep(0.02)


LINE_SCHEMA = "seq bigint, file string, value string"


def test_word_count_stream_restarts_to_batch_result(spark, tmp_path):
    rnd = random.Random(1)
    words = ["a", "b", "café", "", "x\r"]
    lines = [(i, "f", " ".join(rnd.choices(words, k=rnd.randint(0, 5)))) for i in range(120)]
    landing = str(tmp_path / "in")
    _land(spark, lines[:60], LINE_SCHEMA, landing, 3)
    C.stream_word_counts(line_stream(spark, landing, 1), str(tmp_path / "out"), str(tmp_path / "ck")) \
        .awaitTermination()
    _land(spark, lines[60:], LINE_SCHEMA, landing + "2", 1)
    for name in os.listdir(landing + "2"):
        if name.endswith(".parquet"):
            os.link(f"{landing}2/{name}", f"{landing}/zz-{name}")
    C.stream_word_counts(line_stream(spark, landing, 1), str(tmp_path / "out"), str(tmp_path / "ck")) \
        .awaitTermination()
    got = sorted(C.word_count_result(spark, str(tmp_path / "out")).collect())
    batch = spark.createDataFrame(lines, LINE_SCHEMA)
    assert got == sorted(word_count(tokenize(batch)).collect())


def test_visitor_streams_equal_batch(spark, tmp_path):
    rnd = random.Random(2)
    rows = [(i, "f", f"u{rnd.randint(0, 40)},A{rnd.randint(1, 3)},2024-03-04 00:00:00,{rnd.randint(1, 2)},p")
            for i in range(300)]
    landing = str(tmp_path / "in")
    _land(spark, rows, LINE_SCHEMA, landing, 5)
    keys = ["activity_id", "event_type"]
    parsed = P.accepted(P.parse_activity(line_stream(spark, landing, 2)), P.ACTIVITY_COLUMNS)
    q, sink = stream_uv_pv(parsed, keys, str(tmp_path / "uv"), str(tmp_path / "ck1"))
    q.awaitTermination()
    parsed = P.accepted(P.parse_activity(line_stream(spark, landing, 1)), P.ACTIVITY_COLUMNS)
    q2, sink2 = stream_bloom_uv_pv(parsed, keys, str(tmp_path / "bl"), str(tmp_path / "ck2"), bits=128)
    q2.awaitTermination()
    batch = P.accepted(P.parse_activity(spark.createDataFrame(rows, LINE_SCHEMA)), P.ACTIVITY_COLUMNS)
    assert sorted(sink.result(spark).collect()) == sorted(uv_pv(batch, keys).select(*keys, "uv", "pv").collect())
    assert sorted(sink2.result(spark).collect()) == sorted(bloom_uv_pv(batch, keys, bits=128).collect())


def _behavior_lines(n):
    rnd = random.Random(4)
    out, t = [], 1_000_000
    for i in range(n):
        t += rnd.randint(0, 3000)
        late = rnd.random() < 0.15
        ms = t - rnd.randint(1, 90_000) if late else t
        kind = rnd.choice(["pv", "pv", "pv", "buy"])
        out.append((i, "f", f"u{i % 7},i{rnd.randint(0, 4)},c,{kind},{ms}"))
    out.append((n, "f", "bad line"))
    return out


def test_arrival_windows_do_not_depend_on_batches(spark, tmp_path):
    lines = _behavior_lines(240)
    batch = P.accepted(P.parse_behavior_csv(spark.createDataFrame(lines, LINE_SCHEMA)), P.BEHAVIOR_COLUMNS)
    marked = with_prior_max(batch, "seq", "ts", "max_before_ms", width=32)
    late_expected = sorted(dropped_window_pairs(marked, F.col("behavior") == "pv", 60_000, 5_000).collect())
    results = []
    for pieces, per_trigger in ((1, 1), (6, 1), (6, 4)):
        base = tmp_path / f"run{pieces}-{per_trigger}"
        landing = str(base / "in")
        _land(spark, lines, LINE_SCHEMA, landing, pieces)
        job = ArrivalWindowCounts(str(base / "out"), P.parse_behavior_csv, P.BEHAVIOR_COLUMNS,
                                  F.col("behavior") == "pv", ["item_id"], 60_000, 5_000,
                                  rank_by="item_id", late=True)
        job.run(line_stream(spark, landing, per_trigger), str(base / "ck")).awaitTermination()
        job.finish(spark)
        results.append((sorted(job.table(spark, "windows").collect()), sorted(job.table(spark, "late").collect())))
        assert job.table(spark, "quarantine").count() == 1
    assert results[0] == results[1] == results[2]
    windows, late = results[0]
    assert late == late_expected
    # counted pairs plus dropped pairs give every (row, window) pair
    views = batch.where(F.col("behavior") == "pv").count()
    assert sum(r.view_count for r in windows) + len(late) == 12 * views


def test_only_windows_that_reach_into_other_batches_are_stored_to_be_added_up(spark, tmp_path):
    lines = [(i, "f", f"u,i{i % 3},c,{'cart' if i % 7 == 0 else 'pv'},{600_000 + 1_000 * i}") for i in range(1_200)]
    landing = str(tmp_path / "in")
    _land(spark, lines, LINE_SCHEMA, landing, 2)
    job = ArrivalWindowCounts(str(tmp_path / "out"), P.parse_behavior_csv, P.BEHAVIOR_COLUMNS,
                              F.col("behavior") == "pv", ["item_id"], 60_000, 5_000)
    job.run(line_stream(spark, landing, 1), str(tmp_path / "ck")).awaitTermination()
    stored = spark.read.parquet(str(tmp_path / "out" / "partials"))
    # twelve windows are open after the first batch; the second one adds to eleven of them and leaves twelve open
    assert sorted(r["count"] for r in stored.groupBy("batch_id").agg(F.countDistinct("window_start").alias("count")).collect()) == [12, 23]


def test_callback_sink_applies_each_batch_once(spark, tmp_path):
    rows = [(i, 0, None, ["A", "B", None, "a"][i % 4], i % 10 if i % 9 else None) for i in range(80)]
    landing = str(tmp_path / "in")
    _land(spark, rows, "trade_id bigint, task_id int, ts timestamp, category string, qty bigint", landing, 4)
    table = CB.OneRowTable(str(tmp_path / "result"))
    CB.category_map_callback(trade_stream(spark, landing, 1), str(tmp_path / "out"), str(tmp_path / "ck"),
                             table).awaitTermination()
    final = table.result(spark).first()
    want = {}
    for _, _, _, cat, qty in rows:
        if cat is not None:
            want[cat] = want.get(cat, 0) + (qty or 0)
    assert final.totals == want and final.grand_total == sum(want.values())
    table(spark, 0, {"A": -1}, -1)  # a batch id already applied changes nothing
    assert table.result(spark).first() == final


def test_native_watermark_stream_closes_windows(spark, tmp_path):
    from clickstrand.streaming.sinks import run
    from clickstrand.streaming.windows import watermarked_window_stream

    schema = "item_id string, ms bigint"
    # in-order rows, then a far-future sentinel that closes every earlier window
    rows = [("a", 1000), ("a", 2000), ("b", 3000), ("a", 7000), ("z", 10_000_000)]
    landing = str(tmp_path / "in")
    _land(spark, rows, schema, landing, 5)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
              .withColumn("ts", F.timestamp_millis("ms")))
    counts = watermarked_window_stream(stream, ["item_id"], 10_000, 5_000)
    run(counts.writeStream.format("parquet").option("path", str(tmp_path / "out")).outputMode("append"),
        str(tmp_path / "ck"))
    got = {(r.item_id, int(r.window_end.timestamp())): r.view_count
           for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {("a", 5): 2, ("b", 5): 1, ("a", 10): 3, ("b", 10): 1, ("a", 15): 1}


def test_generated_sources(spark):
    from clickstrand.sources.generated import generate_trades, number_sequence

    assert number_sequence(spark, 1, 10).agg(F.sum("id")).first()[0] == 55
    a = generate_trades(spark, 500, seed=3).collect()
    b = generate_trades(spark, 500, seed=3).repartition(7).collect()
    assert sorted(a) == sorted(b)
    assert {r.category for r in a} == {"A", "B", "C"} and {r.qty for r in a} <= set(range(1, 11))


def test_batches_that_close_nothing(spark, tmp_path):
    # every row lies in the same minute, so no window closes before the end
    lines = [(i, "f", f"u{i},i{i % 2},c,pv,{60_000 + i}") for i in range(6)] + [(6, "f", "")]
    landing = str(tmp_path / "in")
    _land(spark, lines, LINE_SCHEMA, landing, 7)
    job = ArrivalWindowCounts(str(tmp_path / "out"), P.parse_behavior_csv, P.BEHAVIOR_COLUMNS,
                              F.col("behavior") == "pv", ["item_id"], 60_000, 5_000, rank_by="item_id",
                              reports=True)
    job.run(line_stream(spark, landing, 1), str(tmp_path / "ck")).awaitTermination()
    assert job.table(spark, "windows") is None or job.table(spark, "windows").count() == 0
    job.finish(spark)
    assert job.table(spark, "windows").agg(F.sum("view_count")).first()[0] == 6 * 12
    assert job.table(spark, "reports").count() == 12


TRADES = "trade_id bigint, task_id int, ts timestamp, category string, qty bigint"


def test_callback_after_a_first_batch_without_categories(spark, tmp_path):
    landing, applied = str(tmp_path / "in"), []
    # the second file brings more categories than a small dimension would have
    _land(spark, [(0, 0, None, None, 5)] * 12_001 + [(i, 0, None, f"c{i}", 1) for i in range(12_001)], TRADES, landing, 2)
    CB.category_map_callback(trade_stream(spark, landing, 1), str(tmp_path / "out"), str(tmp_path / "ck"),
                             lambda _, batch_id, totals, grand: applied.append((batch_id, len(totals), grand))).awaitTermination()
    assert applied == [(0, 0, 0), (1, 12_001, 12_001)]


def _activity_job(spark, job, landing, base):
    rows = P.accepted(P.parse_activity(line_stream(spark, landing, 1)), P.ACTIVITY_COLUMNS)
    query, sink = job(rows, ["activity_id"], str(base / "out"), str(base / "ck"))
    query.awaitTermination()
    return sorted(tuple(r) for r in sink.result(spark).collect())


def test_visitors_after_a_first_batch_without_rows(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(spark, [(1, "f", "not an activity"), (2, "f", "u1,A1,2024-03-04 00:00:00,1,p")], LINE_SCHEMA, landing, 2)
    for job in (stream_uv_pv, stream_bloom_uv_pv):
        assert _activity_job(spark, job, landing, tmp_path / job.__name__) == [("A1", 1, 1)]


def test_visitors_do_not_depend_on_the_order_of_files(spark, tmp_path):
    line = lambda seq, user: (seq, "f", f"{user},A1,2024-03-04 00:00:00,1,p")
    landing = str(tmp_path / "in")
    _land(spark, [line(9, "u1"), line(8, "u2"), line(7, "u1")], LINE_SCHEMA, landing, 3)
    assert _activity_job(spark, stream_uv_pv, landing, tmp_path) == [("A1", 2, 3)]
    spark.createDataFrame([line(2, "u3"), line(1, "u2")], LINE_SCHEMA).write.mode("append").parquet(landing)
    assert _activity_job(spark, stream_uv_pv, landing, tmp_path) == [("A1", 3, 5)]


def test_snapshots_keep_the_last_two(spark, tmp_path):
    from clickstrand.streaming.sinks import Snapshots

    table = Snapshots(str(tmp_path / "t"))
    for i in range(4):
        table.write(spark.range(i), i)
    assert {x for x in os.listdir(tmp_path / "t") if x.startswith("batch_id")} == {"batch_id=2", "batch_id=3"}
    assert table.current(spark).count() == 3 and Snapshots(table.path).previous(spark, 3).count() == 2
