"""Frequent words, topic decoding, lateness and the file round trip."""

import json
import random

from pyspark.sql import functions as F

from clickstrand.functions.parsing import json_document
from clickstrand.operators.lateness import lag_behind
from clickstrand.operators.text import frequent_words, tokenize, word_count
from clickstrand.plans import text
from clickstrand.sources.tables import read_table


def _check_frequent(tokens, support, error):
    exact = {r.word: r.n for r in word_count(tokens).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_approx for r in frequent_words(tokens, support, error).collect()}
    for w, n in exact.items():
        if n >= support * total:
            assert w in got
    for w, a in got.items():
        assert exact[w] >= (support - error) * total
        assert exact[w] <= a <= exact[w] + error * total


def test_frequent_words_bounds_on_tables(spark, sf001):
    _check_frequent(tokenize(read_table(spark, sf001, "text_lines")), 0.001, 0.0001)


def test_frequent_words_with_pruned_summaries(spark):
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    lines = [" ".join(rnd.choices(vocab, weights, k=12)) for _ in range(3000)]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "seq bigint, file string, value string")
    # capacity 50 per task forces many reductions
    _check_frequent(tokenize(df.repartition(6)), 0.05, 0.02)


def test_json_document_rejects_trailing_text(spark):
    vals = ['{"a":1}', ' {"a":1}\r\n', '{"a":1} x', '{"a":1}]', '1}', '[1] [2]', '', 'ka lo', '"s"']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.ok for r in df.select(json_document(F.col("v")).isNotNull().alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, False, True]


def test_lateness_against_arrival_order(spark):
    rnd = random.Random(11)
    rows = [(i, f"p{i % 3}", 1_000_000 + i * 100 - rnd.choice([0, 0, 0, 2500])) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, product_id string, ms bigint").withColumn(
        "ts", F.timestamp_millis("ms"))
    got = {r.seq: r.lag_ms for r in lag_behind(df, width=16).collect()}
    best = None
    for seq, _, ms in rows:
        assert got[seq] == (0 if best is None else max(best - ms, 0))
        best = ms if best is None else max(best, ms)


def test_sink_roundtrip_replaces_output(spark, sf0001, tmp_path):
    first = text.sink_roundtrip(spark, sf0001, str(tmp_path)).collect()
    second = text.sink_roundtrip(spark, sf0001, str(tmp_path)).collect()
    assert sorted(first) == sorted(second)
    assert sorted(second) == sorted(text.word_count(spark, sf0001).collect())
