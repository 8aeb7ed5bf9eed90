"""Operators that answer row by row, against plain Python over small made-up rows."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickstrand.llm.fill_in_middle import Markers, fill_in_middle, restored
from clickstrand.llm.manifest import BLOCK, FAN, folded, merkle_paths, row_checksum
from clickstrand.llm.quality import QualityModel, held_out, learn_quality, repeats, score_quality, train

TEXTS = ["", None, " ", "one", " one", "one ", "one two  three\n", "\t\n a\rb  c d ", "hé \U0001f600\U0001f600 x", "cost $1 \\ $2 of it", "has <S> inside",
         "almost < S> <P", "word " * 30_000, "x" * 300_000, " " * 200_000, "<<<< >>>> <P<S<M " * 3]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- fill in the middle ---------------------------------------------------------------

def rearranged(doc_id, text, seed, rate, suffix_first):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("rate", "suffix_first"), [(50, 80), (100, 50), (0, 0)])
def test_texts_are_cut_where_the_hash_says(spark, rate, suffix_first):
    rows = [(i * len(TEXTS) + j, t, "mine") for i in range(4) for j, t in enumerate(TEXTS)] + [(None, "a b c", "mine")] + [(3, "same row", "mine")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs, rate=rate, suffix_first=suffix_first)
    got = sorted((tuple(r) for r in made.select("doc_id", "n", "form", "output").collect()), key=repr)
    assert got == sorted(((i, *rearranged(i, t, 42, rate, suffix_first)) for i, t, _ in rows), key=repr)
    assert made.where(restored(F.col("output"), F.col("form")) != F.col("text")).isEmpty()


def test_markers_may_hold_signs_of_patterns(spark):
    markers = Markers("$1", "\\2", "(M)")
    docs = spark.createDataFrame([(i, f"a b{i} c d") for i in range(50)], "doc_id long, text string")
    made = fill_in_middle(docs, rate=100, markers=markers)
    assert made.where("form = 'plain'").isEmpty()
    assert made.where(restored(F.col("output"), F.col("form"), markers) != F.col("text")).isEmpty()


# --- manifest ---------------------------------------------------------------------------

def tree(nodes):
    """The top node, and for every leaf the checksums beside its path."""
    beside, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + FAN, len(nodes))) for i in range(0, len(nodes), FAN)]
        for run in runs:
            for j in run:
                for leaf in under[j]:
                    beside[leaf].append(("".join(nodes[run[0]:j]), "".join(nodes[j + 1:run[-1] + 1])))
        under = [[leaf for j in run for leaf in under[j]] for run in runs]
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 8, "a": 9, "é": 1, "B": 65}, {"a": BLOCK, "b": BLOCK + 1, "c": 9 * BLOCK + 7}])
def test_paths_lead_from_every_row_to_the_root(spark, sizes):
    rows = [(g, (i * 7919) % n, "clash", sha(f"{g}{(i * 7919) % n}")) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "lang string, id long, root string, leaf string").repartition(5)
    got = {(r.row.lang, r.row.id): r for r in merkle_paths(leaves, "lang", "id").collect()}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([sha(f"{g}{i}") for i in range(sizes[g])]) for g in groups}
    root, above = tree([tops[g][0] for g in groups])
    assert len(got) == len(rows)
    for g, upper in zip(groups, above, strict=True):
        for i, own in enumerate(tops[g][1]):
            r = got[g, i]
            assert (r.subroot, r.root, [tuple(s) for s in r.siblings]) == (tops[g][0], root, own + upper)


def test_changed_and_repeated_rows(spark):
    docs = spark.createDataFrame([(i % 40, None if i == 7 else f"t{i % 40}") for i in range(60)], "id long, text string")
    leaves = docs.select("id", F.lit("x").alias("lang"), row_checksum([F.col("id"), F.col("text")]).alias("leaf"))
    paths = merkle_paths(leaves, "lang", "id")
    assert paths.count() == 60
    assert paths.where(folded(F.col("row.leaf"), F.col("siblings")) != F.col("root")).isEmpty()
    assert paths.where(folded(F.sha2(F.lit("other"), 256), F.col("siblings")) == F.col("root")).isEmpty()
    assert merkle_paths(leaves.where("false"), "lang", "id").isEmpty()


def test_row_checksum_tells_nulls_and_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None), ("é", "1:x"), (None, None)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(row_checksum([F.col("a"), F.col("b")])).collect()]
    assert got == [sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in r)) for r in rows]


# --- quality --------------------------------------------------------------------------------

def made_up(seed: int, good: bool, size: int = 60) -> str:
    """Invented text: words in any order, or (bad) words repeated or stuffed with signs."""
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("abcdefghijklmnop"), draw.integers(2, 9))) for _ in range(size)]
    if good:
        return " ".join(words)
    return " ".join(f"{w}%%" for w in words) if seed % 2 else " ".join([words[0]] * size)


def test_repeats_are_found_as_by_plain_comparison():
    texts = ["abcabcabcabc", "", "aaaaaa", "abcd" + "x" * 28 + "abcd", "abcd" + "y" * 29 + "abcd", "abcdabcd", "abc"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    want = [i >= 3 and any(t[i - 3:i + 1] == t[i - 3 - k:i + 1 - k] for k in range(1, min(32, i - 3) + 1)) for t in texts for i in range(len(t))]
    assert repeats(data, offsets).tolist() == want


def test_score_of_a_text_does_not_depend_on_its_neighbours():
    model = QualityModel.fresh()
    texts = ["", None, "a", made_up(1, True), made_up(3, False), made_up(5, True, 60_000), "end"]
    together = model.score(pa.array(texts))
    assert np.allclose(together, [model.score(pa.array([t], pa.string()))[0] for t in texts], atol=1e-5)
    assert together[0] == together[1]
    assert not len(model.score(pa.array([], pa.string())))


def test_unseen_documents_are_told_apart(spark):
    rows = [(i, made_up(i, i % 4 > 1), int(i % 4 > 1)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, "", 1), (601, None, 0), (None, "x", 1), (5, rows[5][1], 0)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality")
    docs = table.select("doc_id", "text", F.lit("x").alias("quality"))
    scored = score_quality(docs, learn_quality(docs, labels))
    assert scored.count() == 604
    unseen = scored.where(held_out(F.col("doc_id"))).join(labels, "doc_id").where("doc_id < 600")
    assert unseen.select(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] >= 0.97


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    assert [tuple(r) for r in score_quality(docs, model).collect()] == [(1, 0.5)]
    assert score_quality(docs.where("false"), model).isEmpty()
    one_label = train(pa.array(["a", "b"]), np.array([True, True]))
    assert one_label.score(pa.array(["a"]))[0] == 0.5
