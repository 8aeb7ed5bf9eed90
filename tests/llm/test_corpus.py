"""Corpus operators against plain Python over small rows, with nulls, empty and repeated texts."""

import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickstrand.llm import line_dedup
from clickstrand.llm.components import written
from clickstrand.llm.contamination import contamination
from clickstrand.llm.html_text import main_text
from clickstrand.llm.line_dedup import _meetings, distinct_lines, fingerprints, remove_repeated_lines
from clickstrand.llm import neighbours
from clickstrand.llm.neighbours import build_index, nearest
from clickstrand.llm.ngram_join import ngram_groups
from clickstrand.llm.packing import pack_documents
from clickstrand.llm.repeated_passages import remove_repeated_passages
from clickstrand.llm.token_counts import length_histogram, truncated_total
from clickstrand.llm.token_files import Boundaries, encode_boundaries, read_documents, write_token_blocks
from clickstrand.llm.token_ids import TokenEncoder, tokenizer_path
from clickstrand.llm.toxicity import learn_toxicity, score_toxicity

WORDS = [f"w{i}" for i in range(300)]


def _text(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a document, its copy, near copies, a shared passage, empty and null texts."""
    base = _text(1, 120)
    passage = _text(2, 60)
    rows = [(1, base), (2, base), (3, base.replace(base.split()[50], "changed", 1)), (4, _text(3, 40) + " " + passage),
            (5, passage + "\n" + _text(4, 30)), (6, ""), (7, None), (8, "Two words."), (9, "two WORDS."), (10, _text(5, 3000)), (11, " \t\n ")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_tokens string")


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_ngram_groups(docs):
    sets = {r.doc_id: _sets(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = min(root[i], root[j])
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_groups(docs).collect()} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_ngram_groups_of_many_short_texts(spark):
    rows = [(i, f"title {i // 2}") for i in range(5000)]
    groups = ngram_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(i, i // 2 * 2) for i in range(5000)}


def test_repeated_passages(docs):
    seen, want = set(), {}
    for r in docs.orderBy("doc_id").collect():
        words = (r.text or "").split()
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        hit = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 50)}
        seen |= set(runs)
        want[r.doc_id] = " ".join(w for i, w in enumerate(words) if i not in hit)
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == want
    assert want[2] == ""


def test_contamination(spark, docs):
    passage = _text(2, 60).split()
    items = spark.createDataFrame([(1, " ".join(passage[10:25]).upper()), (2, "two words"), (3, None), (4, "w1 never seen")], "item_id long, text string")
    got = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert got[4].hits == list(range(50, 65)) and got[4].item_ids == ["1"]
    assert got[5].hits == list(range(10, 25))
    assert got[8].n_hit == got[9].n_hit == 2
    assert {i for i, r in got.items() if r.n_hit} == {4, 5, 8, 9} and got[7].n_words == 0


def test_contamination_of_a_row_that_occurs_twice(spark):
    passage = _text(2, 15)
    rows = [(1, f"before {passage} after"), (1, f"before {passage} after"), (2, _text(3, 20))]
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.hits) for r in got) == [(1, list(range(1, 16))), (1, list(range(1, 16))), (2, [])]


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today and then sleeps for a very long while under a tree"
    rows = [(1, f"{line}\nfirst"), (2, f"{line.upper()}!\nsecond"), (3, None), (4, ""), (5, "first\n\nfirst")]
    out = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].text == rows[0][1] and out[2].text == "second"
    assert out[3].text is None and out[4].text == "" and out[5].text == "" and out[5].n_lines_removed == 2


def test_fingerprints_of_repeated_lines(spark):
    """Each bit is the majority of the words' hashes, however long the line is."""
    lines = spark.createDataFrame([(n, n, _text(n, n)) for n in (1, 5, 63, 64, 127, 3000)], "row_key long, doc_id long, text string")
    hashes = {r.row_key: r.h for r in lines.select("row_key", F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("h")).collect()}
    want = {n: sum(1 << b for b in range(60) if 2 * sum(h >> b & 1 for h in own) > n) for n, own in hashes.items()}
    assert {r.n_words: r.fingerprint for r in fingerprints(lines).collect()} == want


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_lines_are_found(spark):
    """Lines of all lengths with up to a fifth of their words replaced, left out or added."""
    rng, rows, similar = np.random.default_rng(7), [], []
    for n in [*range(5, 31), 40, 60, 90, 150] * 8:
        line = [f"v{i}" for i in rng.integers(0, 50_000, n)]
        other = list(line)
        for at in sorted(rng.choice(n, n // 5, replace=False), reverse=True):
            other[at:at + 1] = [["new"], [], [other[at], "new"]][rng.integers(0, 3)]
        similar.append(5 * _edits(line, other) <= max(len(line), len(other)) and abs(len(line) - len(other)) * 5 < max(len(line), len(other)))
        rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(other))]
    out = {r.doc_id: r.n_lines_removed for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = [out[2 * i + 1] for i, x in enumerate(similar) if x]
    assert len(found) > 150 and sum(found) >= 0.99 * len(found)
    assert not any(out[2 * i] for i in range(len(similar)))


def test_lines_longer_by_a_fifth_are_found(spark):
    rows = []
    for n, more in ((8, 2), (12, 3), (16, 4)):
        line = [f"n{n}w{i}" for i in range(n)]
        rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join([*line, *["new"] * more]))]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_lines_removed for r in out} == {i: i % 2 for i in range(6)}


def test_long_lines_with_only_a_phrase_in_common_are_not_compared(spark, monkeypatch):
    rng, compared, similar = np.random.default_rng(5), [], line_dedup._similar
    rows = [(i, " ".join([*map(str, rng.integers(0, 10**9, 40)), *[f"phrase{i % 20}part{j}" for j in range(3)]])) for i in range(400)]
    edited = rows[0][1].split()
    edited[::10] = ["new"] * len(edited[::10])
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, distinct: compared.append(pairs.count()) or similar(pairs, distinct))
    out = remove_repeated_lines(spark.createDataFrame([*rows, (400, " ".join(edited))], "doc_id long, text string")).where("n_lines_removed > 0").collect()
    assert [r.doc_id for r in out] == [400] and 1 <= sum(compared) <= 2


def test_long_lines_with_a_passage_in_common_are_not_all_compared(spark, monkeypatch):
    """A line is compared with one that it often meets, but not with every other line around the passage."""
    rng, compared, similar = np.random.default_rng(6), [], line_dedup._similar
    passage = [f"passage{i}" for i in range(30)]
    rows = [(i, " ".join([*map(str, rng.integers(0, 10**9, 90)), *passage])) for i in range(60)]
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, distinct: compared.append(pairs.count()) or similar(pairs, distinct))
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_lines_removed > 0").collect()
    assert not out and sum(compared) <= len(rows)


def test_unrelated_lines_do_not_meet(spark):
    """Lines without a common part are not compared, however many there are."""
    words = np.random.default_rng(3).integers(0, 10**9, (20_000, 20))
    texts = spark.createDataFrame([(i, i, " ".join(map(str, line))) for i, line in enumerate(words.tolist())], "row_key long, doc_id long, text string")
    assert _meetings(written(distinct_lines(fingerprints(texts)), "distinct-lines")).count() == 0


def test_packing_holds_every_id_once(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), length=256).orderBy("doc_id", "piece").collect()
    ids, places = {}, {}
    for p in pieces:
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert ids == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 256


def test_token_files_round_trip(docs, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    write_token_blocks(docs, path, str(tmp_path / "blocks"))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_documents(docs.sparkSession.read.parquet(str(tmp_path / "blocks"))).collect()}
    assert got == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}


@pytest.mark.parametrize("special_tokens", [True, False])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_in_texts(name, special_tokens):
    """Texts made up for the test, with strings that mean a special token in one spelling only."""
    texts = ["A word<|endoftext|> And more.", "<|endoftext|><|endoftext|>", "No <|ENDOFTEXT|> here, Sir", "<| endoftext |> <|", "PLAIN Text, twice. Text", "", "x <|startoftext|>Y<|endoftext|>"]
    whole = Tokenizer.from_file(tokenizer_path(name))
    whole.encode_special_tokens = not special_tokens
    own = TokenEncoder(tokenizer_path(name), special_tokens)
    for group in (texts, texts[4:5], texts[::-1]):
        data = [t.encode() for t in group]
        ids, before = own.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in group]


def test_boundaries_select():
    starts = np.concatenate([[0], np.cumsum(np.random.default_rng(0).integers(1, 900, 1000))])
    code = Boundaries(**encode_boundaries(starts))
    assert (code.select(0, 1001) == starts).all()
    assert all(code.select(i)[0] == starts[i] for i in (0, 1, 63, 64, 65, 500, 1000))


def test_length_histogram(docs):
    histogram = length_histogram(docs, tokenizer_path("byte_bpe_50k.json")).cache()
    assert histogram.agg({"n_docs": "sum"}).first()[0] == 11
    lengths = [r.n_tokens for r in histogram.collect() for _ in range(r.n_docs)]
    assert truncated_total(histogram, 100).first() == (sum(n > 100 for n in lengths), sum(min(n, 100) for n in lengths))


def _vectors(kind):
    draw = np.random.default_rng(0)
    if kind == "clustered":
        return draw.normal(size=(12, 16))[draw.integers(0, 12, 3000)] * 3 + draw.normal(size=(3000, 16)) * 0.05
    spread = draw.normal(size=(3000, 32))
    if kind == "uneven":
        spread[::500] *= 10_000
        spread[1::3] *= 0.01
    return spread


@pytest.mark.parametrize("kind", ["clustered", "random", "uneven"])
def test_nearest_neighbours(spark, tmp_path, kind):
    vectors = _vectors(kind).astype(np.float32)
    vectors[7], vectors[8], vectors[9] = vectors[20], vectors[20], vectors[20]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [float("inf"), None]), (3080, []), (None, [1.0] * 16), (40, vectors[40].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    build_index(table, str(tmp_path / "graphs"), 11)
    got = nearest(table.where("vec_id % 20 = 0"), str(tmp_path / "graphs"), 10).toPandas().sort_values(["query_id", "rank"])
    products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(products, -np.inf)
    assert got["rank"].tolist() == [*range(1, 11)] * 150 and set(got.query_id) == set(range(0, 3000, 20))
    assert np.allclose(got.score, products[got.query_id, got.vec_id], rtol=1e-12)
    found = 0
    for i, own in got.groupby("query_id"):
        assert [*zip(-own.score, own.vec_id)] == sorted(zip(-own.score, own.vec_id))
        found += len(set(np.lexsort((np.arange(3000), -products[i]))[:10]) & set(own.vec_id))
    assert found >= 0.95 * 1500


def test_nearest_neighbours_of_few_or_no_vectors(spark, tmp_path):
    for n in (0, 1, 3):
        table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(n)], "vec_id long, embedding array<float>")
        build_index(table, str(tmp_path / str(n)), 3)
        got = nearest(table, str(tmp_path / str(n)), 2).collect()
        assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == ([(0, 1, 1), (0, 2, 2), (1, 1, 2), (1, 2, 0), (2, 1, 1), (2, 2, 0)] if n == 3 else [])


def test_links_lead_to_near_points_in_different_directions():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 4)).astype(np.float32)
    points[5] = points[6]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    found = np.array([rng.permutation([*np.delete(np.arange(60), node)[:20 - node], *[-1] * node]) for node in range(20)])
    near = np.where(found < 0, -np.inf, np.matmul(points[found], points[:20, :, None])[:, :, 0])
    for most in (1, 6, 24):
        links = neighbours._choose(points, found, near, most)
        for node in range(20):
            ordered = [found[node, i] for i in np.argsort(-near[node], kind="stable") if found[node, i] >= 0]
            chosen = []
            for point in ordered:
                if len(chosen) < most and all(points[point] @ points[other] <= points[point] @ points[node] for other in chosen):
                    chosen.append(point)
            expected = [*chosen, *(p for p in ordered if p not in chosen)][:most]
            assert links[node].tolist() == expected + [-1] * (most - len(expected))


def test_linking_compares_points_rather_than_empty_places(monkeypatch):
    places, choose = [], neighbours._choose

    def counted(points, found, near, most):
        places.append(((found >= 0).sum(), found.size))
        return choose(points, found, near, most)

    monkeypatch.setattr(neighbours, "_choose", counted)
    points = np.random.default_rng(0).normal(size=(3000, 8)).astype(np.float32)
    neighbours.build_graph(points / np.linalg.norm(points, axis=1, keepdims=True))
    used, size = np.sum(places, axis=0)
    assert used > 0.8 * size


def test_main_text_with_unknown_marked_sections():
    for section in ("<![foo]>", "<![ b>", "<![endif]>"):
        assert main_text(f"<body><p>One</p>{section}<p>Two</p></body>") == "One\n\nTwo"


def test_main_text():
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1>'
            '<p>One\n  two<br>three<p><b>Four</b> five</article><div class="comments"><p>Nice one</p></div><footer>&copy;</footer></body></html>')
    assert main_text(page) == "A & B\n\nOne two three\n\nFour five"
    assert main_text(None) == main_text("") == main_text("<p></p>") == "" and main_text("plain  text") == "plain text"


def test_main_text_with_comments_longer_than_the_article():
    """The comments are made up for the test."""
    story = "<div><h1>Rain</h1><p>It rained all day in the valley, and the river rose by a metre.</p></div>"
    comments = "".join(f"<p>Made-up comment {i}: {_text(i, 40)}</p>" for i in range(9))
    want = "Rain\n\nIt rained all day in the valley, and the river rose by a metre."
    assert main_text(f'<body>{story}<div class="comments"><div>{comments}</div></div></body>') == want
    assert main_text(f"<body>{story}<footer><div><div>{comments}</div></div></footer></body>") == want
    # a name or a form around the whole page doesn't hide its article
    for around in ('div class="has-sidebar"', 'div class="search"', "form"):
        page = f'<body><{around}>{story}<div class="comments"><div>Nice</div></div></{around.split()[0]}><div>Top</div></body>'
        assert main_text(page) == want


STORY = "<p>It rained all day in the valley, and the river rose by a metre.</p>"
RAIN = "It rained all day in the valley, and the river rose by a metre."


@pytest.mark.parametrize("page, want", [
    (f'<article><header><h1>Rain</h1></header>{STORY}</article>', f"Rain\n\n{RAIN}"),
    (f'<article><div class="entry-header"><h1>Rain</h1></div>{STORY}</article>', f"Rain\n\n{RAIN}"),
    (f'<div class="post"><div class="entry-header"><h1>Rain</h1></div>{STORY}{STORY}</div>', f"Rain\n\n{RAIN}\n\n{RAIN}"),
    (f'<article>{STORY}<h2 class="section-header">Later</h2>{STORY}</article>', f"{RAIN}\n\nLater\n\n{RAIN}"),
    (f'<article>{STORY}<p><a href="/x">The river today</a></p><ul><li><a href="/y">Its bridges</a></li></ul></article>', f"{RAIN}\n\nThe river today\n\nIts bridges"),
    (f'<div><div>{STORY * 4}</div><div><p>It went on for a week.</p><p>Then the sun came out.</p></div></div>', "\n\n".join([RAIN] * 4 + ["It went on for a week.", "Then the sun came out."])),
])
def test_nothing_of_an_article_is_dropped(page, want):
    around = ('<header><h1><a href="/">The Daily</a></h1></header><div class="page-header">News of the day</div><nav><a href="/a">All</a></nav>', "<footer>(c)</footer>")
    assert main_text(f"<html><body>{around[0]}{page}{around[1]}</body></html>") == want


def test_long_broken_pages_take_no_longer_than_others():
    """Made-up pages of a megabyte whose tags were never closed."""
    for page in ("<b><div>" + "<font>" * 80_000 + "x</b>" * 80_000, "<p>" + "<i>a" * 150_000 + "</p></li>" * 50_000):
        began = time.perf_counter()
        assert main_text(f"<body>{page}</body>")
        assert time.perf_counter() - began < 10


def test_toxicity_on_held_out_texts(spark):
    """The marked word is made up for the test."""
    clean = [_text(i, 60) for i in range(400)]
    toxic = [f"{_text(1000 + i, 30)} grumblefoo {_text(2000 + i, 30)}" for i in range(200)]
    docs = spark.createDataFrame([*enumerate(clean + toxic), (None, clean[0]), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 400)) for i in range(600) if i % 2] + [(900, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    unseen = {i: scores[i] >= 0.5 for i in range(600) if i % 2 == 0}
    assert np.mean([unseen[i] for i in unseen if i >= 400]) > 0.9 and np.mean([unseen[i] for i in unseen if i < 400]) < 0.1
    assert scores[900] == scores[901] < 0.5 and scores[None] == scores[0]
    none = docs.limit(0)
    assert score_toxicity(none, learn_toxicity(none, labels)).isEmpty()
    assert (learn_toxicity(docs, labels.limit(0)).score(pa.array(["a", None])) < 0.5).all()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, os.path.join(tokenizer_path("word_bpe_49k.json"))).isEmpty()
    assert ngram_groups(none).isEmpty() and remove_repeated_passages(none).isEmpty()


def test_pipeline_stages_without_ids(spark, tmp_path):
    """Rows without an id, or that occur twice, are judged like all others."""
    a, b, passage = _text(1, 80), _text(2, 80), _text(3, 15)
    rows = [(None, a), (4, a), (3, a), (None, b), (None, b + " more"), (5, "short"), (5, "short"), (6, None), (6, None), (None, f"{_text(4, 40)} {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(got) == 5 and {(3, a), (5, "short"), (6, None), rows[-1]} < set(got)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, clean)) == sorted(map(str, docs.collect()[:-1]))


def test_pipeline_keeps_columns_of_any_name(spark):
    """Equal values in different columns don't make rows alike, and no column is taken over."""
    text = _text(1, 20)
    docs = spark.createDataFrame([(1, text, "x", None), (2, None, None, "x"), (2, None, "x", None), (2, None, "x", None)],
                                 "doc_id long, text string, row_key string, n_lines_removed string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()[:3]))
