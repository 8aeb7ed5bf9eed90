"""Benchmark passages in a corpus, found through a positional inverted index.

Every run of ten words of a test item is a phrase. Of each phrase only the two
words that are rarest in the corpus are indexed: their postings (document and
position), moved back by the word's place in the phrase, must agree on where
the phrase starts. The few starts left are compared word by word. Everything is
DataFrame functions; nothing but short postings is shuffled for most documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.llm.components import written
from clickstrand.sources.tables import table_path

PHRASE_WORDS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: F.Column) -> F.Column:
    """Runs of letters and digits, A-Z in lower case; characters beyond ASCII are letters. Null has no words."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrases_of(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``phrase, words, item_ids``: the distinct phrases of all items. An item of
    fewer words is one phrase; items without words or id have none."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - PHRASE_WORDS + 1))
    each = words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), PHRASE_WORDS).alias("words"))
    return each.where("item_id IS NOT NULL").groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).select(
        F.xxhash64("words").alias("phrase"), "words", "item_ids")


def _terms(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase", F.posexplode("words").alias("place", "term"))


def rarest_terms(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrase, place, term``: the two terms of each phrase that ``words`` (``row_key, words``) holds
    least often. Phrases with a term that never occurs are left out, as they can't be found."""
    terms = _terms(phrases)
    counts = (words.select(F.explode("words").alias("term")).join(terms.select("term").distinct(), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    ranked = terms.join(counts, "term", "left").groupBy("phrase").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))), 1, 2).alias("rare"))
    return ranked.where(F.col("rare")[0]["n"] > 0).select("phrase", F.explode("rare").alias("r")).select("phrase", "r.place", "r.term")


def postings_of(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The index ``term, row_key, position`` of ``words`` for the given terms."""
    return (words.select("row_key", F.posexplode("words").alias("position", "term"))
            .join(terms.select("term").distinct(), "term").select("term", "row_key", "position"))


def phrase_starts(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """``phrase, row_key, start`` where the postings of all indexed terms of a phrase agree."""
    wanted = rare.groupBy("phrase").agg(F.count("*").alias("wanted"))
    moved = postings.join(rare, "term").select("phrase", "row_key", "place", (F.col("position") - F.col("place")).alias("start"))
    # a row that occurs several times has each posting as often, so places are counted, not postings
    places = F.expr("bit_count(bit_or(shiftleft(1, place)))")
    return (moved.where("start >= 0").groupBy("phrase", "row_key", "start").agg(places.alias("n"))
            .join(wanted, "phrase").where("n = wanted").select("phrase", "row_key", "start"))


def proximity_matches(postings: DataFrame, rare: DataFrame, slack: int) -> DataFrame:
    """``phrase, row_key, start, off_by``: places where the indexed terms of a
    phrase stand in any order, at most ``slack`` words from where the phrase has them."""
    moved = postings.join(rare, "term").select(
        "phrase", "row_key", "place", (F.col("position") - F.col("place")).alias("start"))
    # starts at most ``slack`` apart are in the same or in neighbouring stretches
    width = slack + 1
    a = moved.withColumn("stretch", F.explode(F.array(*[F.floor(F.col("start") / width) + i for i in (-1, 0, 1)]))).alias("a")
    b = moved.withColumn("stretch", F.floor(F.col("start") / width)).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("phrase", "row_key", "stretch")]
    off = F.abs(F.col("a.start") - F.col("b.start"))
    return (a.join(b, [*same, F.col("a.place") < F.col("b.place"), off <= slack])
            .select("a.phrase", "a.row_key", F.least("a.start", "b.start").alias("start"), off.alias("off_by")).distinct())


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, hits`` for every row of ``docs``.

    ``hits`` are the positions (from 0) of the words inside any occurrence of an
    item's phrase, ``item_ids`` the items with such phrases. Null and empty texts
    have no words and no hits.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    keyed = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), words_of(F.col("text")).alias("words"))
    phrases = written(phrases_of(items), "phrases")
    rare = written(rarest_terms(phrases, keyed), "rare-terms")
    postings = written(postings_of(keyed, rare), "postings")
    starts = written(phrase_starts(postings, rare), "phrase-starts")

    # compare the whole phrase where its rarest words agree
    candidates = starts.join(phrases, "phrase").groupBy("row_key").agg(
        F.collect_list(F.struct("start", "words", "item_ids")).alias("candidates"))
    true = F.filter("candidates", lambda c: F.slice("words", c["start"] + 1, F.size(c["words"])) == c["words"])
    covered = lambda c: F.sequence(c["start"], c["start"] + F.size(c["words"]) - 1)
    # texts take less room than their words, and only those with a candidate are split again
    found = (texts.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").join(candidates, "row_key")
             .select("row_key", "candidates", words_of(F.col("text")).alias("words")).select("row_key", true.alias("found"))
             .where("size(found) > 0").dropDuplicates(["row_key"])
             .select("row_key", F.array_sort(F.array_distinct(F.flatten(F.transform("found", covered)))).alias("hits"),
                     F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda c: c["item_ids"])))).alias("item_ids")))
    none = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    return (keyed.select("doc_id", "row_key", F.size("words").cast("long").alias("n_words")).join(written(found, "phrase-hits"), "row_key", "left")
            .select("doc_id", "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"), none("item_ids", "string"), none("hits", "int")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all ``documents`` share with the ``benchmark`` items."""
    tables = [spark.read.parquet(table_path(data_dir, x)) for x in ("documents", "benchmark")]
    return contamination(*tables).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
