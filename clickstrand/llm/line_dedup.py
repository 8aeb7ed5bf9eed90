"""Removal of lines that repeat, or nearly repeat, an earlier line.

Lines are compared by their words: lower-case runs of letters and digits. Each
gets a SimHash of its words. Lines whose hashes differ in at most one of 60
bits agree in two of three blocks, so they are joined on pairs of blocks. Edits
move more bits than that in most lines, but they leave parts of a line whole, so
lines are joined on equal parts too, long lines on two. All that meet are verified by the edit
distance of their word sequences. Of each connected group the first line stays.

Texts are split into words once. After that every distinct line is a row of
small word numbers. Everything is DataFrame functions; no Python runs on the
executors.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.llm.components import connected_components, links_between_groups, written
from clickstrand.sources.tables import table_path

#: Least edit similarity: 1 - words to insert, delete or replace / words of the longer line.
SIMILARITY = 0.8
#: Shorter lines have no room for another word, so they only repeat a line of the same words.
FUZZY_WORDS = 4
#: Lines of up to so many words have room for one edit: without the edited word they are equal.
ONE_EDIT_WORDS = 9
#: Similar lines with room for more edits have a run of so many words in common.
RUN_WORDS = 3
#: Runs by which a line is found, those of the smallest hashes. Where every fifth word
#: is replaced, a quarter of all runs are common, and one of these is in 99 of 100 pairs.
RUNS = 16
#: Lines of so many words must have two runs in common. Almost all pairs with a single one share
#: a phrase and nothing else, and their number grows with the square of the table. Where every
#: fifth word is replaced, about one of 5,000 similar pairs has fewer than two.
LONG_LINE = 30
#: Number and width of the blocks of a hash. Two blocks make a place; with fewer bits,
#: lines of a large table would share most places by chance.
BLOCKS, BLOCK_BITS = 3, 20
#: Bits of a part's hash that name its place; a chance meeting costs a comparison only.
PART_BITS = 48
#: Words are numbered by hash. Two words share a number once in so many times.
WORD_NUMBERS = 20_000
#: Words vote on the 60 bits of a hash in counters that share numbers: runs of 63
#: words in ten counters of six bits, and these in two of thirty.
_RUN, _NARROW, _WIDE = 63, 6, 30
_TEN = sum(1 << (_NARROW * i) for i in range(10))
_TWO = 1 + (1 << _WIDE)


def _let(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def line_words(line: F.Column) -> F.Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def _majority(votes: list[F.Column], words: F.Column) -> F.Column:
    """The 60 bits that more than half of the words' hashes have."""
    # the top bit of a counter gets set if twice its votes exceed the number of words
    spare = (F.lit((1 << (_WIDE - 1)) - 1) - words) * F.lit(_TWO)
    top = F.lit(_TWO << (_WIDE - 1))
    bits = [F.shiftrightunsigned((v * 2 + spare).bitwiseAND(top), _WIDE - 1 - i) for i, v in enumerate(votes)]
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])] + bits[len(bits) & ~1:]
    return bits[0]


def _sum(rows: F.Column, term: Callable[[F.Column], F.Column]) -> F.Column:
    return F.aggregate(rows, F.lit(0).cast("long"), lambda total, row: total + term(row))


def _simhash(hashes: F.Column) -> F.Column:
    """The 60 bits that more than half of ``hashes`` have."""
    def narrow(run: F.Column, i: int) -> F.Column:
        return _sum(run, lambda h: F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_TEN)))

    def wide(runs: F.Column, i: int, shift: int) -> F.Column:
        return _sum(runs, lambda v: F.shiftrightunsigned(v[i], shift).bitwiseAND(F.lit(_TWO * _RUN)))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / _RUN).cast("int")), lambda at: _let(
        F.slice(hashes, at * _RUN + 1, _RUN), lambda run: F.array(*[narrow(run, i) for i in range(_NARROW)])))
    return _let(runs, lambda v: _majority([wide(v, i, shift) for shift in range(0, _WIDE, _NARROW) for i in range(_NARROW)], F.size(hashes).cast("long")))


def fingerprints(texts: DataFrame) -> DataFrame:
    """``row_key, doc_id, line_no, line_key, n_words, fingerprint, words`` for every line of
    ``texts`` (``row_key, doc_id, text``) that has a word. ``words`` are numbers below ``WORD_NUMBERS``."""
    lines = texts.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # a generator's column is computed once, however often it is used; the plain explode would also test it beforehand
    hashed = lines.select("row_key", "doc_id", "line_no", F.explode_outer(F.array(
        F.transform(line_words(F.col("line")), lambda w: F.xxhash64(w)))).alias("hashes")).where(F.size("hashes") > 0)
    return hashed.select("row_key", "doc_id", "line_no", F.xxhash64("hashes").alias("line_key"), F.size("hashes").cast("long").alias("n_words"),
                         _simhash(F.col("hashes")).alias("fingerprint"),
                         F.transform("hashes", lambda h: F.pmod(h, F.lit(WORD_NUMBERS)).cast("short")).alias("words"))


def _parts(words: F.Column) -> F.Column:
    """Names of the parts of a line, given its words, of which similar lines have one in common."""
    one_less = F.transform(words, lambda _, i: F.xxhash64(F.concat(F.slice(words, 1, i), F.slice(words, i + 2, ONE_EDIT_WORDS))))
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, RUN_WORDS)]))
    least = F.slice(F.sort_array(F.array_distinct(runs)), 1, RUNS)
    few = F.concat(F.array(F.xxhash64(words)), one_less)
    # a line of eight words can be similar to one of ten
    return (F.when(F.size(words) < ONE_EDIT_WORDS - 1, few).when(F.size(words) <= ONE_EDIT_WORDS, F.concat(few, least)).otherwise(least))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``key, line_key, fingerprint, words`` of every distinct line with room for an edit.
    ``key`` is a small number, so that it takes little room in the tables that name lines often."""
    return (lines.where(F.col("n_words") >= FUZZY_WORDS).select("line_key", "fingerprint", "words").dropDuplicates(["line_key"])
            .withColumn("key", F.monotonically_increasing_id()))


def _meetings(distinct: DataFrame) -> DataFrame:
    """``place, key, n_words, parity``: distinct lines that agree in two blocks or in a part with another.
    ``parity`` has a bit for each of 64 classes of words; an edit changes two at most."""
    block = [F.shiftright("fingerprint", BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(BLOCKS)]
    pairs = [F.lit((i + 1) << PART_BITS).bitwiseOR(F.shiftleft(block[a], BLOCK_BITS)).bitwiseOR(block[b])
             for i, (a, b) in enumerate(combinations(range(BLOCKS), 2))]
    parts = F.transform(_parts(F.col("words")), lambda part: part.bitwiseAND(F.lit((1 << PART_BITS) - 1)))
    index = distinct.select("key", F.explode_outer(F.concat(F.array(*pairs), parts)).alias("place"))
    # looking at the rows beside each one needs a single shuffle of the index, and no join
    beside = Window.partitionBy("place").orderBy("key")
    several = index.select("place", "key", F.lag("key").over(beside).alias("before"), F.lead("key").over(beside).alias("after")).where(
        "before IS NOT NULL OR after IS NOT NULL").select("place", "key")
    return several.join(distinct.select("key", F.size("words").alias("n_words"), _parity(F.col("words")).alias("parity")), "key")


def _parity(words: F.Column) -> F.Column:
    """For each of 64 classes of ``words`` a bit that says whether their number is odd."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), w.cast("int").bitwiseAND(63))))


def _finer_parities(distinct: DataFrame) -> DataFrame:
    """``key, parity_0, parity_1``: parities of two thirds of the words. With ``parity``, which is that of all
    words, they tell 192 classes apart. In 64 classes, lines of 80 words or more look alike by chance."""
    def third(i: int) -> F.Column:
        return F.filter("words", lambda w: F.shiftright(w.cast("int"), 6) % 3 == i)

    return distinct.select("key", *[_parity(third(i)).alias(f"parity_{i}") for i in range(2)])


def _word_signs(words: F.Column) -> F.Column:
    """A text with one character per word, the same for the same word."""
    code = F.transform(words, lambda w: F.hex(w.cast("int") + F.lit(0x4E00)))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def _similar(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``: keys of distinct lines) whose word sequences are similar by edit distance."""
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    found = written(distinct.select("key", "words").join(wanted, "key").select("key", _word_signs(F.col("words")).alias("signs")), "line-words")
    both = (pairs.join(found.select(F.col("key").alias("a"), F.col("signs").alias("x")), "a")
            .join(found.select(F.col("key").alias("b"), F.col("signs").alias("y")), "b"))
    most = f"cast(floor({1 - SIMILARITY:.6f}D * greatest(length(x), length(y))) as int)"
    return both.where(F.expr(f"levenshtein(x, y, {most}) >= 0")).select("a", "b")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row_key, line_numbers``: for each row with lines to remove, their numbers (from 0).

    Of every connected group of similar lines the one in the smallest document id
    stays, and in it the first. Lines without a word are never removed. Rows that
    are the same in id and text count as one document. Null texts have no lines.
    """
    texts = _keyed(docs, id_col, text_col).where("text != ''")
    lines = written(fingerprints(texts), "lines")

    def possible(a, b) -> F.Column:
        longer = F.greatest(a("n_words"), b("n_words"))
        return ((F.bit_count(a("parity").bitwiseXOR(b("parity"))) * 5 <= 2 * longer)
                & (5 * (longer - F.least(a("n_words"), b("n_words"))) <= longer))

    def likely(a, b) -> F.Column:
        odd = [a(c).bitwiseXOR(b(c)) for c in ("parity", "parity_0", "parity_1")]
        odd[0] = odd[0].bitwiseXOR(odd[1]).bitwiseXOR(odd[2])  # the last third
        return sum(map(F.bit_count, odd)) * 5 <= 2 * F.greatest(a("n_words"), b("n_words"))

    def worth(place, a, b) -> F.Column:
        a_run = (place < F.lit(1 << PART_BITS)) & (F.least(a("n_words"), b("n_words")) >= LONG_LINE)
        return F.when(a_run, 0.5).otherwise(1.0)

    distinct = written(distinct_lines(lines), "distinct-lines")
    links = links_between_groups(written(_meetings(distinct), "line-meetings"), lambda pairs: _similar(pairs, distinct), possible, worth,
                                 _finer_parities(distinct), likely)
    named = distinct.select("key", "line_key")
    roots = (connected_components(links).join(named.withColumnRenamed("key", "node"), "node")
             .join(named.select(F.col("key").alias("root"), F.col("line_key").alias("root_key")), "root").select("line_key", F.col("root_key").alias("root")))
    grouped = lines.select("row_key", "doc_id", "line_no", "line_key").join(roots, "line_key", "left").withColumn("root", F.coalesce("root", "line_key"))
    place = F.struct("doc_id", "row_key", "line_no")
    first = grouped.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (grouped.join(first, "root").where(place != F.col("first"))
            .groupBy("row_key").agg(F.collect_set("line_no").alias("line_numbers")))  # of one document


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text_col``, and a column
    ``n_lines_removed``. Other columns and the number of rows stay as they are."""
    removed = written(repeated_lines(docs, id_col, text_col), "repeated-lines").select(
        F.col("row_key").alias("__row_key"), F.col("line_numbers").alias("__lines"))
    rest = _let(F.split(text_col, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__lines"), lambda i: lines[i]), "\n"))
    joined = docs.withColumn("__row_key", F.xxhash64(id_col, text_col)).join(removed, "__row_key", "left")
    return joined.select(*[F.when(F.col("__lines").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                         F.coalesce(F.size("__lines"), F.lit(0)).alias("n_lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with repeated lines taken out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_lines(docs).select("doc_id", "n_lines_removed", "text")
