"""Fill-in-the-middle training texts: a document's middle moved behind its ends.

A document is cut at two places between words into prefix, middle and suffix,
and written with the middle last, so that a model learns to fill gaps. Where it
is cut, and whether at all, follows from a hash of its id: a repeated run, or a
run over more documents, gives every document the same text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.sources.tables import table_path

#: A unit is a word with the white space before it; white space at the end of a text is one more.
#: The quantifiers are possessive: they never give back what they took, so a long text needs no stack.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"


@dataclass(frozen=True)
class Markers:
    """The texts that announce the three parts; documents that hold one are left as they are."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def order(self, form: str) -> list[tuple[str, int]]:
        """Marker and part number (1 prefix, 2 middle, 3 suffix) in the order of a form."""
        first, second = (self.prefix, 1), (self.suffix, 3)
        return [*((first, second) if form == "psm" else (second, first)), (self.middle, 2)]


def _draw(seed: int, key: Column, number: int) -> Column:
    """One of eight 32-bit numbers that a document's id and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50,
                   suffix_first: int = 80, markers: Markers = Markers()) -> DataFrame:
    """One row ``doc_id, text, n, form, output`` per row of ``docs``.

    ``n`` is the number of units of the text. ``rate`` percent of the documents
    are rearranged, of these ``suffix_first`` percent to form ``spm`` (suffix,
    prefix, middle), the others to ``psm``. All others are ``plain``: their output is
    the text. So are empty texts and texts that hold a marker. A null text
    counts as empty; a null id draws like an empty one; rows that occur twice
    are answered twice; further columns of ``docs`` are not looked at.

    The places of the cuts become counts in a pattern of the row's own, whose
    single match finds all three parts.
    """
    key, text = F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counted = docs.select(key.alias("doc_id"), text.alias("text"), *[_draw(seed, key, i).alias(f"h{i + 1}") for i in range(4)]) \
        .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = [F.col("text").contains(m) for m in (markers.prefix, markers.suffix, markers.middle)]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("h3") % 100 >= rate)
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    placed = counted.select(
        "doc_id", "text", "n", F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"),
        F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(r"(?s)\A(" + UNIT + r"{%d}+)(" + UNIT + r"{%d}+)(.*)", F.col("a"), F.col("b") - F.col("a"))
    literal = lambda marker: marker.replace("\\", "\\\\").replace("$", "\\$")
    arranged = lambda form: F.lit("".join(f"{literal(marker)}${part}" for marker, part in markers.order(form)))
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, F.when(F.col("form") == "psm", arranged("psm")).otherwise(arranged("spm"))))
    return placed.select("doc_id", "text", "n", "form", output.alias("output"))


def parts(output: Column, form: Column, markers: Markers = Markers()) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; null where the form is ``plain``.

    The markers occur once each, as no rearranged document held one before."""
    before = lambda text, marker: F.substring_index(text, marker, 1)
    after = lambda text, marker: F.substring_index(text, marker, -1)
    ends = before(output, markers.middle)
    psm = form == "psm"
    prefix = F.when(psm, after(before(ends, markers.suffix), markers.prefix)).when(form == "spm", after(ends, markers.prefix))
    suffix = F.when(psm, after(ends, markers.suffix)).when(form == "spm", after(before(ends, markers.prefix), markers.suffix))
    return prefix, F.when(form != "plain", after(output, markers.middle)), suffix


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The document's text, put together from the rearranged one."""
    return F.when(form == "plain", output).otherwise(F.concat(*parts(output, form, markers)))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each of ``documents`` was rearranged, with checksums of the result and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")))
    prefix, middle, suffix = parts(F.col("output"), F.col("form"))
    cut = made.select("doc_id", "n", "form", "output", prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"))
    whole = F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat("prefix", "middle", "suffix"))
    return cut.select("doc_id", "n", "form", F.char_length("prefix").cast("long").alias("prefix_chars"),
                      F.char_length("middle").cast("long").alias("middle_chars"),
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(whole, 256).alias("restored_sha256"))
