"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with their columns; the last one returns packed token ids. Stages are written
as Parquet and read again, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.llm.components import written
from clickstrand.llm.contamination import contamination
from clickstrand.llm.line_dedup import remove_repeated_lines
from clickstrand.llm.ngram_join import ngram_groups
from clickstrand.llm.packing import pack_documents
from clickstrand.llm.token_ids import tokenizer_path
from clickstrand.llm.toxicity import learn_toxicity, score_toxicity
from clickstrand.sources.tables import table_path


#: Column that the stages join on; long enough never to be one of the documents' own.
KEY = "__key_of_the_whole_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``KEY`` that is never null; rows that are the same in all columns share it."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # a hash passes over nulls, so it also needs to know where they are
    return docs.withColumn(KEY, F.xxhash64(*columns, *[c.isNull() for c in columns]))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = learn_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    keyed = _keyed(docs)
    toxic = score_toxicity(keyed, model, KEY).where("score >= 0.5").select(F.col("doc_id").alias(KEY))
    return keyed.join(toxic, KEY, "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those of which nothing is left go."""
    cleaned = remove_repeated_lines(docs).where("n_lines_removed = 0 OR trim(text) != ''")
    length = F.when(F.col("n_lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group with similar word
    shingles, and one of rows that are the same. Documents without an id come last."""
    keyed = _keyed(docs)
    groups = ngram_groups(keyed, KEY).select(F.col("doc_id").alias(KEY), F.col("component_id").alias("group"))
    members = written(groups.join(keyed.select(KEY, "doc_id"), KEY), "group-members")
    first = (members.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", KEY)).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("group", F.col(f"first.{KEY}").alias(KEY)))
    later = members.select(KEY, "group").join(first.withColumnRenamed(KEY, "stays"), "group").where(F.col(KEY) != F.col("stays")).select(KEY)
    kept = keyed.join(later, KEY, "left_anti")
    # only rows that occur several times are sent around to keep one of each
    several = keyed.groupBy(KEY).agg(F.count("*").alias("n")).where("n > 1").select(KEY)
    once = kept.join(several, KEY, "left_anti")
    return once.unionByName(kept.join(several, KEY, "left_semi").dropDuplicates([KEY])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    keyed = _keyed(docs)
    leaked = contamination(keyed, items, KEY).where("n_hit > 0").select(F.col("doc_id").alias(KEY))
    return keyed.join(leaked, KEY, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 4,096 token ids."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
