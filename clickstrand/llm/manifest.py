"""A tamper-evident manifest of a dataset: a Merkle tree over all rows.

Every row is a leaf, the checksum of its columns. Leaves are kept in order within
a group, eight neighbours at a time are hashed into their parent until one
node is left, and the groups' top nodes are hashed in the same way. Whoever
knows the root can check a single row with the few checksums beside its path.

The nodes of a level that belong together are one string of checksums, all 64
characters long: parents hash substrings of 512 characters, and the checksums
beside a node are the substrings left and right of it. A string holds at most
``BLOCK`` nodes; the top nodes of all blocks are the leaves of the next turn. So
no task ever gathers a whole group, whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.llm.components import written
from clickstrand.sources.tables import table_path

#: Neighbours hashed into one parent, levels that a block covers, and the leaves of a block.
FAN, LEVELS = 8, 3
BLOCK = FAN**LEVELS
#: Characters of one checksum.
HEX = 64
#: Columns of a document that its checksum covers.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_checksum(columns: Sequence[Column]) -> Column:
    """SHA-256 of several values: each is written as its length in bytes, a colon
    and the value, or as ``-`` if null, so that different rows never look alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with columns ``row`` (all columns), ``group``, ``node``, ``pos`` (from 0 within
    the group) and ``n`` (rows of the group).

    Rows are sorted across the cluster; a row's position is its place in its
    partition, plus the rows of its group in the partitions before.
    """
    keys = [F.col(group), F.col(order), F.col("leaf")]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = written(ordered.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col("leaf").alias("node"),
                                    F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "manifest-rows")
    runs = placed.groupBy("group", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    of_group = Window.partitionBy("group")
    before = F.sum("rows").over(of_group.orderBy("part")) - F.col("rows")
    shifts = written(runs.select(F.col("group").alias("own"), F.col("part").alias("in_part"), (before - F.col("first")).alias("shift"),
                                 F.sum("rows").over(of_group).alias("n")), "manifest-runs")
    return placed.join(shifts, (F.col("part") == F.col("in_part")) & F.col("group").eqNullSafe(F.col("own"))) \
        .select("row", "group", "node", (F.col("at") + F.col("shift")).alias("pos"), "n")


def _parents(level: str) -> Column:
    """The next level's string: one checksum for every eight (at the end: fewer) of ``level``."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * HEX)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.col(level).substr(i * (FAN * HEX) + 1, F.lit(FAN * HEX)), 256)), "")


def _beside(level: str, at: Column) -> Column:
    """The checksums left and right of node ``at`` within its eight."""
    first = at - at % FAN
    cut = lambda start, nodes: F.col(level).substr((start * HEX + 1).cast("int"), (nodes * HEX).cast("int"))
    return F.struct(cut(first, at - first).alias("left"), cut(at + 1, first + FAN - 1 - at).alias("right"))


def _climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hash the ``node`` s of each ``group`` up to one top node.

    Returns ``row, group, pos, top, siblings`` and what ``above`` says of the group. ``above`` gets
    ``group, top`` of all groups and returns ``group, siblings`` and further columns.
    """
    levels = [f"level_{i}" for i in range(LEVELS + 1)]
    members = F.array_sort(F.collect_list(F.struct("pos", "node", "row")))
    blocks = nodes.groupBy("group", "n", F.floor(F.col("pos") / BLOCK).alias("block")).agg(members.alias("members")) \
        .select("group", "n", "block", F.col("members.row").alias("rows"), F.array_join("members.node", "").alias(levels[0]))
    for i, (level, parent) in enumerate(zip(levels[:-1], levels[1:], strict=True)):
        # a group that has come down to one node is not hashed again
        blocks = blocks.select("*", F.when(F.col("n") > FAN**i, _parents(level)).otherwise(F.col(level)).alias(parent))
    blocks = written(blocks, "manifest-blocks")
    tops = blocks.select("group", "n", F.col("block").alias("pos"), F.col(levels[-1]).alias("node"))
    if tops.where("pos > 0").isEmpty():
        upper = above(tops.select("group", F.col("node").alias("top"))).withColumn("pos", F.lit(0).cast("long"))
    else:
        upper = _climb(tops.select(F.lit(None).cast("int").alias("row"), "group", "node", "pos", F.ceil(F.col("n") / BLOCK).alias("n")), above) \
            .drop("row")
    upper = written(upper, "manifest-tops")
    known = [c for c in upper.columns if c not in ("group", "pos", "siblings")]
    joined = blocks.alias("b").join(upper.alias("u"), F.col("b.group").eqNullSafe(F.col("u.group")) & (F.col("b.block") == F.col("u.pos")))

    def path(i: Column) -> Column:
        own = F.array(*[F.when(F.col("n") > FAN**depth, _beside(level, F.floor(i / FAN**depth))) for depth, level in enumerate(levels[:-1])])
        return F.filter(own, lambda pair: pair.isNotNull())

    each = F.transform("rows", lambda row, i: F.struct(row.alias("row"), i.alias("i"), path(i).alias("siblings")))
    return joined.select(F.explode(each).alias("e"), "b.group", "b.block", F.col("u.siblings").alias("further"), *[f"u.{c}" for c in known]) \
        .select("e.row", "group", (F.col("block") * BLOCK + F.col("e.i")).alias("pos"), F.concat("e.siblings", "further").alias("siblings"), *known)


def merkle_paths(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The tree over ``leaves``, which have a column ``leaf`` with their checksum.

    Returns per row: ``row`` (a struct of all its columns, whatever their names),
    ``siblings`` (for each level up to the root the checksums left and right of the
    path), ``subroot`` (the top of its group) and ``root``. Leaves of a group ascend by
    ``order``, nulls first, then by checksum; groups ascend, null first. Rows that
    occur twice are two leaves. No rows give no rows.
    """
    no_siblings = F.array().cast("array<struct<left:string,right:string>>")

    def over_groups(tops: DataFrame) -> DataFrame:
        all_groups = written(tops.select("group", F.col("top").alias("leaf"), F.lit(0).alias("all")), "manifest-subroots")
        climbed = _climb(_numbered(all_groups, "all", "group"), lambda top: top.select("group", F.col("top").alias("root"), no_siblings.alias("siblings")))
        return climbed.select("row.group", F.col("row.leaf").alias("subroot"), "root", "siblings")

    return _climb(_numbered(leaves, group, order), over_groups).select("row", "siblings", "subroot", "root")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the checksums beside its path lead to."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the tree, and whether it still leads to the
    root after the capital letters of every third text were made small."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    columns = {c: F.col(c) for c in DOCUMENT_COLUMNS}
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, row_checksum([*(columns | {"text": small}).values()]))
    leaves = docs.select("doc_id", "lang", row_checksum([*columns.values()]).alias("leaf"), tampered.alias("tampered"))
    paths = merkle_paths(leaves, "lang", "doc_id")
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), ""), 256)
    checked = folded(F.coalesce("row.tampered", "row.leaf"), F.col("siblings"))
    return paths.select("row.doc_id", "row.leaf", "subroot", "root", proof.alias("proof_sha256"), checked.alias("folded_root")) \
        .select("*", (F.col("folded_root") == F.col("root")).alias("verified"))
