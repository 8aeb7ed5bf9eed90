"""Approximate nearest neighbours by navigable small-world graphs.

Vectors are dealt evenly over shards. Each shard gets a hierarchical graph,
stored as flat neighbour arrays; every query is searched in every shard, in
blocks, and the shards' results are merged. All graph work is batched numpy:
many nodes or queries walk the graph at the same time.

A search begins at the nearest points of the top layer, which is compared as a
whole, and of every part of the graph that no link leads to, so that separate
clusters are all found.

Nearness is the inner product. One more coordinate makes the vectors of a shard
equally long, so that the largest inner product is also the nearest point. Vectors
of very different length are in different shards, where it can't drown them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.session import fresh_dir
from clickstrand.sources.tables import table_path

#: Most vectors of a shard, on average, and queries that are searched in it at once.
SHARD_ROWS, BLOCK_QUERIES = 1 << 14, 1 << 9
#: Blocks of queries that one task searches in a shard.
TASK_BLOCKS = 16
#: Most points of the top layer, and points from which a search begins.
TOP, BEGIN = 2048, 12
#: Links of a node (twice as many on the lowest layer), and nodes kept in view
#: while linking and while searching.
LINKS, LINK_VIEW, SEARCH_VIEW = 16, 64, 480
_BATCH = 256


@dataclass
class Graph:
    """Layer ``i`` links the first ``len(layers[i])`` points; missing links are -1.

    ``entries`` are the points that a search begins at: the top layer, and one point of
    each part of the lowest layer that isn't linked to it."""

    points: np.ndarray
    layers: list[np.ndarray]  # lowest first; the top layer, which needs no links, left out
    entries: np.ndarray

    def search(self, queries: np.ndarray, view: int, layer: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``view`` points of each query on ``layer``, nearest first:
        their numbers (-1: none) and inner products. Only the first ``size``
        points are walked."""
        near = queries @ self.points[self.entries].T
        begin = min(BEGIN, len(self.entries))
        at = self.entries[np.argpartition(-near, begin - 1, axis=1)[:, :begin]]
        for upper in range(len(self.layers) - 1, layer, -1):
            linked = np.where(at < len(self.layers[upper]), at, -1)
            at = np.concatenate([at, self._walk(queries, linked, self.layers[upper], 2 * BEGIN, len(self.layers[upper]))[0][:, :BEGIN]], axis=1)
        links = self.layers[layer]
        return self._walk(queries, at, links, view, size or len(links))

    def _walk(self, queries, start, links, view, size):
        rows, wide = np.arange(len(queries)), max(4, view // 40)  # nodes that a query follows at once
        seen = np.zeros((len(queries), size + 1), bool)  # the last place stands for missing links
        seen[:, size] = True
        ids = np.full((len(queries), view), size, np.int64)
        near = np.full((len(queries), view), -np.inf, np.float32)
        done = np.ones((len(queries), view), bool)
        ids, near, done = self._merge(queries, rows, start, seen, ids, near, done, size)
        while len(rows := np.flatnonzero(~done.all(axis=1))):
            open_near = np.where(done[rows], -np.inf, near[rows])
            pick = np.argpartition(-open_near, min(wide, view - 1), axis=1)[:, :wide]
            own = rows[:, None]
            from_ids = np.where(done[own, pick], size, ids[own, pick])
            done[own, pick] = True
            found = np.where((from_ids < size)[:, :, None], links[np.minimum(from_ids, size - 1)], -1).reshape(len(rows), -1)
            ids[rows], near[rows], done[rows] = self._merge(queries[rows], rows, found, seen, ids[rows], near[rows], done[rows], size)
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        return np.where(np.isfinite(near), ids, -1), near

    def _merge(self, queries, rows, found, seen, ids, near, done, size):
        """Add newly found points to each query's view and keep the nearest."""
        found = np.sort(np.where(seen[rows[:, None], found], size, found), axis=1)  # points seen before go last
        found = found[:, :(found < size).sum(axis=1).max()]
        seen[rows[:, None], found] = True
        products = np.matmul(self.points.take(np.minimum(found, size - 1), axis=0), queries[:, :, None])[:, :, 0]
        new = found < size
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        products = np.where(new, products, -np.inf)
        all_near = np.concatenate([near, products], axis=1)
        keep = np.argpartition(-all_near, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
        take = lambda a, b: np.take_along_axis(np.concatenate([a, b], axis=1), keep, 1)
        near = np.take_along_axis(all_near, keep, 1)
        return take(ids, found), near, take(done, ~new)


def _choose(points: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links for each node out of ``found`` (-1: none): nearest
    first, and only those that are nearer to the node than to a chosen link;
    places left over go to the nearest of the rest."""
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    own = points[np.maximum(found, 0)]
    crowds = np.matmul(own, own.transpose(0, 2, 1)) > near[:, None]  # [node, i, j]: j is nearer to i than to the node
    chosen = np.zeros(found.shape, bool)
    left_out, free = found < 0, np.full(len(found), most)
    for i in range(found.shape[1]):
        chosen[:, i] = ~left_out[:, i] & (free > 0)
        free -= chosen[:, i]
        left_out |= chosen[:, i:i + 1] & crowds[:, i]
    rank = np.where(chosen, 0, np.where(found >= 0, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    out = np.take_along_axis(found, first, 1)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


def _link_back(points: np.ndarray, links: np.ndarray, first: int, last: int) -> None:
    """Let the points that nodes ``first..last-1`` link to link back to them."""
    most = links.shape[1]
    source = np.repeat(np.arange(first, last), most)
    target = links[first:last].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(starts, counts)
    added = np.full((len(nodes), most), -1, np.int64)
    use = place < most
    added[np.repeat(np.arange(len(nodes)), counts)[use], place[use]] = source[use]
    # most nodes get only a few more links: those with about as many go together, so that few places are empty
    for part in np.array_split(np.argsort(counts), len(nodes) // _BATCH + 1):
        found = np.concatenate([links[nodes[part]], added[part, :counts[part].max()]], axis=1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        near = np.matmul(points[np.maximum(found, 0)], points[nodes[part]][:, :, None])[:, :, 0]
        links[nodes[part]] = _choose(points, found, np.where(found >= 0, near, -np.inf), most)


def _parts(links: np.ndarray) -> np.ndarray:
    """The smallest point of the linked part that each point belongs to."""
    part = np.arange(len(links))
    source, target = np.repeat(part, links.shape[1]), links.ravel()
    source, target = source[target >= 0], target[target >= 0]
    while True:
        least = np.minimum(part[source], part[target])
        after = part.copy()
        np.minimum.at(after, part[source], least)
        np.minimum.at(after, part[target], least)
        after = after[after]
        if (after == part).all():
            return part
        part = after


def build_graph(points: np.ndarray) -> Graph:
    """Link equally long ``points``. Every sixteenth point is also on the next layer."""
    sizes = [len(points)]
    while sizes[-1] > TOP or len(sizes) == 1:
        sizes.append(-(-sizes[-1] // LINKS))
    graph = Graph(points, [np.full((size, LINKS * (2 if i == 0 else 1)), -1, np.int64) for i, size in enumerate(sizes[:-1])], np.arange(sizes[-1]))
    for layer in range(len(sizes) - 2, -1, -1):
        links = graph.layers[layer]
        most = links.shape[1]
        known = min(sizes[layer], max(2 * _BATCH, sizes[layer + 1]))
        for part in np.array_split(np.arange(known), known // _BATCH + 1):
            near = points[part] @ points[:known].T
            near[np.arange(len(part)), part] = -np.inf
            found = np.argsort(-near, axis=1, kind="stable")[:, :min(LINK_VIEW, known - 1)]
            links[part] = _choose(points, found, np.take_along_axis(near, found, 1), most)
        while known < sizes[layer]:
            last = min(sizes[layer], known + _BATCH)
            new = points[known:last]
            found, near = graph.search(new, LINK_VIEW, layer, known)
            among = new @ new.T
            np.fill_diagonal(among, -np.inf)
            close = np.argsort(-among, axis=1, kind="stable")[:, :min(most, len(new) - 1)]
            found = np.concatenate([found, close + known], axis=1)
            near = np.concatenate([near, np.take_along_axis(among, close, 1)], axis=1)
            links[known:last] = _choose(points, found, near, most)
            _link_back(points, links, known, last)
            known = last
    part = _parts(graph.layers[0])
    graph.entries = np.union1d(graph.entries, np.setdiff1d(part, part[graph.entries]))
    return graph


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``vec_id, vector`` that can be compared: an id, and finite numbers that aren't all zero."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists("vector", bad))


#: Vectors of about the same length, within a factor of two, are in the same shards.
SHARD = ["dim", "band", "shard"]
INDEX = "dim int, band int, shard int, ids binary, groups binary, vectors binary, links binary, sizes array<int>, entries binary"


def build_index(vectors: DataFrame, path: str, most: int, id_col: str = "vec_id", vector_col: str = "embedding") -> None:
    """Write one graph per shard to the new folder ``path``.

    Equal vectors are one point of the graph. Of their ids a shard keeps the
    smallest ``most``: in an answer of fewer ids the others can't appear. Of several
    rows with the same id one is kept. No usable vectors give an empty index.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)
    rows = _usable(vectors, id_col, vector_col).select("*", F.size("vector").alias("dim"), F.round(F.log2(squares) / 2).cast("int").alias("band"))
    # one row for each number of components and length
    kinds = rows.groupBy("dim", "band").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = rows.join(kinds, ["dim", "band"]).select("dim", "band", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int").alias("shard"), "vec_id", "vector")

    def build(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id", kind="stable").drop_duplicates("vec_id")
        matrix = np.stack(own["vector"].to_numpy()).astype(np.float32) + 0.0  # no negative zeros
        distinct, group = np.unique(matrix, axis=0, return_inverse=True)
        mixed = np.random.default_rng(0).permutation(len(distinct))
        distinct, group = distinct[mixed], np.argsort(mixed)[group.ravel()]
        place = pd.Series(group).groupby(group).cumcount().to_numpy()
        ids, group = own["vec_id"].to_numpy()[place < most], group[place < most]
        squares = (distinct.astype(np.float64)**2).sum(axis=1)
        graph = build_graph(np.column_stack([distinct, np.sqrt(np.maximum(0, squares.max() - squares))]).astype(np.float32))
        return pd.DataFrame([{
            **dict(zip(SHARD, key, strict=True)), "ids": ids.astype("<i8").tobytes(), "groups": group.astype("<i4").tobytes(),
            "vectors": graph.points.astype("<f4").tobytes(), "links": b"".join(x.astype("<i4").tobytes() for x in graph.layers),
            "sizes": [len(x) for x in graph.layers], "entries": graph.entries.astype("<i4").tobytes()}])

    # building takes long for few bytes, so every shard gets a task of its own
    n_shards = kinds.agg(F.sum("shards")).first()[0] or 1
    dealt.repartition(n_shards, *SHARD).groupBy(*SHARD).applyInPandas(build, INDEX).write.parquet(path)


def _read_graph(row: pd.Series) -> Graph:
    points = np.frombuffer(row["vectors"], "<f4").reshape(-1, row["dim"] + 1)
    flat, layers, used = np.frombuffer(row["links"], "<i4").astype(np.int64), [], 0
    for i, size in enumerate(row["sizes"]):
        width = LINKS * (2 if i == 0 else 1)
        layers.append(flat[used:used + size * width].reshape(size, width))
        used += size * width
    return Graph(points, layers, np.frombuffer(row["entries"], "<i4").astype(np.int64))


def nearest(queries: DataFrame, index_path: str, most: int = 20,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``most`` nearest found for each query, its own id left out: ``query_id,
    rank, vec_id, score``, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite numbers take no part,
    and only vectors of the same length are compared. An id that occurs several
    times among the queries is searched once. No queries give no rows.
    """
    index, shapes = (queries.sparkSession.read.schema(INDEX).parquet(index_path) for _ in range(2))
    wanted = _usable(queries, id_col, vector_col).dropDuplicates(["vec_id"]).withColumn("dim", F.size("vector"))
    n_blocks = -(-wanted.count() // BLOCK_QUERIES) or 1
    blocks = (wanted.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)))
              .groupBy("dim", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")))
    # every block meets every shard of its kind; a graph goes to as many tasks as the number of blocks needs
    kinds = shapes.groupBy("dim", "band").agg(F.max("shard").alias("last"))  # a few rows
    parts = -(-n_blocks // TASK_BLOCKS)
    asked = blocks.join(F.broadcast(kinds), "dim").select(
        "dim", "band", F.explode(F.sequence(F.lit(0), "last")).alias("shard"), F.pmod("block", F.lit(parts)).cast("int").alias("part"), "queries")
    graphs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(graph_rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        answers = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for _, row in graph_rows.iterrows():  # one, or none if the shard has no vectors
            graph, ids = _read_graph(row), np.frombuffer(row["ids"], "<i8")
            groups = np.frombuffer(row["groups"], "<i4")
            order = np.argsort(groups, kind="stable")  # ids of a point, ascending
            starts = np.searchsorted(groups[order], np.arange(len(graph.points) + 1))
            for queries in blocks["queries"]:
                names = np.array([q["vec_id"] for q in queries], np.int64)
                vectors = np.array([q["vector"] for q in queries], np.float32)
                for at in range(0, len(names), _BATCH):
                    own = vectors[at:at + _BATCH]
                    found, _ = graph.search(np.pad(own, ((0, 0), (0, 1))), SEARCH_VIEW)
                    exact = np.matmul(graph.points[np.maximum(found, 0), :-1].astype(np.float64), own.astype(np.float64)[:, :, None])[:, :, 0]
                    answers.append(_ranked(names[at:at + _BATCH], found, exact, ids[order], starts, most))
        return pd.concat(answers)

    key = [*SHARD, "part"]
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def _ranked(names, found, scores, ids, starts, most) -> pd.DataFrame:
    """The best ``most`` ids of each query in one shard."""
    query, place = np.nonzero(found >= 0)
    point, score = found[query, place], scores[query, place]
    counts = starts[point + 1] - starts[point]
    at = np.repeat(starts[point] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    out = pd.DataFrame({"query": np.repeat(query, counts), "query_id": np.repeat(names[query], counts), "vec_id": ids[at],
                        "score": np.repeat(score, counts)})
    out = out[out["query_id"] != out["vec_id"]].sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
    return out[out.groupby("query").cumcount() < most][["query_id", "vec_id", "score"]]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every ``embeddings`` row whose id is divisible by 20, among all others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    path = f"{fresh_dir(spark, 'vector-index')}/graphs"
    build_index(vectors, path, 21)
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), path, 20)
