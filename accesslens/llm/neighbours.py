"""Nearest neighbours by cosine, found through a hierarchical k-means tree.

A tree of centroids is built on a bounded sample and every vector is filed in one
of its leaves. A query opens leaves best bin first: a priority queue holds the
branches seen so far, and the one whose centroid is nearest is followed next. How
many leaves a query opens is calibrated on sample vectors with known neighbours,
widening until ``RECALL`` is reached. Where the opened leaves hold fewer vectors than
a result needs, the search goes on until they hold enough.

Equal vectors are searched for once, and only as many of their ids as a result can
hold are compared. Leaves and their visitors are cut into blocks of bounded size
that meet pairwise in separate tasks, so neither a crowded leaf nor a popular
query region burdens one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import kept
from accesslens.sources.tables import read_table

NEIGHBOURS = 5
QUERY_STEP = 50
SAMPLE = 20_000
BRANCHES = 8
LEAF = 100
RECALL = 0.97
BLOCK = 4096


@dataclass
class Tree:
    """Centroids of unit length. ``children[i]`` are the nodes below node i, none
    for leaves; node 0 is the root."""

    centroids: np.ndarray
    children: list[list[int]]

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every node."""
        out = np.zeros(len(x), np.int64)
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            below = self.children[node]
            if not below:
                out[rows] = node
                continue
            own = (x[rows] @ self.centroids[below].T).argmax(axis=1)
            waiting += [(child, rows[own == k]) for k, child in enumerate(below) if (own == k).any()]
        return out

    def leaves(self, query: np.ndarray, visits: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves that a best-bin-first search opens, and further
        ones until they hold ``least`` vectors; ``held`` has the number in each node."""
        near = self.centroids @ query
        queue, out, n = [(0.0, 0)], [], 0
        while queue and (len(out) < visits or n < least):
            _, node = heapq.heappop(queue)
            while below := self.children[node]:
                below = sorted(below, key=lambda c: -near[c])
                for other in below[1:]:
                    heapq.heappush(queue, (-near[other], other))
                node = below[0]
            out.append(node)
            n += held[node] if held is not None else 0
        return out


def _clusters(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Cosine k-means from evenly spaced rows; the cluster of each row."""
    centroids = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        centroids = np.stack([x[own == j].sum(axis=0) if (own == j).any() else centroids[j] for j in range(k)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return (x @ centroids.T).argmax(axis=1)


def grown(x: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF) -> Tree:
    """A tree over unit vectors whose leaves hold about ``leaf`` of them at most."""
    centroids, children, waiting = [x.mean(axis=0)], [[]], [(0, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf:
            continue
        own = _clusters(x[rows], branches)
        parts = [rows[own == k] for k in range(branches) if (own == k).any()]
        if len(parts) < 2:
            continue
        for part in parts:
            centre = x[part].sum(axis=0)
            children[node].append(len(children))
            waiting.append((len(children), part))
            children.append([])
            centroids.append(centre / max(np.linalg.norm(centre), 1e-12))
    return Tree(np.array(centroids), children)


def calibrated(tree: Tree, x: np.ndarray, k: int = NEIGHBOURS, recall: float = RECALL, queries: int = 300) -> int:
    """How many leaves to open so that the share ``recall`` of the k nearest sample
    vectors of sample queries lies in them."""
    leaf, leaves = tree.file(x), sum(not c for c in tree.children)
    turns = []
    for i in np.linspace(0, len(x) - 1, min(queries, len(x))).astype(int):
        near = x @ x[i]
        near[i] = -2
        turn = {node: n for n, node in enumerate(tree.leaves(x[i], leaves), 1)}
        turns += [turn[leaf[j]] for j in np.argsort(-near)[:min(k, len(x) - 1)]]
    return int(np.ceil(np.quantile(turns, recall))) if turns else 1


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """``key, embedding, ids``: each usable vector once, with its ``most`` smallest
    ids. Null and zero vectors, those with null or non-finite components and those
    of another than the most frequent length are left out."""
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0))
    width = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    turn = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    return usable.where(F.size("embedding") == (width["width"] if width else 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.xxhash64("embedding").alias("key")).withColumn(
        "turn", turn).where(F.col("turn") <= most).groupBy("key").agg(
        F.first("embedding").alias("embedding"), F.array_sort(F.collect_list("vec_id")).alias("ids"))


def _search(k: int):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        """The k + 1 best points of a block for each query of a block."""
        names = ["query", "key", "score", "ids"]
        if not len(points) or not len(queries):
            return pa.table({"query": pa.array([], pa.int64()), "key": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        score = _unit(queries["embedding"]) @ _unit(points["embedding"]).T
        first = points["ids"].combine_chunks()
        smallest = first.flatten().to_numpy()[first.offsets.to_numpy()[:-1] - first.offsets.to_numpy()[0]]
        most = min(k + 1, len(points))
        # all points as good as the last one that counts, so that ties go by id
        limit = -np.partition(-score, most - 1, axis=1)[:, most - 1]
        q, p = np.nonzero(score >= limit[:, None])
        order = np.lexsort((smallest[p], -score[q, p], q))
        q, p = q[order], p[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < most
        q, p = q[best], p[best]
        return pa.table([queries["key"].take(pa.array(q)), points["key"].take(pa.array(p)), pa.array(score[q, p]),
                         points["ids"].take(pa.array(p))], names=names)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors of each query, the
    query itself excluded; all of them if there are fewer.

    ``vectors`` and ``queries`` have vec_id and embedding; queries are rows of
    ``vectors``. Ties go to the smaller vec_id. Vectors that ``distinct_vectors``
    leaves out are neither found nor answered."""
    spark = vectors.sparkSession
    points = kept(distinct_vectors(vectors, k + 1), "vectors")
    sample = points.select("key", "embedding").orderBy("key").limit(SAMPLE).select("embedding").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = _unit(sample["embedding"])
    tree = grown(x)
    index = spark.sparkContext.broadcast((tree, calibrated(tree, x, k)))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = index.value[0].file(_unit(batch.column("embedding")))
                yield batch.append_column("leaf", pa.array(leaf))

    in_leaves = points.mapInArrow(filed, "key long, embedding array<double>, ids array<long>, leaf long")
    # one row per leaf; the tree has few, whatever the number of vectors
    sizes = kept(in_leaves.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")), "leaf-sizes")
    held = np.zeros(len(tree.children), np.int64)
    for r in sizes.collect():
        held[r["leaf"]] = r["n"]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, visits = index.value
        for batch in batches:
            if len(batch):
                leaves = [tree.leaves(q, visits, held, k + 1) for q in _unit(batch.column("embedding"))]
                rows = np.repeat(np.arange(len(batch)), [len(v) for v in leaves])
                yield batch.take(pa.array(rows)).append_column("leaf", pa.array(np.concatenate(leaves)))

    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.xxhash64("embedding").alias("key"))
    visits = points.select("key", "embedding").join(asked.select("key").distinct(), "key", "left_semi").mapInArrow(
        opened, "key long, embedding array<double>, leaf long")

    def blocks(sizes: DataFrame, name: str) -> DataFrame:
        return sizes.select("leaf", F.ceil(F.col("n") / BLOCK).cast("int").alias(name))

    asking = visits.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    cut = F.broadcast(kept(blocks(sizes, "point_blocks").join(blocks(asking, "query_blocks"), "leaf"), "leaf-blocks"))
    left = in_leaves.join(cut, "leaf").withColumn("p", F.pmod("key", "point_blocks").cast("int")).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    right = visits.join(cut, "leaf").withColumn("q", F.pmod("key", "query_blocks").cast("int")).withColumn(
        "p", F.explode(F.sequence(F.lit(0), F.col("point_blocks") - 1)))
    found = left.select("leaf", "p", "q", "key", "embedding", "ids").groupBy("leaf", "p", "q").cogroup(
        right.select("leaf", "p", "q", "key", "embedding").groupBy("leaf", "p", "q")).applyInArrow(
        _search(k), "query long, key long, score double, ids array<long>")

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    found = found.withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= k + 1)
    rows = asked.join(found.select(F.col("query").alias("key"), "score", "ids"), "key").select(
        "query_id", "score", F.explode("ids").alias("vec_id")).where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of ``embeddings``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
