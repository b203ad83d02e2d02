"""Approximate nearest neighbours by cosine, from balanced posting lists.

Centroids of about equally filled clusters are fitted to a sample of the
vectors.  Every vector is posted to the list of its nearest centroid; one near a
boundary goes to the lists of all centroids that are almost as near.  Centroids
are found by best-first search in an in-memory neighbour graph.  A query reads
the lists whose centroids are at most ``ratio`` times as far as the nearest; if
they hold too few vectors, it reads more lists, at last all of them.
Long lists are cut into parts, so equal vectors don't gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabledeps.llm.workspace import save

SAMPLE_ROWS = 20_000
LIST_ROWS = 512
MAX_LISTS = 2_000
DEGREE = 16
BOUNDARY = 1.02
SEARCH = 1.3
MORE_LISTS = 32
_BATCH = 1_000


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    neighbours: np.ndarray

    def reach(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances of unit vectors to the centroids found within ``ratio`` times the nearest; others are infinite.

        Every step opens, for each point, the nearest centroid not opened yet,
        until that one is out of range.
        """
        rows = np.arange(len(points))
        seen = np.full((len(points), len(self.centroids)), np.inf, dtype=np.float32)
        opened = np.zeros(seen.shape, dtype=bool)
        entries = np.unique(np.linspace(0, len(self.centroids) - 1, 8).astype(int))
        seen[:, entries] = self._distance(points, np.broadcast_to(entries, (len(points), len(entries))))
        while len(rows):
            open_to = np.where(opened[rows], np.inf, seen[rows])
            at = open_to.argmin(1)
            near = open_to[np.arange(len(rows)), at] <= np.maximum(ratio, 1.1) * seen[rows].min(1)
            rows, at = rows[near], at[near]
            opened[rows, at] = True
            next_to = self.neighbours[at]
            seen[rows[:, None], next_to] = self._distance(points[rows], next_to)
        return np.where(seen <= ratio * seen.min(1, keepdims=True), seen, np.inf)

    def closest(self, points: np.ndarray, n: int) -> np.ndarray:
        """Which centroids are the ``n`` nearest of each unit vector."""
        order = np.argsort(-(points @ self.centroids.T), axis=1)[:, :n]
        chosen = np.zeros((len(points), len(self.centroids)), dtype=bool)
        np.put_along_axis(chosen, order, True, axis=1)
        return chosen

    def _distance(self, points: np.ndarray, which: np.ndarray) -> np.ndarray:
        cosine = np.einsum("nd,nkd->nk", points, self.centroids[which])
        return np.sqrt(np.maximum(2 - 2 * cosine, 1e-6))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))).astype(np.float32)


def fit_centroids(sample: np.ndarray, lists: int, seed: int = 0, rounds: int = 12) -> CentroidGraph:
    """Spherical k-means that moves points from full clusters to emptier ones, and the graph of its centroids."""
    random = np.random.default_rng(seed)
    lists = max(1, min(lists, len(sample)))
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    handicap = np.zeros(lists, dtype=np.float32)
    for _ in range(rounds):
        nearest = (sample @ centroids.T - handicap).argmax(1)
        sizes = np.bincount(nearest, minlength=lists)
        handicap += 0.02 * np.log((sizes + 1) / (len(sample) / lists + 1)).astype(np.float32)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1)
        centroids = np.where(length[:, None] > 1e-6, sums / np.maximum(length, 1e-6)[:, None], centroids)
    order = np.argsort(-(centroids @ centroids.T), axis=1)[:, : DEGREE + 1]
    ring = (np.arange(lists)[:, None] + [1, lists // 2]) % lists
    return CentroidGraph(centroids.astype(np.float32), np.concatenate([order, ring], axis=1))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, ratio: float = SEARCH, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, itself excluded.

    ``score`` is the exact cosine of the original vectors in double precision;
    ties go to the smaller id.  Rows without an id, or with a vector that has no
    direction or another length than most, take no part.  Repeated rows count once.
    Fewer than ``k`` rows come back where there are fewer candidates.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    rows = rows.where(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    graph = fit_centroids(_unit(_matrix(sample)), min(MAX_LISTS, -(-total // LIST_ROWS)))

    def post(choose: Callable[[np.ndarray], np.ndarray]):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, _BATCH):
                    batch = whole.slice(at, _BATCH)
                    point, found = np.nonzero(choose(_unit(_matrix(batch.column("vector")))))
                    taken = batch.select(["id", "vector"]).take(pa.array(point))
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *taken.columns], names=["list", "id", "vector"])

        return assign

    id_type = vectors.schema[id_col].dataType.simpleString()
    posting = f"list int, id {id_type}, vector array<double>"
    lists = rows.mapInArrow(post(lambda x: np.isfinite(graph.reach(x, BOUNDARY))), posting)
    parts = {r["list"]: -(-r["count"] // (4 * LIST_ROWS)) for r in lists.groupBy("list").count().collect()}
    part_count = F.element_at(F.lit([parts.get(i, 1) for i in range(len(graph.centroids))]), F.col("list") + 1)
    lists = lists.withColumn("part", F.pmod(F.xxhash64("id"), part_count).cast("int"))

    def search(asked: pa.Table, posted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and posted.num_rows:
            ids, first = np.unique(posted["id"].to_numpy(), return_index=True)
            x, q = _matrix(posted["vector"].combine_chunks())[first], _matrix(asked["vector"].combine_chunks())
            length, q_length = np.sqrt((x * x).sum(1)), np.sqrt((q * q).sum(1))
            rough = (q / q_length[:, None]) @ (x / length[:, None]).T
            for i, query in enumerate(asked["id"].to_pylist()):
                rough[i, ids == query] = -np.inf
                last = np.partition(rough[i], -k)[-k] if len(ids) > k else -np.inf
                near = np.flatnonzero((rough[i] >= last - 1e-9) & (ids != query))
                exact = (x[near] * q[i]).sum(1) / (length[near] * q_length[i])
                best = np.lexsort((ids[near], -exact))[:k]
                found += zip([query] * len(best), ids[near[best]].tolist(), exact[best].tolist())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, types)], names=["query_id", "vec_id", "score"])

    id_arrow = pa.int32() if id_type == "int" else pa.int64()
    types = [id_arrow, id_arrow, pa.float64()]

    def best(queries: DataFrame, choose: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        asked = queries.mapInArrow(post(choose), posting).withColumn("part", F.explode(F.sequence(F.lit(0), part_count - 1)))
        by = asked.groupBy("list", "part").cogroup(lists.groupBy("list", "part"))
        found = by.applyInArrow(search, f"query_id {id_type}, vec_id {id_type}, score double")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return save(ranked.select("query_id", "rank", "vec_id", "score"), "neighbours")

    queries = rows.where("is_query")
    found = best(queries, lambda x: np.isfinite(graph.reach(x, ratio)))
    for n in (MORE_LISTS, len(graph.centroids)):
        full = found.where(F.col("rank") == min(k, total - 1)).select(F.col("query_id").alias("id"))
        short = queries.join(full, "id", "left_anti").select(*queries.columns)
        if short.isEmpty():
            break
        again = best(short, lambda x, n=n: graph.closest(x, n))
        found = found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(*found.columns).unionByName(again)
    return found


def neighbours_of_embeddings(spark, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
