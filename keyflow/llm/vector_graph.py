"""Nearest neighbours by cosine through pruned graphs, one per shard of the vectors.

A shard's graph grows in batches: a greedy search from the entry point proposes
neighbours for each new vector, and pruning keeps the near ones that no kept one
already leads to. Edges also run back. A query walks every shard's graph with a beam;
the best of all shards are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

EDGES, BEAM, QUERY_BEAM, RELAX = 32, 96, 192, 1.3
SHARD_ROWS = 16_384
QUERY_BLOCK = 16_384
STEP = 512


@dataclass
class Graph:
    """``points`` have length 1; row i of ``edges`` holds the neighbours of point i, then -1."""

    points: np.ndarray
    edges: np.ndarray

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the nearest points met (-1: none) and their distances, 1 - cosine."""
        n = len(queries)
        found, distance = np.full((n, beam), -1, np.int32), np.full((n, beam), np.inf, np.float32)
        open_ = np.zeros((n, beam), bool)
        found[:, 0], distance[:, 0], open_[:, 0] = 0, 1 - queries @ self.points[0], True
        live = np.arange(n)
        while len(live):
            first = open_[live].argmax(1)
            near = self.edges[found[live, first]]
            open_[live, first] = False
            known = (near < 0) | (near[:, :, None] == found[live][:, None, :]).any(2)
            far = 1 - np.einsum("nrd,nd->nr", self.points[near], queries[live])
            far[known] = np.inf
            ids, gaps = np.concatenate([found[live], near], 1), np.concatenate([distance[live], far], 1)
            fresh = np.concatenate([open_[live], ~known], 1)
            best = np.argsort(gaps, 1, kind="stable")[:, :beam]
            gaps = np.take_along_axis(gaps, best, 1)
            found[live] = np.where(np.isinf(gaps), -1, np.take_along_axis(ids, best, 1))
            distance[live], open_[live] = gaps, np.take_along_axis(fresh, best, 1) & np.isfinite(gaps)
            live = live[open_[live].any(1)]
        return found, distance

    def prune(self, owners: np.ndarray, near: np.ndarray) -> None:
        """Give each owner its edges: the nearest candidate left, again and again, each of
        which rules out those that are nearer to it, by ``RELAX``, than to the owner."""
        points = self.points[near]
        gap = 1 - np.einsum("ncd,nd->nc", points, self.points[owners])
        gap[(near < 0) | (near == owners[:, None])] = np.inf
        self.edges[owners] = -1
        rows = np.arange(len(owners))
        for k in range(self.edges.shape[1]):
            pick = gap.argmin(1)
            some = np.isfinite(gap[rows, pick])
            if not some.any():
                break
            self.edges[owners[some], k] = near[rows, pick][some]
            between = 1 - np.einsum("ncd,nd->nc", points, points[rows, pick])
            gap[RELAX * between <= gap] = np.inf
            gap[rows, pick] = np.inf


def build_graph(vectors: np.ndarray, edges: int = EDGES, beam: int = BEAM) -> Graph:
    points = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    graph = Graph(points, np.full((len(points), edges), -1, np.int32))
    first = min(len(points), edges)
    start = np.arange(first)
    graph.prune(start, np.tile(start, (first, 1)))
    while first < len(points):
        new = np.arange(first, min(len(points), first + min(first, STEP)))
        near, _ = graph.search(points[new], beam)
        graph.prune(new, near)
        back, to = np.repeat(new, edges), graph.edges[new].ravel()
        back, to = back[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        back, (owners, starts, counts) = back[order], np.unique(to[order], return_index=True, return_counts=True)
        for a in range(0, len(owners), STEP):
            own, count = owners[a:a + STEP], counts[a:a + STEP]
            wide = np.full((len(own), edges + int(count.max())), -1, np.int32)
            wide[:, :edges] = graph.edges[own]
            row = np.repeat(np.arange(len(own)), count)
            column = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            wide[row, edges + column] = back[starts[a]:starts[a] + count.sum()]
            graph.prune(own, wide)
        first = int(new[-1]) + 1
    return graph


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.array(column.to_pylist(), kind)


def _index(shard: pa.Table) -> pa.Table:
    graph = build_graph(_matrix(shard["vector"], np.float64))
    return shard.append_column("edges", pa.array(list(graph.edges), pa.list_(pa.int32())))


def _search(k: int):
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], []]
        if shard.num_rows and queries.num_rows:
            vectors, asked = _matrix(shard["vector"], np.float64), _matrix(queries["vector"], np.float64)
            norms, members = np.linalg.norm(vectors, axis=1), shard["members"].to_pylist()
            graph = Graph((vectors / norms[:, None]).astype(np.float32), _matrix(shard["edges"], np.int32))
            lengths = np.linalg.norm(asked, axis=1)
            for a in range(0, len(asked), STEP):
                found, _ = graph.search((asked[a:a + STEP] / lengths[a:a + STEP, None]).astype(np.float32), QUERY_BEAM)
                for i, near in enumerate(found[:, :2 * k + 2], a):
                    near = near[near >= 0]
                    scores = vectors[near] @ asked[i] / (norms[near] * lengths[i])
                    own = queries["query_id"][i].as_py()
                    best = sorted((-s, m) for s, j in zip(scores.tolist(), near.tolist()) for m in members[j] if m != own)[:k]
                    columns[0] += [own] * len(best)
                    columns[1] += [m for _, m in best]
                    columns[2] += [-s for s, _ in best]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest others found for each row of ``vectors`` where ``is_query`` holds.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the cosine in double precision; ties go to the smaller ``vec_id``.
    Vectors that are null, zero, or hold nulls or non-finite numbers take no part, nor do
    rows without ``vec_id``. Vectors of different lengths never meet. Equal vectors are
    one point of the graph that stands for its ``k`` + 1 smallest ids. With fewer than
    ``k`` others all are returned; no rows give no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where("vec_id is not null").select("vec_id", vector.alias("vector"), is_query.alias("asks"))
              .where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = (usable.select("vec_id", "vector").withColumn("n", smallest).where(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("members"))
              .withColumn("size", F.size("vector")))
    points = stored(points, "points")
    shards = points.count() // shard_rows + 1
    index = stored(points.withColumn("shard", F.pmod(F.xxhash64("members"), F.lit(shards)).cast("int"))
                   .groupBy("size", "shard").applyInArrow(
                       _index, "vector array<double>, members array<long>, size int, shard int, edges array<int>"), "index")

    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("size")).distinct()
    blocks = queries.count() // QUERY_BLOCK + 1
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    searched = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ("size", "shard", "block")
    found = (searched.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
