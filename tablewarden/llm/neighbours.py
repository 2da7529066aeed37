"""Approximate nearest neighbours by largest inner product, on robust-pruned graphs.

Distinct vectors are dealt into shards.  In each, greedy searches over the graph so far propose
neighbours for every vector, and a pruning rule keeps a near one only if it isn't much closer to a
neighbour kept already, so edges lead in all directions.  A query walks each shard's graph with a
beam, and the best of all shards are ranked by exact inner products.

One more coordinate makes all vectors of a shard equally long, so that the nearest by distance is
the largest by inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.components import checkpointed

#: Every query visits every shard.  Their number stays the same until each holds as many vectors as one task
#: should index, so the work for a query hardly grows with the data.
SHARDS = 8
SHARD_VECTORS = 32_768
QUERY_BLOCK = 65_536
DEGREE, BEAM, RELAXED = 32, 64, 1.2
_BATCH = 512


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and squared distances of the ``beam`` nearest points that greedy walks meet, nearest first.

    All walks go in step; each visits its nearest unvisited candidate until all of them are visited.
    """
    rows, n = len(queries), len(points)
    ids = np.full((rows, beam), n)
    far = np.full((rows, beam), np.inf, dtype=np.float32)
    seen = np.ones((rows, beam), dtype=bool)
    ids[:, 0], seen[:, 0] = start, False
    far[:, 0] = ((queries - points[start]) ** 2).sum(axis=1)
    norms = (points**2).sum(axis=1)
    own = (queries**2).sum(axis=1)
    live = np.arange(rows)
    while len(live):
        next_ = np.argmin(np.where(seen[live], np.inf, far[live]), axis=1)
        seen[live, next_] = True
        near = edges[ids[live, next_]]
        real = np.minimum(near, n - 1)
        distance = own[live, None] + norms[real] - 2 * np.einsum("ijk,ik->ij", points[real], queries[live])
        known = (near[:, :, None] == ids[live][:, None, :]).any(axis=2)
        distance = np.where((near == n) | known, np.inf, distance).astype(np.float32)
        all_far = np.concatenate([far[live], distance], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live] = np.take_along_axis(all_far, order, axis=1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], near], axis=1), order, axis=1)
        seen[live] = np.take_along_axis(np.concatenate([seen[live], np.zeros_like(near, dtype=bool)], axis=1), order, axis=1) | np.isinf(far[live])
        live = live[~seen[live].all(axis=1)]
    return ids, far


def _prune(points: np.ndarray, of: np.ndarray, near: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each of ``of`` out of the rows of ``near`` (``len(points)``: none)."""
    n = len(points)
    near = np.where(near == of[:, None], n, np.sort(near, axis=1))
    near[:, 1:][near[:, 1:] == near[:, :-1]] = n
    vectors = points[np.minimum(near, n - 1)]
    distance = np.where(near == n, np.inf, ((vectors - points[of][:, None]) ** 2).sum(axis=2))
    squares = (vectors**2).sum(axis=2)
    kept = np.full((len(of), degree), n)
    rows = np.arange(len(of))
    for k in range(degree):
        best = np.argmin(distance, axis=1)
        some = np.isfinite(distance[rows, best])
        if not some.any():
            break
        kept[:, k] = np.where(some, near[rows, best], n)
        between = squares + squares[rows, best][:, None] - 2 * np.matmul(vectors, vectors[rows, best][:, :, None])[:, :, 0]
        distance = np.where(relaxed**2 * between <= distance, np.inf, distance)
        distance[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED) -> tuple[np.ndarray, int]:
    """Neighbours of every point (``len(points)``: none) and the point where walks start."""
    n = len(points)
    start = int(np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
    edges = np.full((n + 1, degree), n)
    order = np.random.default_rng(3).permutation(n)
    done = 0
    while done < n:  # batches double, so that early points are not added blindly
        batch = order[done : done + min(max(done, 1), _BATCH)]
        found, _ = beam_search(points, edges, points[batch], start, beam)
        edges[batch] = _prune(points, batch, np.concatenate([found, edges[batch]], axis=1), degree, relaxed)
        source, target = np.repeat(batch, degree), edges[batch].ravel()
        source, target = source[target < n], target[target < n]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(touched), count.max(initial=0)), n)
        back[np.repeat(np.arange(len(touched)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        if len(touched):
            edges[touched] = _prune(points, touched, np.concatenate([edges[touched], back], axis=1), degree, relaxed)
        done += len(batch)
    return edges, start


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)
    return np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1).astype(np.float32)


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding`` (array of float); other columns are ignored.  A query's own
    id is never returned.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (in double
    precision), nearest first, ties to the smaller id; fewer rows if there are fewer vectors.
    Null ids and vectors that are null, empty, zero, or hold a null, infinite or undefined number take
    no part.  Equal vectors are searched once; rows that repeat an id with the same vector count
    once.  All vectors must be equally long.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select("vec_id", "embedding").distinct()
    # A query can drop only itself, so k + 1 copies of a vector are enough.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    classes = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    classes = checkpointed(classes)
    shards = max(SHARDS, math.ceil(classes.count() / shard_vectors))
    classes = classes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    asked = queries.where(usable).select("vec_id", "embedding").distinct()
    asked = checkpointed(asked)
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", F.explode(_numbers(shards)))

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        points = _lengthened(np.stack(shard["embedding"]).astype(np.float64))
        edges, start = build_graph(points)
        return shard.assign(node=np.arange(len(shard)), start=start, edges=list(edges[:-1].astype(np.int32)))

    kind = vectors.schema["embedding"].dataType.simpleString()
    # Small shards take long to index: a stated number of partitions keeps them from being merged into one task.
    graph = checkpointed(classes.repartition(shards, "shard").groupBy("shard").applyInPandas(index, f"embedding {kind}, ids array<long>, shard long, node int, start int, edges array<int>"))
    graph = graph.withColumn("block", F.explode(_numbers(blocks)))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(block):
            shard = shard.sort_values("node")
            exact = np.stack(shard["embedding"]).astype(np.float64)
            points = _lengthened(exact)
            edges = np.concatenate([np.stack(shard["edges"]), np.full((1, DEGREE), len(shard))]).astype(np.int64)
            asked_ = np.stack(block["embedding"]).astype(np.float64)
            ids = shard["ids"].to_numpy()
            for k0 in range(0, len(block), _BATCH):
                part = asked_[k0 : k0 + _BATCH]
                long = np.concatenate([part, np.zeros((len(part), 1))], axis=1).astype(np.float32)
                found, _ = beam_search(points, edges, long, int(shard["start"].iloc[0]), beam)
                for query, vector, near in zip(block["vec_id"].iloc[k0 : k0 + _BATCH], part, found, strict=True):
                    near = near[near < len(points)]
                    scores = (exact[near] * vector).sum(axis=1)
                    best = sorted((-s, i) for s, c in zip(scores.tolist(), near.tolist(), strict=True) for i in ids[c] if i != query)[:k]
                    out["query_id"] += [query] * len(best)
                    out["vec_id"] += [i for _, i in best]
                    out["score"] += [-s for s, _ in best]
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = graph.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
