"""Exact top-k search by inner product with pivot-table elimination.

The distances from every vector to a set of pivots are computed once and stored with
it, and vectors near the same pivot lie together in groups. By the triangle inequality
the gap between a query's distance to any pivot and those of a group is a lower bound
of its distance to each of the group's vectors, and so, with their lengths, an upper
bound of their inner products. Groups are evaluated in order of that bound, for all
queries of a block at once, and a query leaves out every group whose bound cannot reach
its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.sources.warehouse import materialize

PIVOTS = 16
BLOCK = 2048
GROUP = 128
"""Vectors that share a bound."""


def scaled_blocks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Vectors as blocks of whole numbers, floor(scale * x) of every component: `keys`
    and `components` as packed 64-bit values, and the number of `dimensions`.

    Rows with a null key, a null vector, or a null or non-finite component are left
    out. Vectors of different lengths lie in different blocks.
    """
    whole = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[int, list] = {}
            for k, v in zip(batch.column("key").to_pylist(), batch.column("v")):
                if k is None or not v.is_valid or v.values.null_count:
                    continue
                x = v.values.to_numpy(zero_copy_only=False)
                if np.isfinite(x).all():
                    groups.setdefault(len(x), []).append((k, np.floor(scale * x)))
            for width, rows in groups.items():
                for at in range(0, len(rows), BLOCK):
                    keys, values = zip(*rows[at:at + BLOCK])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width]), pa.array([np.array(keys, np.int64).tobytes()], pa.binary()),
                         pa.array([np.array(values, np.float64).tobytes()], pa.binary())], ["dimensions", "keys", "components"])

    return whole.mapInArrow(pack, "dimensions long, keys binary, components binary")


def _arrays(keys: pa.Scalar, components: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(keys.as_buffer(), np.int64)
    return ids, np.frombuffer(components.as_buffer(), np.float64).reshape(len(ids), -1)


def _pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], pivots.shape[1])
    x, pivots = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, pivots))
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def pivot_table(blocks: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Blocks with the packed `distances` of their vectors to the pivots of their
    length, ordered by the nearest pivot and the distance to it."""
    shared = blocks.sparkSession.sparkContext.broadcast(pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, *packed in zip(*(batch.column(c) for c in ("dimensions", "keys", "components"))):
                keys, x = _arrays(*packed)
                distances = _pivot_distances(x, shared.value.get(width.as_py(), np.zeros((1, 0))))
                order = np.lexsort((distances.min(axis=1), distances.argmin(axis=1)))
                yield pa.RecordBatch.from_arrays([pa.array([width.as_py()]), *(
                    pa.array([m[order].tobytes()], pa.binary()) for m in (keys, x, distances))],
                    ["dimensions", "keys", "components", "distances"])

    return blocks.mapInArrow(measure, "dimensions long, keys binary, components binary, distances binary")


def group_bounds(queries: np.ndarray, of_queries: np.ndarray, x: np.ndarray, of_rows: np.ndarray) -> np.ndarray:
    """Upper bounds of the inner products of each query with the vectors of each group in `x`."""
    starts = np.arange(0, len(x), GROUP)
    low, high = np.minimum.reduceat(of_rows, starts), np.maximum.reduceat(of_rows, starts)
    gap = np.zeros((len(queries), len(starts)))
    for distance, near, far in zip(of_queries.T, low.T, high.T):
        gap = np.maximum(gap, np.maximum(near - distance[:, None], distance[:, None] - far))
    total = (queries ** 2).sum(axis=1)[:, None] + np.maximum.reduceat((x ** 2).sum(axis=1), starts)
    return (total - gap ** 2) / 2 + 1e-9 * total + 1e-6  # room for rounding


def search_block(queries: np.ndarray, own: np.ndarray, keys: np.ndarray, x: np.ndarray, bounds: np.ndarray,
                 best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, key and score of all pairs in a block that can be among a query's best.

    `best` holds each query's best scores so far and is brought up to date. A row with a
    query's `own` key takes no part in its search.
    """
    k, found = best.shape[1], []
    for group in np.argsort(-bounds.max(axis=0), kind="stable"):
        rows = slice(group * GROUP, (group + 1) * GROUP)
        least = best.min(axis=1)
        open_ = np.flatnonzero(bounds[:, group] >= least)
        scores = queries[open_] @ x[rows].T
        scores[own[open_, None] == keys[rows]] = -np.inf
        hits = (scores >= least[open_, None]) & (scores > -np.inf)
        some = hits.any(axis=1)
        if some.any():
            better = np.concatenate([best[open_[some]], scores[some]], axis=1)
            best[open_[some]] = np.partition(better, -k, axis=1)[:, -k:]
            query, row = np.nonzero(hits)
            found.append((open_[query], keys[rows][row], scores[query, row]))
    query, key, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    last = score >= best.min(axis=1)[query]
    return own[query[last]], key[last], score[last]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
          scale: int = 64) -> DataFrame:
    """The `k` best partners of each query among all vectors but itself: `query_id`,
    `rank` from 1, the partner's key and its integer `score`, ties to the smaller key.

    `is_query` marks the rows that are queries. Vectors are compared block by block
    with others of the same length; scores are exact up to 2 ** 53. Keys should be
    distinct: a repeated key names several vectors that never meet each other.
    """
    blocks = scaled_blocks(vectors, key, vector, scale)
    sample = blocks.select(F.expr(f"substring(components, 1, {PIVOTS} * 8 * dimensions)").alias("first"), "dimensions")
    pivots = {r.dimensions: np.frombuffer(r.first).reshape(-1, r.dimensions)
              for r in sample.groupBy("dimensions").agg(F.min("first").alias("first")).collect() if r.dimensions}
    table = materialize(pivot_table(blocks, pivots))
    queries = materialize(pivot_table(scaled_blocks(vectors.where(is_query), key, vector, scale), pivots)
                          .withColumn("block", F.monotonically_increasing_id()))
    # Every block of queries meets every block of vectors. Both are dealt out evenly, and a
    # task takes all pairs of one part of each.
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    pairs = table.repartitionByRange(tasks, "keys").crossJoin(
        queries.select("block", *(F.col(c).alias(f"query_{c}") for c in table.columns)).hint("shuffle_replicate_nl"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for block, width, query_width, *packed in zip(*(batch.column(c) for c in (
                    "block", "dimensions", "query_dimensions", "query_keys", "query_components", "query_distances",
                    "keys", "components", "distances"))):
                if width != query_width:
                    continue
                (own, queries), (keys, x) = _arrays(*packed[:2]), _arrays(*packed[3:5])
                of_queries, of_rows = (_arrays(*packed[i:i + 3:2])[1] for i in (0, 3))
                so_far = best.setdefault(block.as_py(), np.full((len(own), k), -np.inf))
                query, partner, score = search_block(queries, own, keys, x, group_bounds(queries, of_queries, x, of_rows), so_far)
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(partner, pa.int64()),
                                                  pa.array(score.astype(np.int64))], ["query_id", "partner", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "partner")
    ranked = pairs.mapInArrow(search, "query_id long, partner long, score long").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("partner").alias(key), "score")
