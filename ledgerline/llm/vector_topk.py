"""Exact top-k inner products by multi-resolution segment statistics.

A vector is cut into segments, each known by its mean and deviation. For two
vectors these give a lower bound of their distance, and with the lengths an
upper bound of their inner product: the sum over segments of length times the
products of means and of deviations. Candidates whose bound lies below the
k-th best product known so far are dropped, at coarse segments first and at
finer ones next; exact products are worked out for the survivors alone.

Queries and candidates are dealt into blocks of bounded size; every pair of
blocks is one independent piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES, QUERIES, AT_ONCE = 8192, 4096, 64
LEVELS = 4, 16
_FOUND = "query_id long, vec_id long, score long"


def finite_vectors(vector: Column) -> Column:
    """Whether a vector takes part: not null, not empty, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def _segments(vectors: np.ndarray, count: int) -> np.ndarray:
    """Statistics whose products add up to upper bounds of inner products."""
    parts = np.array_split(vectors, min(count, vectors.shape[1]), axis=1)
    scaled = [np.sqrt(p.shape[1]) * np.stack([p.mean(axis=1), p.std(axis=1)]) for p in parts]
    return np.concatenate(scaled).T


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, ids, products)`` of each query's best ``k`` other rows, ties to the smaller id."""
    levels = [(_segments(queries, n), _segments(vectors, n)) for n in LEVELS]
    own = ids[None, :] == query_ids[:, None] if len(ids) * len(query_ids) <= 1 << 22 else None
    for low in range(0, len(queries), AT_ONCE):
        part = slice(low, low + AT_ONCE)
        asked, same = queries[part], own[part] if own is not None else ids[None, :] == query_ids[part, None]
        left, least = np.arange(len(ids)), np.full(len(asked), -np.inf)
        for of_queries, of_vectors in levels:
            bound = of_queries[part] @ of_vectors[left].T
            bound[same[:, left]] = -np.inf
            if len(left) > 4 * k:
                likely = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                known = np.einsum("qd,qkd->qk", asked, vectors[left[likely]])
                known[np.take_along_axis(bound, likely, 1) == -np.inf] = -np.inf
                least = np.maximum(least, known.min(axis=1))
            slack = 1e-9 * (1 + np.abs(bound).max(initial=0, where=np.isfinite(bound)))
            left = left[(bound >= (least - slack)[:, None]).any(axis=0)]
        products = asked @ vectors[left].T
        products[same[:, left]] = -np.inf
        for row, query in zip(products, query_ids[part].tolist(), strict=True):
            worst = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            at = np.flatnonzero((row >= worst) & (row > -np.inf))
            at = at[np.lexsort((ids[left[at]], -row[at]))][:k]
            yield query, ids[left[at]], row[at]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    vectors = pa.chunked_array(table["vector"]).combine_chunks() if table.num_rows else None
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 1))
    return table["id"].to_numpy(), flat


def exact_top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects.

    Components are first turned into whole numbers, ``floor(scale * x)``;
    products are exact while they stay below 2^53. Returns ``(query_id, rank,
    vec_id, score)`` with ranks from 1, ties to the smaller id; fewer rows if
    there are fewer candidates. A query is never its own result. Vectors that
    are null, empty or have null or non-finite components take no part, nor do
    rows without an id; vectors are compared with those of their own length.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & finite_vectors(F.col(vector_col)))
    data = rows.select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("length"), whole.alias("vector"))
    asked = rows.where(queries).select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("length"), whole.alias("vector")).distinct()
    many, few = data.count() // CANDIDATES + 1, asked.count() // QUERIES + 1

    def dealt(df: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        return (df.withColumn(own_name, F.pmod(F.xxhash64("id"), F.lit(own)))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(other - 1)).cast("array<long>"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search_block(*_matrix(left), *_matrix(right), k)) if left.num_rows and right.num_rows else []
        return pa.table({"query_id": pa.array([q for q, ids, _ in found for _ in ids], pa.int64()),
                         "vec_id": pa.array([i for _, ids, _ in found for i in ids.tolist()], pa.int64()),
                         "score": pa.array([int(s) for *_, scores in found for s in scores.tolist()], pa.int64())})

    keys = "length", "block", "queries"
    found = (dealt(asked, few, many, "queries", "block").groupBy(*keys)
             .cogroup(dealt(data, many, few, "block", "queries").groupBy(*keys)).applyInArrow(search, _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
