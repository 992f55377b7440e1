"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every vector keeps its ``NEAREST`` best neighbours found so far. In a turn,
each vector introduces its neighbours, and a share of those that name it as
one, to each other; neighbours of neighbours that are better than what a
vector has replace it. The first neighbours come from groups of vectors on
the same side of random planes. A query then walks the finished graph: it
looks at the neighbours of its best ``BEAM`` vectors until no better one
turns up or ``STEPS`` steps are done. Turns and steps are Spark joins; only ids,
half-precision vectors and scores move. Equal vectors are one node of the
graph, which stands for the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.vector_topk import finite_vectors
from ledgerline.session import reliable_checkpoint

NEAREST, NAMED_BY, INTRODUCED = 20, 20, 10
TURNS, STEPS, BEAM = 6, 8, 400
GROUP, TREES = 128, 4
_EDGE = "id long, near long, score float"


def _packed(vectors: DataFrame, planes: int, largest: float) -> DataFrame:
    """``(id, vector, sides)``: packed bytes, and the side of ``planes`` random planes for each tree.

    The bytes hold a vector's own largest component, as a share of ``largest``
    in the whole table, and its components as shares of that one in half
    precision. So neither large nor small vectors leave the range of numbers.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, sides = [], []
            for values in batch.column(1).to_numpy(zero_copy_only=False):
                row = np.asarray(values, np.float64)
                size = np.abs(row).max()
                row = (row / size).astype(np.float32)
                packed.append(np.float32(size / largest).tobytes() + row.astype(np.float16).tobytes())
                sides.append(((_normals(len(row), planes) @ row > 0).reshape(TREES, planes) @ (1 << np.arange(planes))).astype(np.int64))
            yield pa.record_batch({"id": batch.column(0), "vector": pa.array(packed, pa.binary()), "sides": pa.array(sides, pa.list_(pa.int64()))})

    return vectors.mapInArrow(pack, "id long, vector binary, sides array<long>")


@lru_cache(maxsize=8)
def _normals(length: int, planes: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((TREES * planes, length)).astype(np.float32)


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.to_pylist()
    packed = np.frombuffer(b"".join(values), np.float16).reshape(len(values), -1)
    return packed[:, 2:].astype(np.float32) * np.ascontiguousarray(packed[:, :2]).view(np.float32)


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each row's members that are better than what the first of the pair has."""
    for batch in batches:
        members = batch.column(0)
        offsets, flat = members.offsets.to_numpy(), members.flatten()
        ids, least = flat.field("id").to_numpy(), flat.field("least").to_numpy()
        vectors = _vectors(flat.field("vector")) if len(ids) else np.zeros((0, 1), np.float32)
        found = []
        for low, high in zip((offsets[:-1] - offsets[0]).tolist(), (offsets[1:] - offsets[0]).tolist(), strict=True):
            if high - low < 2:
                continue
            scores = vectors[low:high] @ vectors[low:high].T
            np.fill_diagonal(scores, -np.inf)
            most = min(INTRODUCED, high - low - 1)
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            values = np.take_along_axis(scores, best, 1)
            row, at = np.nonzero(values > least[low:high, None])
            found.append((ids[low + row], ids[low + best[row, at]], values[row, at]))
        if found:
            one, other, score = map(np.concatenate, zip(*found, strict=True))
            keep = one != other
            yield pa.record_batch({"id": one[keep], "near": other[keep], "score": score[keep]})


def _best(edges: DataFrame, key: str, value: str, most: int) -> DataFrame:
    """The ``most`` best different ``value`` of each ``key``."""
    others = [F.max(c).alias(c) for c in edges.columns if c not in (key, value)]
    order = Window.partitionBy(key).orderBy(F.desc("score"), value)
    once = edges.repartition(F.col(key)).groupBy(key, value).agg(*others)
    return once.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)


def _members(edges: DataFrame) -> DataFrame:
    """``(centre, id)``: each vector's neighbours and up to ``NAMED_BY`` of those that name it."""
    turn = Window.partitionBy("near").orderBy(F.xxhash64("id", "near"))
    named = edges.select("id", "near", F.row_number().over(turn).alias("_turn")).where(F.col("_turn") <= NAMED_BY)
    return (edges.select(F.col("id").alias("centre"), F.col("near").alias("id"))
            .unionByName(named.select(F.col("near").alias("centre"), "id")).distinct())


def neighbour_graph(packed: DataFrame) -> DataFrame:
    """NN-descent over ``(id, vector, sides)``: edges ``(id, near, score)``, at most ``NEAREST`` per id."""
    trees = packed.select("id", "vector", F.posexplode("sides").alias("tree", "side"))
    sizes = trees.groupBy("tree", "side").agg(F.ceil(F.count("*") / (2 * GROUP)).alias("parts"))
    part = F.pmod(F.xxhash64("id", "tree"), F.col("parts"))
    member = F.struct("id", "vector", F.col("least").cast("float").alias("least"))
    grouped = (trees.join(sizes, ["tree", "side"]).withColumn("least", F.lit(float("-inf")))
               .groupBy("tree", "side", part.alias("part")).agg(F.collect_list(member).alias("members")))
    edges = reliable_checkpoint(_best(grouped.select("members").mapInArrow(_introduce, _EDGE), "id", "near", NEAREST).drop("_rank"))
    for _ in range(TURNS):
        least = edges.groupBy("id").agg(F.when(F.count("*") >= NEAREST, F.min("score")).alias("least"))
        known = packed.select("id", "vector").join(least, "id", "left").select(
            "id", "vector", F.coalesce("least", F.lit(float("-inf"))).cast("float").alias("least"))
        grouped = _members(edges).join(known, "id").groupBy("centre").agg(F.collect_list(member).alias("members"))
        better = grouped.select("members").mapInArrow(_introduce, _EDGE)
        edges = reliable_checkpoint(_best(edges.unionByName(better), "id", "near", NEAREST).drop("_rank"))
    return edges


def _look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each row's list that are better for the row's query than its worst."""
    for batch in batches:
        if not len(batch):
            continue
        members, query = batch.column(3), batch.column(0).to_numpy()
        row = np.repeat(np.arange(len(batch)), np.diff(members.offsets.to_numpy()))
        flat, asked = members.flatten(), _vectors(batch.column(1))
        ids, out = flat.field("id").to_numpy(), np.empty(len(flat), np.float32)
        for low in range(0, len(ids), 1 << 16):
            part = slice(low, low + (1 << 16))
            out[part] = np.einsum("nd,nd->n", _vectors(flat.field("vector")[part]), asked[row[part]])
        keep = (out > batch.column(2).to_numpy()[row]) & (ids != query[row])
        yield pa.record_batch({"query": query[row[keep]], "node": ids[keep], "score": out[keep]})


def search_graph(packed: DataFrame, edges: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """Greedy search from each query's own neighbours: ``(query, node, score)``, the best ``most`` found."""
    asked = queries.select(F.col("id").alias("query"), F.col("vector").alias("asked"))
    lists = reliable_checkpoint(_members(edges).join(packed.select("id", "vector"), "id").groupBy("centre").agg(
        F.collect_list(F.struct("id", "vector")).alias("members")))
    state = asked.join(edges, asked["query"] == edges["id"]).select("query", F.col("near").alias("node"), "score", F.lit(False).alias("seen"))
    for _ in range(STEPS):
        worst = state.groupBy("query").agg(F.when(F.count("*") >= BEAM, F.min("score")).alias("least"))
        looking = (state.where("not seen").select("query", "node").join(worst, "query").join(asked, "query").join(lists, F.col("node") == F.col("centre"))
                   .select("query", "asked", F.coalesce("least", F.lit(float("-inf"))).cast("float").alias("least"), "members"))
        found = looking.mapInArrow(_look, "query long, node long, score float").select("*", F.lit(False).alias("seen"))
        state = reliable_checkpoint(_best(state.withColumn("seen", F.lit(True)).unionByName(found), "query", "node", BEAM).drop("_rank"))
        if state.where("not seen").isEmpty():
            break
    return _best(state, "query", "node", most).select("query", "node", "score")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The nearest ``k`` rows found, by inner product, for each row that ``queries`` selects.

    Returns ``(query_id, rank, vec_id, score)`` with ranks from 1, ties to the
    smaller id. Scores are inner products of the original vectors in double
    precision. A query is never its own result. All vectors are indexed but
    those that are null, empty, zero or have null or non-finite components, and
    rows without an id. Vectors have one length; a repeated id counts once.
    """
    usable = F.col(id_col).isNotNull() & finite_vectors(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asked"))
    rows = reliable_checkpoint(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.withColumn("_place", place).where(F.col("_place") <= k + 1)
    nodes = first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    nodes = reliable_checkpoint(nodes.select(F.col("ids")[0].alias("id"), "vector", "ids"))
    asked = reliable_checkpoint(rows.where("asked").select(F.col("id").alias("query_id"), "vector").join(nodes, "vector")
                                .select("query_id", F.col("id").alias("query")))
    count, largest = nodes.agg(F.count("*"), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))).first()
    planes = max(1, int(np.ceil(np.log2(max(2, count / GROUP)))))
    packed = reliable_checkpoint(_packed(nodes.select("id", "vector"), planes, largest))
    wanted = asked.select(F.col("query").alias("id")).distinct()
    found = search_graph(packed, neighbour_graph(packed), packed.join(wanted, "id"), 2 * k).select("query", "node")
    found = found.unionByName(wanted.select(F.col("id").alias("query"), F.col("id").alias("node")))
    pairs = (found.join(nodes.select(F.col("id").alias("query"), F.col("vector").alias("_q")), "query")
             .join(nodes.select(F.col("id").alias("node"), F.col("vector").alias("_v"), "ids"), "node"))
    product = F.aggregate(F.zip_with("_q", "_v", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda total, x: total + x)
    near = pairs.select("query", product.alias("score"), "ids").select("query", (-F.col("score")).alias("far"), F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy("far", "vec_id")
    best = near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("far", "vec_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(lists, "query").select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))
