"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document is the set of its distinct five-word shingles. Two documents are
linked when the sets' Jaccard similarity is at least 0.75, and a group is a
connected component of these links.

1. Each set is sketched by rounds of hashed bin placement. In a round every
   shingle falls into one random bin with a random value; a bin keeps the
   first round's smallest value. Rounds go on until every bin is filled, and
   rounds aimed at single bins fill what chance leaves empty. Two sketches
   agree in a bin with a probability equal to the sets' similarity.
2. Documents with equal sets are one class, represented by its smallest id.
   Bins are banded; representatives that agree in a whole band share a bucket.
3. Members of a bucket are compared with its smallest member on their full
   sets, so a bucket of n costs n comparisons. Buckets whose members are then
   still in different components have those members compared across
   components, first by four bits per bin, then on their full sets. No
   bucket is capped.
4. Components are found by iterative joins; links found across components
   then join whole components.

With 60 bands of 6 bins, a pair at the threshold is missed with probability
(1 - 0.75^6)^60, less than one in 100,000, and more similar pairs less often.
The bits of such a pair differ in 84 bins of 360 on average; ``MOST_DIFFERING``
lies four standard deviations above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import mix, shingle_sets
from ledgerline.llm.workers import release
from ledgerline.operators.graph import connected_components
from ledgerline.session import reliable_checkpoint

SHINGLE = 5
BANDS, ROWS = 60, 6
PLANES, MOST_DIFFERING = 4, 116
_VALUE_BITS = np.uint64(40)
_VALUE = np.uint64((1 << 40) - 1)
_EMPTY = np.uint64((1 << 64) - 1)
_ROUND_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def sketch(items: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """Fill ``bins`` coordinates from a non-empty set of 64-bit hashes.

    Coordinates of two sets are equal with a probability equal to the sets'
    Jaccard similarity.
    """
    out = np.full(bins, _EMPTY, np.uint64)
    done = 0
    while done < bins:
        rounds = np.arange(done, min(bins, done + max(1, 3 * bins // len(items))))
        hashed = mix(items[None, :] ^ _ROUND_SEEDS[rounds, None])
        keys = (rounds.astype(np.uint64) << _VALUE_BITS)[:, None] | (hashed & _VALUE)
        np.minimum.at(out, ((hashed >> _VALUE_BITS) % np.uint64(bins)).ravel().astype(np.int64), keys.ravel())
        done = int(rounds[-1]) + 1
        if (out != _EMPTY).all():
            return out
    empty = np.flatnonzero(out == _EMPTY)
    for part in np.array_split(empty, 1 + len(empty) * len(items) // (1 << 20)):
        hashed = mix(items[None, :] ^ _ROUND_SEEDS[bins + part, None]) & _VALUE
        out[part] = ((bins + part).astype(np.uint64) << _VALUE_BITS) | hashed.min(axis=1)
    return out


_BAND_PLACES = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALT = mix(np.arange(101, BANDS + 101, dtype=np.uint64))


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; keys of different bands do not meet."""
    return mix((mix(coordinates.reshape(BANDS, ROWS)) * _BAND_PLACES).sum(axis=1) ^ _BAND_SALT)


def sketch_bits(coordinates: np.ndarray) -> np.ndarray:
    """``PLANES`` bits per coordinate: a run of 64-bit words for the first bits, one for the second bits, and so on."""
    planes = (mix(coordinates) >> np.arange(PLANES, dtype=np.uint64)[:, None]) & np.uint64(1)
    packed = np.packbits(planes.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.int64).ravel()


_NO_LONGS = np.zeros(0, np.int64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([_NO_LONGS, *rows])))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        sizes, sets, keys, bits = [], [], [], []
        for items in shingle_sets(batch.column(1), SHINGLE):
            sizes.append(len(items))
            sets.append(b"".join(x.tobytes() for x in (items.sum(), np.bitwise_xor.reduce(mix(items ^ _EMPTY)))))
            filled = sketch(items) if len(items) else None
            keys.append(_NO_LONGS if filled is None else band_keys(filled).view(np.int64))
            bits.append(_NO_LONGS if filled is None else sketch_bits(filled))
        yield pa.record_batch({
            "doc": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "same": pa.array(sets, pa.binary()),
            "bands": _lists(keys), "bits": _lists(bits)})


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the threshold."""
    release()
    for batch in batches:
        keep = [100 * (both := len(np.intersect1d(a, b, assume_unique=True))) >= 75 * (len(a) + len(b) - both)
                for a, b in zip(shingle_sets(batch.column(2), SHINGLE), shingle_sets(batch.column(3), SHINGLE), strict=True)]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(src, dst)`` that are linked, compared on the documents' whole texts."""
    left = texts.select(F.col("doc").alias("src"), F.col("text").alias("src_text"))
    right = texts.select(F.col("doc").alias("dst"), F.col("text").alias("dst_text"))
    return (pairs.join(left, "src").join(right, "dst").select("src", "dst", "src_text", "dst_text")
            .mapInArrow(_linked, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate texts: ``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included, and ``kept`` marks that document. Texts that are null or
    without words have no shingles and are linked with nothing. Rows that
    repeat an id are one document and share its result; a row without an id
    has no component and is kept. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = reliable_checkpoint(texts.mapInArrow(
        _signatures, "doc long, n_shingles long, same binary, bands array<long>, bits array<long>"))
    known = signed.where("doc is not null and n_shingles > 0")
    classes = known.groupBy("n_shingles", "same").agg(F.min("doc").alias("first"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    members = classes.select("first", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("first").alias("hub"), F.max("first").alias("far")).where("hub < far")
    shared = reliable_checkpoint(members.join(shared.select("bucket", "hub"), "bucket"))

    hubs = shared.where("first = hub").select("bucket", F.col("n_shingles").alias("hub_size"))
    near = (shared.where("first > hub").join(hubs, "bucket")
            .where("100 * least(n_shingles, hub_size) >= 75 * greatest(n_shingles, hub_size)")
            .select(F.col("first").alias("src"), F.col("hub").alias("dst")).distinct())
    known_texts = texts.where("doc is not null")
    links = reliable_checkpoint(_verified(near, known_texts))
    groups = _components(links)
    placed = shared.join(groups, shared["first"] == groups["id"], "left").select(
        "bucket", "first", "n_shingles", F.coalesce("component", "first").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_members = placed.join(mixed.select("bucket"), "bucket")
    details = open_members.groupBy("first").agg(F.collect_list("bucket").alias("open")).join(classes.select("first", "bits"), "first")
    open_members = open_members.join(details, "first")
    left, right = open_members.alias("l"), open_members.alias("r")
    words = -(-BANDS * ROWS // 64)
    differing = " + ".join("bit_count(" + " | ".join(f"(l.bits[{k}] ^ r.bits[{k}])" for k in range(word, PLANES * words, words)) + ")"
                           for word in range(words))
    across = (left.join(right, F.expr(
        "l.bucket = r.bucket and l.component <> r.component and l.first > r.first"
        " and 100 * least(l.n_shingles, r.n_shingles) >= 75 * greatest(l.n_shingles, r.n_shingles)"
        f" and {differing} <= {MOST_DIFFERING}"
        " and l.bucket = array_min(array_intersect(l.open, r.open))"))
        .select(F.col("l.first").alias("src"), F.col("r.first").alias("dst"), F.col("l.component").alias("one"), F.col("r.component").alias("other"))
        .join(near, ["src", "dst"], "left_anti"))
    across = reliable_checkpoint(across)
    firsts = classes.select(F.col("n_shingles").alias("size"), F.col("same").alias("set"), "first")
    grouped = firsts.join(groups, firsts["first"] == groups["id"], "left").select(
        "size", "set", F.coalesce("component", "first").alias("component"))
    if not across.isEmpty():
        met = _verified(across.select("src", "dst"), known_texts)
        met = reliable_checkpoint(across.join(met, ["src", "dst"], "left_semi").select(F.col("one").alias("src"), F.col("other").alias("dst")).distinct())
        if not met.isEmpty():
            merged = _components(met).withColumnRenamed("component", "whole")
            grouped = grouped.join(merged, grouped["component"] == merged["id"], "left").select(
                "size", "set", F.coalesce("whole", "component").alias("component"))

    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return signed.join(grouped, (signed["n_shingles"] == grouped["size"]) & (signed["same"] == grouped["set"]), "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))


def _components(links: DataFrame) -> DataFrame:
    """Components of links ``(src, dst)``, found over fewer edges that connect the same documents.

    A document keeps the link to its smallest partner; its other partners are
    linked with that one instead, and members of a large group share these edges.
    """
    nodes = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    links = links.withColumn("low", F.min("dst").over(Window.partitionBy("src")))
    kept = F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("low"))
    return connected_components(nodes, links.select(kept.alias("src"), "dst").distinct())
