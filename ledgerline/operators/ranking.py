"""Ranks and top-k selections that never put a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import ordered_scan


def rank_table(df: DataFrame, keys: Sequence[str], value: str, name: str,
               descending: bool = True) -> DataFrame:
    """One row per (keys, value) with ``name`` = 1 + rows of the same keys with a better value.

    Rows are first counted per (keys, value); the running count over those
    distinct values comes from ``ordered_scan``, which splits a large key
    across range partitions. ``value`` must not be NULL.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rank_n"))
    sort_value = (-F.col(value)) if descending else F.col(value)
    counts = counts.withColumn("_rank_sort", sort_value)
    scanned = ordered_scan(counts, keys, ["_rank_sort"], running=("_rank_n", "_rank_cum"))
    return scanned.select(*keys, value, (F.col("_rank_cum") - F.col("_rank_n") + 1).cast("int").alias(name))


def competition_rank(df: DataFrame, keys: Sequence[str], value: str, name: str,
                     descending: bool = True) -> DataFrame:
    """``name`` = 1 + rows of the same keys with a strictly better ``value`` (ties share a rank)."""
    keys = list(keys)
    ranks = rank_table(df, keys, value, name, descending).select(
        *[F.col(k).alias(f"_rank_k{i}") for i, k in enumerate(keys)], F.col(value).alias("_rank_v"), name)
    cond = [df[value] == ranks["_rank_v"]] + [
        df[k].eqNullSafe(ranks[f"_rank_k{i}"]) for i, k in enumerate(keys)]
    joined = df.join(ranks, cond, "inner")
    return joined.drop("_rank_v", *[f"_rank_k{i}" for i in range(len(keys))])


def top_k_with_ties(df: DataFrame, value: str, k: int, name: str) -> DataFrame:
    """Rows whose rank by ``value`` (descending, ties sharing the lowest rank) is at most ``k``.

    The k-th best value comes from a distributed top-k (each partition keeps
    its best ``k`` rows); every row at least that good is kept, so ties at the
    boundary are all included. At most ``k`` distinct values qualify, which
    bounds the rank table that is broadcast back.
    """
    threshold = df.orderBy(F.desc(value)).limit(k).agg(F.min(value)).scalar()
    selected = df.where(F.col(value) >= threshold)
    per_value = selected.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(F.desc(value))
    ranks = per_value.select(
        F.col(value).alias("_top_v"),
        (F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + 1).cast("int").alias(name))
    return selected.join(F.broadcast(ranks), selected[value] == ranks["_top_v"]).drop("_top_v")
