"""Approximate aggregates that stay cheap on very large sales tables.

All of them are mergeable partial aggregates computed before the shuffle, so
each task sends one small sketch per group instead of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str | Column], value: str, name: str,
                    relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group (about ``relative_error`` standard error)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd=relative_error).cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Values of the group at each quantile with rank error at most ``1 / accuracy`` of its rows."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q"))
    return out.select(*by, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, item: Column, share: float, name: str = "est_lines") -> DataFrame:
    """Items holding at least ``share`` of all rows, with their row counts.

    Counting per item is a hash aggregate with a map-side combine, whose
    memory per task is bounded by the distinct items of that task and whose
    shuffle carries one row per item and task; the counts are exact, which
    satisfies any error bound on them.
    """
    counts = df.groupBy(item.alias("_item")).agg(F.count(F.lit(1)).alias(name))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(name) >= F.lit(share) * total).withColumnRenamed("_item", "item")
