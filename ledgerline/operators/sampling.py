"""Stratified sampling without replacement, exactly ``min(n, k)`` rows per stratum.

Every row gets a uniform random key that is fixed by the seed and by columns
that tell the row from all others, so reruns draw the same rows however the
input is split. A stratum of ``n`` rows keeps the ``k`` rows
with the smallest keys, which is a uniform draw without replacement. To avoid
sorting a whole stratum (one may hold a third of the table), rows are first
filtered to keys below a per-stratum threshold chosen so that, with
overwhelming probability, at least ``k`` rows pass; a stratum that still has
too few candidates takes all of its rows instead, so the answer is exact.
Only the candidates (about ``k`` per stratum) are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored


def with_draw_key(df: DataFrame, seed: int, identity: Sequence[str], name: str = "_draw") -> DataFrame:
    """Attach the uniform key, from 0 to 1, of the row that the ``identity`` columns name."""
    return df.withColumn(name, F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53)))


def stratified_sample(df: DataFrame, strata: Sequence[str], per_stratum: int, key: str = "_draw",
                      tiebreak: Sequence[str] = ()) -> DataFrame:
    """``min(n, per_stratum)`` rows of each stratum: those with the smallest ``key`` values."""
    strata = list(strata)
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    k = float(per_stratum)
    margin = F.lit(k) + F.lit(10.0) * F.sqrt(F.lit(k)) + F.lit(50.0)
    sizes = sizes.withColumn("_rate", F.least(F.lit(1.0), margin / F.col("_n")))
    # Stored, so that Spark sees how few strata there are and doesn't gather each one's rows in one task to join them.
    renamed = stored(sizes.withColumnsRenamed({s: f"_s_{s}" for s in strata}))
    joined = df.join(renamed, [df[s].eqNullSafe(renamed[f"_s_{s}"]) for s in strata])
    candidates = joined.where(F.col(key) <= F.col("_rate"))
    found = candidates.groupBy(*[F.col(s).alias(f"_f_{s}") for s in strata]).agg(
        F.count(F.lit(1)).alias("_c"))
    short = stored(renamed.join(found, [renamed[f"_s_{s}"].eqNullSafe(found[f"_f_{s}"]) for s in strata], "left")
             .where(F.coalesce(F.col("_c"), F.lit(0)) < F.least(F.col("_n"), F.lit(per_stratum)))
             .select(*[F.col(f"_s_{s}").alias(f"_t_{s}") for s in strata]))
    rescued = joined.join(short, [joined[f"_s_{s}"].eqNullSafe(short[f"_t_{s}"]) for s in strata],
                          "left_semi")
    pool = candidates.unionByName(rescued.where(F.col(key) > F.col("_rate")))
    w = Window.partitionBy(*strata).orderBy(F.col(key), *[F.col(c).asc_nulls_first() for c in tiebreak])
    picked = pool.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= per_stratum)
    return picked.select(*df.columns)
