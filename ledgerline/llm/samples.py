"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label (all, if fewer), chosen by a hash of ``key`` so that reruns agree.

    Labels are classes, so their counts are few; these alone are brought to
    where the query is built.
    """
    share = F.lit(0.0)
    for value, n in rows.groupBy(label).count().collect():
        share = F.when(F.col(label).eqNullSafe(F.lit(value)), min(1.0, most / n)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))
