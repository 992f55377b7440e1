"""Reusable data-quality building blocks: profiles, violations, domains, rule counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import key


def value_profile(df: DataFrame, column: str, count_name: str = "record_count") -> DataFrame:
    """Row counts per value compared ignoring case and trailing spaces, most frequent first.

    Each group shows its smallest raw spelling (byte order); NULL is its own
    group. Rows are first counted per raw value (a hash aggregate with a
    map-side combine, so a value held by most rows costs nothing extra), and
    only that small result is folded by the normalised key.
    """
    raw = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    folded = raw.groupBy(key(column).alias("_profile_key")).agg(
        F.min(column).alias(column), F.sum("_n").alias(count_name))
    return folded.select(column, F.col(count_name).cast("bigint").alias(count_name)).orderBy(
        F.desc(count_name), F.asc_nulls_first(column))


def violations(df: DataFrame, predicate: Column, columns: Sequence[str | Column]) -> DataFrame:
    """Rows breaking a rule, with the columns that show why."""
    return df.where(predicate).select(*columns)


def distinct_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct value combinations actually present."""
    return df.select(*columns).distinct()


def rule_summary(tables: Sequence[tuple[DataFrame, Mapping[str, Column]]],
                 label: str = "check_type", count_name: str = "issue_count") -> DataFrame:
    """One row per rule with the number of rows it holds for, one scan per table.

    ``tables`` pairs a DataFrame with ``{rule label: predicate}``; a NULL
    predicate does not count. Every rule gets a row, zero included.
    """
    parts = []
    for df, rules in tables:
        counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_r{i}")
                          for i, pred in enumerate(rules.values())])
        stack_args = ", ".join(f"'{name}', _r{i}" for i, name in enumerate(rules))
        parts.append(counts.selectExpr(
            f"stack({len(rules)}, {stack_args}) AS ({label}, {count_name})"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(label, F.col(count_name).cast("bigint").alias(count_name))


def row_count_reconciliation(layers: Sequence[tuple[str, DataFrame]],
                             label: str = "source_layer", count_name: str = "record_count") -> DataFrame:
    """One row per layer with its row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
               .select(F.lit(name).alias(label), count_name) for name, df in layers]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are NULL or repeat: ``row_count`` rows and ``distinct_rows`` distinct full rows.

    Distinct rows are counted by grouping on every column (NULLs equal), so
    a group of exact copies collapses before the per-key count.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return per_key.where((F.col("row_count") > 1) | any_null)


def orphans(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column) -> DataFrame:
    """Fact rows whose key matches no dimension row (NULL keys included)."""
    keys = dim.select(dim_key.alias("_dim_key")).distinct()
    return facts.join(keys, fact_key == keys["_dim_key"], "left_anti")
