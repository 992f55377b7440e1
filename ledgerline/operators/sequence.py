"""Ordered scans within keys that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, and a window without ``partitionBy`` sends the whole table to one
task. Both fail when one key (or the whole table) holds a large share of the
data. ``ordered_scan`` uses ordinary windows only where the caller knows that
every key has few rows by nature, such as the versions of a product.
Otherwise it:

1. range-partitions the rows on ``keys + order`` (a hot key is cut into
   several ranges) and stores them, because sampled range bounds may differ
   between two evaluations of the same plan;
2. computes position, running sum, previous and next values inside each
   (range, key) block with ordinary windows;
3. summarises the first and last block of every range (at most two rows per
   range, so the table is bounded by twice the partition count) and derives,
   per key, the offsets and neighbour values that cross range boundaries;
4. broadcasts that small table back onto the blocks.

The result equals the single-window answer for every key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored

_PID = "_scan_range"
_LSEQ = "_scan_lseq"
_LSUM = "_scan_lsum"
_LAST = "_scan_is_last"
_BN = "_scan_block_rows"
_BSUM = "_scan_block_sum"
_BFIRST = "_scan_block_first"
_BLAST = "_scan_block_last"
_OFF = "_scan_offset"
_OFFSUM = "_scan_offset_sum"
_PREV = "_scan_prev"
_NEXT = "_scan_next"


def _plain_scan(df: DataFrame, keys: list[str], order: list[str], seq, running, lag, lead) -> DataFrame:
    """The same columns from ordinary windows partitioned by ``keys`` (every key fits one task)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    cols = [F.col(c) for c in df.columns]
    if seq:
        cols.append(F.row_number().over(w).cast("bigint").alias(seq))
    if running:
        value, out = running
        cols.append(F.sum(F.coalesce(F.col(value), F.lit(0)).cast("bigint")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(out))
    cols += [F.lag(src).over(w).alias(out) for out, src in lag.items()]
    cols += [F.lead(src).over(w).alias(out) for out, src in lead.items()]
    return df.select(*cols)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                 seq: str | None = None,
                 running: tuple[str, str] | None = None,
                 lag: Mapping[str, str] | None = None,
                 lead: Mapping[str, str] | None = None,
                 partitions: int | None = None,
                 few_rows_per_key: bool = False) -> DataFrame:
    """Add sequence columns computed per ``keys`` in ``order`` (ascending, NULL first).

    seq: name of the 1-based position of the row within its key.
    running: ``(value_column, output)``: running sum up to and including the
        row; NULL values count as 0.
    lag / lead: ``{output: source_column}``: the source value of the previous /
        next row of the same key, NULL at the ends.
    Rows tied on ``keys + order`` are sequenced in an arbitrary order.
    few_rows_per_key: every key has few rows, however large the table grows.
    """
    lag, lead = dict(lag or {}), dict(lead or {})
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    if few_rows_per_key:
        return _plain_scan(df, keys, order, seq, running, lag, lead)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_spec = [F.col(c).asc_nulls_first() for c in keys + order]

    ranged = df.repartitionByRange(n, *sort_spec).withColumn(_PID, F.spark_partition_id())
    ranged = stored(ranged)

    w = Window.partitionBy(_PID, *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn(_LSEQ, F.row_number().over(w))
    local = local.withColumn(_LAST, F.lead(F.lit(1)).over(w).isNull())
    if running:
        value, _ = running
        local = local.withColumn(_LSUM, F.sum(F.coalesce(F.col(value), F.lit(0)).cast("bigint")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    for out, src in lag.items():
        local = local.withColumn(f"_scan_lag_{out}", F.lag(src).over(w))
    for out, src in lead.items():
        local = local.withColumn(f"_scan_lead_{out}", F.lead(src).over(w))

    aggs = [F.count(F.lit(1)).alias(_BN)]
    if running:
        aggs.append(F.max_by(_LSUM, _LSEQ).alias(_BSUM))
    if lag:
        aggs.append(F.max_by(F.struct(*[F.col(s).alias(o) for o, s in lag.items()]), _LSEQ).alias(_BLAST))
    if lead:
        aggs.append(F.min_by(F.struct(*[F.col(s).alias(o) for o, s in lead.items()]), _LSEQ).alias(_BFIRST))
    blocks = local.groupBy(_PID, *keys).agg(*aggs)

    if keys:
        kstruct = F.struct(*[F.col(k) for k in keys])
        edges = blocks.groupBy(_PID).agg(F.min(kstruct).alias("_lo"), F.max(kstruct).alias("_hi"))
        boundary = (blocks.join(F.broadcast(edges), _PID)
                    .where(kstruct.eqNullSafe(F.col("_lo")) | kstruct.eqNullSafe(F.col("_hi")))
                    .drop("_lo", "_hi"))
        wb = Window.partitionBy(*keys).orderBy(_PID)
    else:
        boundary = blocks
        wb = Window.orderBy(_PID)
    prior = wb.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(_PID), *[F.col(k).alias(f"_scan_key{i}") for i, k in enumerate(keys)],
            F.coalesce(F.sum(_BN).over(prior), F.lit(0)).alias(_OFF)]
    if running:
        cols.append(F.coalesce(F.sum(_BSUM).over(prior), F.lit(0)).alias(_OFFSUM))
    if lag:
        cols.append(F.lag(_BLAST).over(wb).alias(_PREV))
    if lead:
        cols.append(F.lead(_BFIRST).over(wb).alias(_NEXT))
    stitched = boundary.select(*cols).withColumnRenamed(_PID, "_scan_key_range")

    cond = [local[_PID] == stitched["_scan_key_range"]] + [
        local[k].eqNullSafe(stitched[f"_scan_key{i}"]) for i, k in enumerate(keys)]
    joined = local.join(F.broadcast(stitched), on=cond, how="left")

    out_cols = [F.col(c) for c in df.columns]
    if seq:
        out_cols.append((F.coalesce(F.col(_OFF), F.lit(0)) + F.col(_LSEQ)).cast("bigint").alias(seq))
    if running:
        out_cols.append((F.coalesce(F.col(_OFFSUM), F.lit(0)) + F.col(_LSUM)).alias(running[1]))
    for out in lag:
        out_cols.append(F.when(F.col(_LSEQ) == 1, F.col(f"{_PREV}.{out}"))
                        .otherwise(F.col(f"_scan_lag_{out}")).alias(out))
    for out in lead:
        out_cols.append(F.when(F.col(_LAST), F.col(f"{_NEXT}.{out}"))
                        .otherwise(F.col(f"_scan_lead_{out}")).alias(out))
    return joined.select(*out_cols)


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Dense 1..N numbering of the whole table in ``order``, split across ranges."""
    return ordered_scan(df, [], order, seq=name)


def close_intervals(df: DataFrame, key_col: str, start: str, tiebreak: str, end: str) -> DataFrame:
    """Set ``end`` to the day before the next version's start within ``key_col``; NULL for the last.

    The source's own end column is replaced. Versions are ordered by start
    (NULL first), then ``tiebreak``.
    """
    scanned = ordered_scan(df, [key_col], [start, tiebreak], lead={"_next_start": start}, few_rows_per_key=True)
    return scanned.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def assign_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Number the rows 1..N over the whole table in ``order_by`` order (NULL first)."""
    return number_rows(df, order_by, name)
