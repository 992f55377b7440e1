"""Mixing sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled order, as often as its target
needs. A copy of a document gets a virtual time: the words its source has
served up to the copy's middle, divided by the source's target. All copies
are taken in the order of virtual time until the total budget is used up, so
each source comes to its target together with the others, within half a
document or so.

Running totals are summed over pieces of the order first and then within
each piece, so that a source holding most of the rows is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint, with_row_key

#: Words as runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
_PIECE_BITS = 12


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, source_col: str, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight`` dealt in turn to the distinct sources in code point order, null last."""
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    dealt = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    return sources.select(source_col).distinct().select(source_col, dealt.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, budget_share: float = 1.5, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to one row per source with ``weight`` and ``source_size``.

    Sources share ``budget_share`` times all words by weight. No target is
    above ``most_copies`` times its source's size; what is cut off is shared
    by weight among the others until no target is above. The level of sharing is found
    by going through the sources in the order in which they fill up, where it peaks.
    """
    fill = F.col("source_size") * F.lit(float(most_copies)) / F.col("weight")
    upto = Window.orderBy("_fill", "_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    key = F.xxhash64(*[F.col(c).cast("string") for c in sizes.columns])
    ranked = (sizes.withColumn("_fill", fill).withColumn("_key", key)
              .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(budget_share))
              .withColumn("_full", F.coalesce(F.sum(F.col("source_size") * F.lit(float(most_copies))).over(upto), F.lit(0.0)))
              .withColumn("_open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))
              .withColumn("_level", (F.col("_budget") - F.col("_full")) / F.col("_open")))
    level = F.max("_level").over(everything)
    target = F.least(level, F.col("_fill")) * F.col("weight")
    return ranked.select(*sizes.columns, target.alias("target"))


def _served_before(rows: DataFrame, source: str, size: str) -> DataFrame:
    """Add ``before``: words of the source's documents that come earlier in its shuffled order."""
    pieces = rows.withColumn("_turn", F.xxhash64(F.lit("mix"), F.col("doc_id"))).withColumn(
        "_piece", F.shiftright("_turn", 64 - _PIECE_BITS))
    sums = pieces.groupBy(source, "_piece").agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(source).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col(source).alias("_s"), F.col("_piece").alias("_p"),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(source, "_piece").orderBy("_turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(offsets, (F.col(source) == F.col("_s")) & (F.col("_piece") == F.col("_p")))
            .withColumn("before", F.col("_offset") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("_turn", "_piece", "_s", "_p", "_offset"))


def _last_time(copies: DataFrame, budget: float) -> float:
    """The virtual time at which the copies' words reach the budget."""
    pieces = copies.withColumn("_piece", F.floor(F.log2(1 + F.col("time")) * (1 << _PIECE_BITS)))
    upto = Window.orderBy("_piece")
    crossing = (pieces.groupBy("_piece").agg(F.sum("size").alias("_sum"))
                .select("_piece", (F.sum("_sum").over(upto) - F.col("_sum")).alias("_before"), F.sum("_sum").over(upto).alias("_after"))
                .where(F.col("_after") >= budget).orderBy("_piece").head())
    if crossing is None:
        return float("inf")
    inside = (pieces.where(F.col("_piece") == crossing["_piece"])
              .select("time", (F.sum("size").over(Window.orderBy("time", "doc_id")) - F.col("size") / 2 + crossing["_before"]).alias("_middle"))
              .where(F.col("_middle") <= budget).agg(F.max("time")).head()[0])
    return crossing["_piece"] / (1 << _PIECE_BITS) if inside is None and not crossing["_piece"] else (
        2 ** (crossing["_piece"] / (1 << _PIECE_BITS)) - 1 if inside is None else inside)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), budget_share: float = 1.5,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", row_col: str | None = None) -> DataFrame:
    """How much of each document the mix takes, one row per row of ``docs``.

    Returns ``(doc_id, size, source_size, target, taken, times)``: words of
    the document and of its source, the source's target, the words taken
    (whole copies, at most ``MOST_COPIES``) and the virtual times of the
    copies taken. Rows without a source are a source of their own. Documents
    without words are taken zero times and have no times. Equal rows are
    separate documents that share their turn. Reruns agree. A column of row
    keys named by ``row_col`` is returned too, as ``row``.
    """
    row = [] if row_col is None else ["row"]
    rows = reliable_checkpoint(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        count_words(F.col(text_col)).alias("size"), *[F.col(row_col).alias(name) for name in row]))
    totals = rows.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    weighed = cycled_weights(totals, "source", weights).withColumnRenamed("source", "_w")
    targets = source_targets(totals.join(weighed, F.col("source").eqNullSafe(F.col("_w"))).select("source", "weight", "source_size"),
                             budget_share).select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target")
    keyed = rows.select(*row, "doc_id", "size", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"))
    served = _served_before(keyed, "_source", "size").join(targets, "_source")
    middle = F.col("before") + F.col("size") / 2
    times = F.when((F.col("size") > 0) & (F.col("target") > 0),
                   F.array(*[(middle + copy * F.col("source_size")) / F.col("target") for copy in range(MOST_COPIES)])).otherwise(F.array().cast("array<double>"))
    timed = reliable_checkpoint(served.select(*row, "doc_id", "size", "source_size", "target", times.alias("times")))
    budget = (rows.agg(F.sum("size")).head()[0] or 0) * budget_share
    last = _last_time(timed.select("doc_id", "size", F.explode("times").alias("time")), budget)
    taken = F.filter("times", lambda time: time <= F.lit(last))
    return timed.select(*row, "doc_id", "size", "source_size", "target", (F.size(taken) * F.col("size")).cast("long").alias("taken"), taken.alias("times"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, sorted by virtual time over all partitions.

    Rows that repeat an id or have none are documents of their own.
    """
    rows = with_row_key(docs, "_row")
    plan = mix_sources(rows, id_col=id_col, row_col="_row", **options).where("taken > 0").select(
        F.col("row").alias("_row"), F.explode("times").alias("_time"))
    return rows.join(plan, "_row").orderBy("_time", id_col, "_row").select(*docs.columns)
