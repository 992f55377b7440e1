"""How filters of a corpus interact: what each removes in every order of application.

A document that fails a set of filters survives exactly the subsets of
filters that hold none of these, so its fate in every order is a truth table
over the 32 subsets of five filters: one 32-bit word. Survivors of each subset
are then positional counts of set bits. Words are added by carry-save adders,
which turn three words of one weight into one of that weight and one of the
next, so a batch of words shrinks to a few words of rising weight. Every figure
of every order follows from the 32 counts of a part and label.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

FILTERS = "ABCDE"
_SUBSETS = 1 << len(FILTERS)
_REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def survival_word(failed: np.ndarray) -> np.ndarray:
    """For each set of failed filters (a bit each), the word whose bit ``s`` tells whether subset ``s`` lets the document through."""
    table = np.array([sum(1 << s for s in range(_SUBSETS) if not s & fails) for fails in range(_SUBSETS)], np.uint32)
    return table[failed]


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` have each bit set."""
    counts, weight = np.zeros(_SUBSETS, np.int64), 0
    while len(words):
        carries = []
        while len(words) > 1:
            third = len(words) // 3
            if third == 0:
                words = np.append(words, np.uint32(0))
                third = 1
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | c & half)
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += (words[0] >> np.arange(_SUBSETS, dtype=np.uint32) & 1).astype(np.int64) << weight
        words = np.concatenate(carries) if carries else words[:0]
        weight += 1
    return counts


def _failed(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` without the text but with its digest and the filters A to D that it fails, as bits."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    measured = docs.withColumn("_words", words).withColumn("_text", text)
    size, capitals = F.size("_words"), F.length(F.regexp_replace("_text", "[^A-Z]+", ""))
    tests = [size < 200, 100 * F.size(F.array_distinct("_words")) < 50 * size, 100 * capitals > 3 * F.length("_text"),
             F.col("_text").rlike(r"[#$%&*|]")]
    bits = [F.when(test, 1 << place).otherwise(0) for place, test in enumerate(tests)]
    return measured.select("doc_id", "part", F.unhex(F.sha2("_text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("failed"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset by part and labels, one row for each combination in a batch."""
    for batch in batches:
        rows = batch.to_pandas()
        for (part, good, toxic), group in rows.groupby(["part", "good", "toxic"]):
            counts = positional_counts(survival_word(group["failed"].to_numpy()))
            yield pa.RecordBatch.from_pydict({"part": [part], "good": [good], "toxic": [toxic], "survivors": [counts.tolist()]})


def _orders(survivors: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple]:
    """Every step of every order, from the survivors of each subset."""
    n, everything = len(FILTERS), _SUBSETS - 1
    shapley = []
    for place in range(n):
        without = [s for s in range(_SUBSETS) if not s >> place & 1]
        shapley.append(sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(survivors[s] - survivors[s | 1 << place])
                           for s in without))
    for order in permutations(range(n)):
        before = 0
        for step, place in enumerate(order, 1):
            after = before | 1 << place
            removed = survivors[before] - survivors[after]
            fails = survivors[0] - survivors[1 << place]
            yield ("".join(FILTERS[p] for p in order), step, survivors[after], removed, fails - removed,
                   survivors[everything ^ 1 << place] - survivors[everything], good[before] - good[after],
                   toxic[before] - toxic[after], shapley[place])
            before = after


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in _REPORT.split(", ")]
    for batch in batches:
        for row in batch.itertuples():
            steps = _orders(*(np.array(counts) for counts in (row.survivors, row.good, row.toxic)))
            yield pd.DataFrame([(row.part, *step) for step in steps], columns=columns)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What five quality filters remove from each part of ``docs``, for every order and step.

    A document fails A with under 200 words, B if under half of its words
    are different, C if over 3% of its characters are capitals A-Z, D if it
    holds any of ``#$%&*|`` and E if a document with a smaller id has the same
    text. Each row tells, of one part, how many documents are left after
    a step (``kept``), go in it (``removed``), fail its filter but went before
    (``redundant``) or fail no other filter (``unique_fails``), how many
    labelled as good or toxic go, and ``shapley``: the removals by the step's
    filter summed over all orders.

    A null text is an empty one and a null part the part ``""``. Rows with the
    same id and text don't make each other fail E, and a row without an id
    never fails it nor makes others fail. A document with several rows in
    ``labels`` is good or toxic if any of them says so. Other columns are
    ignored; without documents there are no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias(text_col), F.coalesce(F.col(part_col), F.lit("")).alias("part"))
    narrow = stored(_failed(rows, text_col))
    firsts = narrow.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    judged = narrow.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        (F.col("failed") + F.when(repeated, 1 << 4).otherwise(0)).alias("failed"))
    counted = judged.mapInArrow(_count_words, "part string, good boolean, toxic boolean, survivors array<long>")
    places = counted.select("part", "good", "toxic", F.posexplode("survivors").alias("subset", "n"))
    sums = places.groupBy("part", "subset").agg(F.sum("n").alias("survivors"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                                                F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    by_subset = F.array_sort(F.collect_list(F.struct("subset", "survivors", "good", "toxic")))
    parts = sums.groupBy("part").agg(by_subset.alias("all")).select("part", "all.survivors", "all.good", "all.toxic")
    return parts.mapInPandas(_reports, _REPORT)
