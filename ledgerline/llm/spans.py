"""Spans that regular expressions find in texts, as Spark SQL expressions.

A span is a struct of ``start``, ``end`` (code points, end exclusive),
``kind`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string>"


def find_spans(text: Column, pattern: str, kind: str, hint: Column | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern``, in order.

    The lengths of what lies between the matches give their places. ``hint``
    is a cheaper test that every text with a match passes.
    """
    between = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                         lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(done: Column, item: Column) -> Column:
        begin = done["at"] + item["gap"]
        end = begin + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), item["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).cast(f"array<{SPAN}>").alias("found"))

    found = F.filter(F.aggregate(between, start, add, lambda done: done["found"]), lambda s: s["value"].isNotNull())
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.isNotNull() & (F.lit(True) if hint is None else hint), found).otherwise(none)


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then by the place of their kind in ``kinds``."""
    place = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are masked as one. ``spans`` are ordered by start."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        out = F.when(new, F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.coalesce(out, F.lit("")).alias("out"))

    return F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
