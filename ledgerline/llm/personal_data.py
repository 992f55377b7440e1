"""Personal data in texts: known forms, and identifiers that similar contexts reveal.

Identifiers of known form are the seeds. The word before or after a value, with
whether the value holds letters, is a pattern. In turns over all documents,
patterns that hold mostly seeds are trusted, and all values seen in them become
seeds, from which the next turn learns more patterns. Values in trusted
patterns are reported too, though their form alone does not give them away.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import SPAN, count_kind, find_spans, in_order, written
from ledgerline.session import reliable_checkpoint

BASE_KINDS = "email", "ip", "card", "phone"
KINDS = *BASE_KINDS, "context"
#: Turns of learning, the trust that a pattern needs, and the different seeds that it must hold.
TURNS, LEAST_TRUST, LEAST_SEEDS = 3, 0.8, 3

_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_UPTO_255 = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IN_CONTEXT = (r"\p{L}{2,24}+[:=#.,]{0,2}+\x20((?:(?:\+[0-9]{1,3}+|\(?[0-9]{2,5}+\)?)(?:[\x20/-]\(?[0-9]{2,}+\)?){1,5}+(?![0-9A-Za-z@.+/-][0-9A-Za-z])"
               r"|[+(]?[A-Za-z]{0,4}+[0-9][0-9A-Za-z@().+/-]{4,}+(?:\x20[0-9()-]{3,}+){0,3}+))")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is right for the others."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        twice = digit * (1 + k % 2)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def base_identifiers(text: Column) -> Column:
    """E-mail and IP addresses, payment card numbers and international phone numbers, kind by kind."""
    cards = find_spans(text, _CARD, "card", text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"))
    return F.concat(
        find_spans(text, _EMAIL, "email", text.contains("@")),
        F.filter(find_spans(text, _IP, "ip", text.rlike(_IP)), lambda s: s["value"].rlike(_UPTO_255)),
        F.filter(cards, lambda s: F.when(F.length(_digits(s["value"])).between(12, 19), _luhn(_digits(s["value"]))).otherwise(False)),
        F.filter(find_spans(text, _PHONE, "phone", text.contains("+")), lambda s: F.length(_digits(s["value"])).between(9, 15)))


def _contexts(text: Column, base: Column) -> Column:
    """Identifier-like values after a word: their patterns, value, place, and whether they touch a known identifier."""
    numbers = text.rlike("[0-9]")
    both = F.struct(find_spans(text, _IN_CONTEXT, "context", numbers).alias("spans"),
                    F.when(numbers, F.split(text, _IN_CONTEXT, -1)).alias("gaps"))

    def describe(span: Column, following: Column) -> Column:
        written_out = F.regexp_extract(span["value"], _IN_CONTEXT, 1)
        value = F.regexp_replace(written_out, r"[@(.+/-]+\z", "")
        start = span["end"] - F.length(written_out)
        end = start + F.length(value)
        kind = F.when(value.rlike("[A-Za-z]"), "a9").otherwise("9")
        before = F.lower(F.regexp_extract(span["value"], r"\A\p{L}+", 0))
        after = F.lower(F.regexp_extract(following, r"\A[^\p{L}0-9]{0,3}(\p{L}{2,24}+)", 1))
        patterns = F.filter(F.array(F.concat_ws(" ", before, kind), F.when(after != "", F.concat_ws(" ", kind, after))), lambda p: p.isNotNull())
        known = F.exists(base, lambda b: (b["start"] < end) & (start < b["end"]))
        return F.struct(patterns.alias("patterns"), value.alias("value"), start.alias("start"), end.alias("end"), known.alias("known"))

    def following(b: Column, k: Column) -> Column:
        return F.concat(F.substring(F.get(b["gaps"], k + 1), 1, 30), F.coalesce(F.substring(F.get(b["spans"], k + 1)["value"], 1, 30), F.lit("")))

    return F.flatten(F.transform(F.array(both), lambda b: F.transform(b["spans"], lambda span, k: describe(span, following(b, k)))))


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """Patterns worth trusting, from ``(pattern, value, known)``: one column ``pattern``.

    A pattern's trust is the number of its different values that are seeds
    over the number of all plus one. Known values are the first seeds; each
    turn adds the values of the patterns trusted so far.
    """
    edges = reliable_checkpoint(seen.groupBy("pattern", "value").agg(F.max("known").alias("known")))
    seeds = edges.where("known").select("value").distinct()
    for turn in range(TURNS):
        marked = edges.join(seeds.withColumn("seed", F.lit(1)), "value", "left")
        trusted = reliable_checkpoint(marked.groupBy("pattern").agg(F.count("seed").alias("seeds"), F.count("*").alias("values")).where(
            (F.col("seeds") >= LEAST_SEEDS) & (F.col("seeds") / (F.col("values") + 1) >= LEAST_TRUST)).select("pattern"))
        if turn < TURNS - 1:
            seeds = reliable_checkpoint(seeds.unionByName(edges.join(trusted, "pattern").select("value")).distinct())
    return trusted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, found)``: the spans of personal data in each whole text, one row per row of ``docs``.

    Spans of known form come as they are; spans of kind ``context`` touch none
    of them. A null text has no spans. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    based = texts.withColumn("base", base_identifiers(F.col("text")))
    scanned = reliable_checkpoint(based.select("row", "doc_id", "base", _contexts(F.col("text"), F.col("base")).alias("contexts")))
    seen = scanned.select("row", F.inline("contexts")).withColumn("pattern", F.explode("patterns"))
    found = (seen.where("not known").join(trusted_patterns(seen), "pattern")
             .groupBy("row").agg(F.collect_set(F.struct("start", "end", F.lit("context").alias("kind"), "value")).alias("more")))
    spans = F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))
    return scanned.join(found, "row", "left").select("doc_id", in_order(spans, KINDS).alias("found"))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts and digests of ``find_personal_data``: known forms alone in ``base_sha256``, all spans in ``spans``."""
    base = F.filter("found", lambda s: s["kind"] != "context")
    return found.select("doc_id", *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
                        count_kind(F.col("found"), "context").alias("n_context"))
