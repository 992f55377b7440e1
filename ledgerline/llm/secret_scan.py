"""Secrets in texts: known forms, and random strings told by character Markov models.

Two models give the probability of each character after the one before it,
one learned from random strings in every alphabet that keys are written in and
one from ordinary identifiers and words.
A long token is a secret when its log-likelihood ratio per character is high.
A UUID names a thing and is no secret by itself: it is left out of a token
before the rest is judged. One assigned to a secret's name is still found.
Everything is a Spark SQL expression; the model is a table of fixed size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.samples import bounded_sample
from ledgerline.llm.spans import SPAN, count_kind, find_spans, in_order, masked, written
from ledgerline.session import reliable_checkpoint

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
#: What every assigned value of 16 characters matches; quicker to look for.
_LONG_VALUE = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{16}"""
_SHORTEST = 20
_TOKEN = rf"[A-Za-z0-9+/_=-]{{{_SHORTEST},}}+"
_UUID = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
BASE_KINDS = "assign", "access", "hex"
KINDS = *BASE_KINDS, "random"
#: Characters told apart; any other is the 0th.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_SIDE = len(ALPHABET) + 1
#: Least log-likelihood ratio per character pair of a secret.
LEAST_RATIO = 1.2
#: Rows learned from, per label.
MOST_PER_LABEL = 20_000
#: Places in a text, drawn from all of it, whose words ordinary identifiers are made of.
PLACES_PER_TEXT = 20
#: What keys are written in: hexadecimal in both cases, base 32, lower-case, mixed-case, base 64 and its form for URLs.
_LOWER, _UPPER, _DIGITS = ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]
KEY_ALPHABETS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _DIGITS + _UPPER, _DIGITS + _LOWER, _DIGITS + _LOWER + _UPPER,
                 _DIGITS + _LOWER + _UPPER + "+/", _DIGITS + _LOWER + _UPPER + "-_")
#: Strings learned from, per alphabet.
PER_ALPHABET = 2_000


def base_secrets(text: Column) -> Column:
    """Values assigned to a secret's name, access keys and long hexadecimal strings."""
    assigned = F.filter(find_spans(text, _ASSIGN, "assign", text.rlike(r"(?i)passw|secret|token|api_?key")),
                        lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 2)) >= 8)
    access = F.filter(find_spans(text, "AKIA[A-Z0-9]++", "access", text.contains("AKIA")), lambda s: F.length(s["value"]) >= 16)
    digits = "[0-9a-f]{32,}+"
    return F.concat(assigned, access, find_spans(text, digits, "hex", text.rlike(digits)))


def _pairs(value: Column) -> Column:
    """Numbers of a string's character pairs; null for a string without pairs."""
    at = F.when(F.length(value) > 1, F.sequence(F.lit(1), F.length(value) - 1))

    def place(k: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, k, F.lit(1)))

    return F.transform(at, lambda k: place(k) * _SIDE + place(k + 1))


def learn_random_strings(labelled: DataFrame, most_per_label: int = MOST_PER_LABEL) -> list[float]:
    """Log-likelihood ratio of each character pair from rows ``(value string, random boolean)``.

    Learns from at most about ``most_per_label`` rows of each label. Without
    rows of both labels every ratio is 0, so nothing is found.
    """
    sample = bounded_sample(labelled.where("value is not null and random is not null"), "value", "random", most_per_label)
    counted = sample.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    if len({row["random"] for row in counted}) < 2:
        return [0.0] * _SIDE ** 2
    counts = {True: [0] * _SIDE ** 2, False: [0] * _SIDE ** 2}
    for random, pair, n in counted:
        counts[random][pair] += n
    likely = {label: _transitions(c) for label, c in counts.items()}
    return [math.log(a / b) for a, b in zip(likely[True], likely[False], strict=True)]


def _transitions(counts: list[int]) -> list[float]:
    """Probability of each pair's second character after its first; where a first one is rare, how common the second is counts."""
    total = sum(counts)
    common = [(sum(counts[k::_SIDE]) + 0.5) / (total + 0.5 * _SIDE) for k in range(_SIDE)]
    after = [sum(counts[k:k + _SIDE]) for k in range(0, _SIDE ** 2, _SIDE)]
    return [(n + 5 * common[k % _SIDE]) / (after[k // _SIDE] + 5) for k, n in enumerate(counts)]


def _drawn_strings(spark: SparkSession) -> DataFrame:
    """``value``: evenly drawn strings of every alphabet that keys are written in, the same ones each time."""
    rows = spark.range(len(KEY_ALPHABETS) * PER_ALPHABET)
    letters = F.element_at(F.array(*map(F.lit, KEY_ALPHABETS)), (F.col("id") % len(KEY_ALPHABETS) + 1).cast("int"))
    drawn = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda k: F.substring(
        letters, (F.pmod(F.xxhash64("id", k, F.lit("key")), F.length(letters)) + 1).cast("int"), F.lit(1)))
    padding = F.when(letters.contains("+"), F.repeat(F.lit("="), (F.pmod(F.xxhash64("id"), F.lit(3))).cast("int"))).otherwise("")
    return rows.select(F.concat(F.array_join(drawn, ""), padding).alias("value"))


def _as_identifier(words: Column) -> Column:
    """What people write with a few words: a name, a constant, a path, a web address, a dated slug, a number or a ruled heading.

    A third of the time it is the first word alone.
    """
    lower = F.transform(words, F.lower)
    draw = F.xxhash64(words, F.lit("identifier"))
    number = F.pmod(F.xxhash64(words, F.lit("number")), F.lit(10 ** 12)).cast("string")
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(draw, F.lit(20_000)).cast("int"))
    capitals = F.array_join(F.transform(words, F.initcap), "")
    path, slug = F.array_join(lower, "/"), F.array_join(lower, "-")
    forms = [capitals, F.concat(F.lower(words[0]), capitals, F.substring(number, 1, 1)), F.upper(F.array_join(words, "_")),
             F.concat(F.array_join(lower, "_"), F.lit("_"), F.substring(number, 1, 4)),
             F.concat(F.lit("/"), path, F.substring(number, 1, 1), F.lit("/"), slug), F.concat(F.lit("/"), F.array_join(words, "/"), F.lit("/"), capitals),
             F.concat_ws("-", slug, day.cast("string"), F.lpad(F.substring(number, 1, 3), 4, "0")),
             F.concat(F.lit("/"), lower[0], F.lit("/"), F.date_format(day, "yyyy/MM/dd"), F.lit("/"), slug, F.lit("_"), F.substring(number, 1, 4)),
             F.concat(F.date_format(day, "yyyyMMdd"), number),
             F.concat(F.repeat(F.substring(F.lit("=-_/+"), (F.pmod(F.shiftright(draw, 40), F.lit(5)) + 1).cast("int"), F.lit(1)), 24), words[0])]
    choice, identifier = F.pmod(F.shiftright(draw, 20), F.lit(len(forms) * 3 // 2)), words[0]
    for place, form in enumerate(forms):
        identifier = F.when(choice == place, form).otherwise(identifier)
    return identifier


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = MOST_PER_LABEL,
                     places_per_text: int = PLACES_PER_TEXT) -> DataFrame:
    """``(value, random)`` for learning: random strings and ordinary identifiers, each different one once.

    Random are secrets of known forms, values assigned to a secret's name
    that mix letters and digits, and strings drawn from the alphabets of keys;
    those found in texts count as one alphabet more, however many there are.
    Ordinary are words and identifiers made of up to four words that follow
    each other, since a text's own strings with digits may be secrets. Looks at
    about ``most`` documents with a secret and as many without, and takes words
    from ``places_per_text`` places of each, drawn from the whole text.
    """
    text = F.col(text_col)
    marked = docs.where(text.isNotNull()).select(F.col(id_col).alias("id"), text.alias("text"),
                                                 (text.rlike("AKIA[A-Z0-9]{12}|[0-9a-f]{32}") | text.rlike(_LONG_VALUE) & text.rlike(_ASSIGN)).alias("known"))
    sample = bounded_sample(marked, "id", "known", most)
    forms = F.regexp_extract_all("text", F.lit("AKIA[A-Z0-9]{12,}+|[0-9a-f]{32,}+"), F.lit(0))
    assigned = F.filter(F.regexp_extract_all("text", F.lit(_ASSIGN), F.lit(2)),
                        lambda v: (F.length(v) >= 16) & v.rlike("[0-9]") & v.rlike("[A-Za-z]"))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])(?!AKIA)[A-Za-z]{2,}+(?![A-Za-z0-9+/_=-])"), F.lit(0))
    secrets = F.when(F.col("known"), F.concat(forms, assigned)).otherwise(F.array().cast("array<string>"))
    taken = sample.select("id", secrets.alias("secrets"), words.alias("words"))
    places = F.slice(F.array_sort(F.transform("words", lambda word, at: F.struct(F.xxhash64("id", at).alias("draw"), at.alias("at")))), 1, places_per_text)
    ordinary = F.transform(places, lambda place: F.slice("words", place["at"] + 1, F.pmod(place["draw"], F.lit(3)).cast("int") + 2))
    listed = taken.select(F.explode(F.concat(F.transform("secrets", lambda v: F.struct(F.array(v).alias("words"), F.lit(True).alias("random"))),
                                             F.transform(ordinary, lambda v: F.struct(v.alias("words"), F.lit(False).alias("random"))))).alias("item"))
    value = F.when(F.col("item.random"), F.col("item.words")[0]).otherwise(_as_identifier(F.col("item.words")))
    seen = reliable_checkpoint(listed.select(value.alias("value"), "item.random").distinct())
    found = bounded_sample(seen.where("random"), "value", "random", PER_ALPHABET)
    return seen.where("not random").unionByName(found).unionByName(_drawn_strings(docs.sparkSession).withColumn("random", F.lit(True)))


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All secrets of a text in order: those of known forms, then long tokens that look random and touch none of them."""
    table = F.array(*map(F.lit, ratios))

    def unlike_words(value: Column) -> Column:
        total = F.aggregate(_pairs(value), F.lit(0.0), lambda done, pair: done + F.get(table, pair))
        return (F.length(value) >= _SHORTEST) & (total >= LEAST_RATIO * (F.length(value) - 1))

    tokens = F.filter(find_spans(text, _TOKEN, "random", text.rlike(_TOKEN)), lambda s: F.exists(F.array(F.regexp_replace(s["value"], _UUID, "")), unlike_words))
    both = F.struct(base_secrets(text).alias("base"), tokens.alias("more"))
    joined = F.transform(F.array(both), lambda b: F.concat(b["base"], F.filter(b["more"], lambda s: ~F.exists(
        b["base"], lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"])))))
    return in_order(F.coalesce(F.get(joined, F.lit(0)), F.array().cast(f"array<{SPAN}>")), KINDS)


def scan_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, secrets)``, one row per row of ``docs``; a null text has no secrets."""
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col), ratios).alias("secrets"))


def mask_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of each text replaced by ``mask``; other columns and texts stay as they are."""
    hidden = F.transform(F.array(secret_spans(F.col(text_col), ratios)), lambda spans: F.when(
        F.size(spans) > 0, masked(F.col(text_col), spans, mask)).otherwise(F.col(text_col)))
    return docs.withColumn(text_col, F.get(hidden, F.lit(0)))


def secret_report(scanned: DataFrame) -> DataFrame:
    """Counts and digests of ``scan_secrets``: known forms alone in ``base_sha256``, all secrets in ``spans``."""
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return scanned.select("doc_id", *[count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                          F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"),
                          count_kind(F.col("secrets"), "random").alias("n_random"))
