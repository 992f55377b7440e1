"""Groups of words that differ by one letter, such as misspellings of a frequent word.

All words lie in a trie, held as one table of edges for each depth: a row for
each beginning of a word, with the one or two letters that can follow. A search is
a row too: (word, letters read, node, edited). Joining the searches at a depth with
its edges takes them further down, along the word's own letters or, once, along
an edit; a search past its edit that ends where a word ends has found a
neighbour. As one edit leaves one half of a word whole, each word starts below its
first half and, in a trie of the words read backwards, below its last half,
where few branches are left. Of two neighbours the longer one finds the other
by leaving out a letter, or that with the smaller letter by replacing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

DEEPEST = 32


def letter_runs(docs: DataFrame, shortest: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``shortest`` Latin letters, A-Z as a-z; a null text has none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}+"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", capitals, capitals.lower()))


#: The edges that a word has at ``depth``: its next two letters (fewer where it ends), and the same with the first one open.
_EDGES = """inline(array(struct(left(word, depth + 2) AS edge, '' AS letter),
    struct(concat(left(word, depth), '?', substring(word, depth + 2, 1)) AS edge, substring(word, depth + 1, 1) AS letter)))"""
#: The edges that a search can take: past its edit, its next letters; before it, those after a letter left out, or an open letter.
_STEPS = """inline(if(edited,
    array(struct(concat(node, substring(word, at + 1, 2)) AS edge, at + 2 AS at, '' AS own)),
    filter(array(
        struct(concat(node, substring(word, at + 2, 2)) AS edge, at + 3 AS at, '' AS own),
        struct(concat(node, '?', substring(word, at + 2, 1)) AS edge, at + 2 AS at, substring(word, at + 1, 1) AS own)),
        s -> at < length(word) AND (s.own <> '' OR substring(word, at + 1, 1) <> substring(word, at + 2, 1)))))"""
#: The nodes that an edge leads to; an open letter is one after the word's own.
_NODES = """explode(if(own = '', array(edge),
    transform(filter(letters, l -> l > own), l -> concat(left(edge, depth), l, substring(edge, depth + 2)))))"""


def _search(words: DataFrame, shortest: int) -> DataFrame:
    """``(word, near)`` for words of up to ``DEEPEST`` letters; a pair may come twice."""
    both = words.select("word", F.lit(False).alias("backwards")).union(words.select(F.reverse("word"), F.lit(True)))
    half = F.floor(F.length("word") / 2).cast("int")
    start = F.when(F.col("backwards"), F.length("word") - half).otherwise(half)
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    levels: dict[int, DataFrame] = {}
    for depth in range(shortest // 2, longest + 1):
        here = both.where(F.length("word") >= depth).withColumn("depth", F.lit(depth))
        edges = here.select("backwards", F.expr(_EDGES)).groupBy("backwards", "edge").agg(F.collect_set("letter").alias("letters"))
        searches = here.where(start <= depth).select("backwards", "word", F.expr("left(word, depth)").alias("node"), F.col("depth").alias("at"),
                                                     F.lit(False).alias("edited"))
        if depth - 2 in levels:
            searches = searches.union(levels[depth - 2].where("NOT ended").select("backwards", "word", "node", "at", F.lit(True)))
        met = searches.select("backwards", "word", F.expr(_STEPS)).join(edges, ["backwards", "edge"]).withColumn("depth", F.lit(depth))
        reached = met.select("backwards", "word", "at", F.expr(_NODES).alias("node"))
        levels[depth] = stored(reached.withColumn("ended", F.length("node") < depth + 2))
    found = [level.where("ended").select("backwards", "word", F.col("node").alias("near")) for level in levels.values()]
    pairs = reduce(DataFrame.union, found) if found else both.select("backwards", "word", F.col("word").alias("near"))
    ahead = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    pairs = pairs.select(*ahead)
    return pairs.union(pairs.select("near", "word"))


def _long_pairs(words: DataFrame) -> DataFrame:
    """``(word, near)`` where one of the two is longer than ``DEEPEST``: words that share a form with at most one letter left out."""
    deep = words.where(F.length("word") >= DEEPEST).select("word", F.xxhash64("word").alias("id"))
    left_out = F.expr("transform(sequence(0, length(word)), i -> xxhash64(concat(left(word, i), substring(word, i + 2))))")
    forms = deep.select("id", F.explode(left_out).alias("form")).distinct()
    ids = forms.join(forms.withColumnRenamed("id", "other"), "form").where("id <> other").select("id", "other").distinct()
    pairs = ids.join(deep, "id").join(deep.select(F.col("id").alias("other"), F.col("word").alias("near")), "other")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: the last word that following forms leads to."""
    hops = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = hops.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        hops = stored(hops.select("word", "root").join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        if hops.where("moved").isEmpty():
            return hops.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, dominance: int = 10, word_col: str = "word") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of each word that occurs at least ``least`` times in ``words``, one row per occurrence.

    Words of fewer than ``shortest`` letters are left out. Two words are near
    if one inserted, deleted or replaced letter turns one into the other;
    ``n_near`` counts a word's near words. Its ``form`` is the most frequent of
    these (of equals, the first in code-point order), if it occurs at
    least ``dominance`` times as often, else null; ``root`` is the word reached by
    following forms to the end, or the word itself. Null words and other
    columns are ignored; without words there are no rows.
    """
    counts = stored(words.select(F.col(word_col).alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least))
    near = _search(counts.where(F.length("word") <= DEEPEST).select("word"), shortest).union(_long_pairs(counts)).distinct()
    seen = near.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = seen.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    dominant = -F.col("best.less") >= dominance * F.col("n")
    formed = stored(counts.join(best, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(dominant, -F.col("best.less")).alias("form_n")))
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
