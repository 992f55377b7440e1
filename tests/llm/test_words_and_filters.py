"""Token counts, filter audits and spelling variants against plain Python, on small made-up rows."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.filter_audit import audit_filters, positional_counts
from ledgerline.llm.spelling import letter_runs, spelling_variants
from ledgerline.llm.token_counts import count_tokens, default_vocabulary_path

DOCS = "doc_id long, text string"


def test_token_counts_equal_the_tokenizers_library(spark):
    known, rng = Tokenizer.from_file(default_vocabulary_path()), random.Random(6)
    signs = "aaabcdeéß漢\U0001F600 \n\t  '.,!?0123456789ABs"
    texts = [None, "", " ", "a" * 120_000, "word " * 60_000, "we don't  <|endoftext|>\n <|endoftext|><|endof", "x" * 5000 + "\r\n\r\n  y"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 12))) for _ in range(60)) for _ in range(100)]
    rows = [*enumerate(texts), (None, "no id"), (3, "id again")]
    table = spark.createDataFrame(rows, DOCS).withColumn("n_tokens", F.lit("clash"))
    got = Counter(map(tuple, count_tokens(table).collect()))
    expected = Counter()
    for doc, text in rows:
        n = len(known.encode(text or "", add_special_tokens=False).ids)
        expected[doc, len((text or "").encode()), n, n > 512] += 1
    assert got == expected
    assert count_tokens(table.where("false")).count() == 0


def test_positional_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 5, 100, 1001):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_counts(words).tolist() == [int((words >> np.uint32(k) & np.uint32(1)).sum()) for k in range(32)]


def _failures(rows):
    """The set of failed filters of each row."""
    out = []
    for doc, text, _ in rows:
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        fails |= {"E"} if doc is not None and any(o is not None and o < doc and (t or "") == text for o, t, _ in rows) else set()
        out.append(fails)
    return out


def test_filter_audit_equals_applying_the_filters(spark):
    rng, rows = random.Random(9), [(900, None, "aa"), (901, "", None), (902, " \t ", ""), (None, "", "aa"), (7, "same id", "bb"), (7, "same id", "bb")]
    for doc in range(10, 130):
        words = ["".join(rng.choices("abcdefghij", k=rng.choice([1, 4, 6]))) for _ in range(rng.choice([20, 199, 200, 260]))]
        if rng.random() < 0.3:
            words = words[:60] * 5
        text = " ".join(words)
        text = text.upper() if rng.random() < 0.2 else text + rng.choice(["", "", " $", "\n50%"])
        rows.append((doc, rng.choice(rows)[1] if rng.random() < 0.3 else text, rng.choice(["aa", "bb", None])))
    marks = [(doc, int(rng.random() < 0.6), int(rng.random() < 0.2)) for doc in range(0, 130, 2)] + [(10, None, 1), (12, 1, None)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string").withColumn("good", F.lit(1)).repartition(3)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()}
    good, toxic = {d for d, q, _ in marks if q == 1}, {d for d, _, t in marks if t == 1}
    by_part = defaultdict(list)
    for (doc, _, part), fails in zip(rows, _failures(rows)):
        by_part[part or ""].append((doc, fails))
    expected, shapley = {}, Counter()
    for part, members in by_part.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                failing = sum(name in fails for _, fails in members)
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(fails == {name} for _, fails in members),
                                                        sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
    assert got == {key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in expected.items()}
    assert audit_filters(docs.where("false"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).count() == 0


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def test_spelling_variants_equal_brute_force(spark):
    rng, counts = random.Random(8), Counter({"aaaaaaa": 50, "aaaaaaaa": 3, "aaaaaaaaa": 700, "short": 9, "onceonly": 1,
                                              "kkkkkkk": 3, "kkkkkkkk": 40, "kkkkkkkkk": 500})
    for _ in range(25):
        base = "".join(rng.choices("abé", k=rng.choice([7, 7, 8, 12, 31, 32, 33, 60])))
        counts[base] += rng.choice([5, 100, 4000])
        for _ in range(6):
            letters = list(base)
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(letters))
                letters[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "bé"[:1]])
            counts["".join(letters)] += rng.choice([1, 2, 8, 300])
    table = spark.createDataFrame(list(counts.items()) + [(None, 4)], "word string, times int").selectExpr("word", "explode(sequence(1, times)) n")
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((v for v in words if _one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = sorted(map(tuple, spelling_variants(table).collect()))
    assert got == sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())
    assert sum(w in form for w in words) > 20 and any(form.get(form.get(w)) for w in words)
    assert spelling_variants(table.where("false")).count() == 0


def test_letter_runs(spark):
    table = spark.createDataFrame([(1, "Straßenbahn, CAFÉHAUS x1234567 abcdefghi2short"), (2, None), (3, ""), (None, "ohneNummer")], DOCS)
    assert Counter(map(tuple, letter_runs(table).collect())) == Counter(
        [(1, "straßenbahn"), (1, "cafÉhaus"), (1, "abcdefghi"), (None, "ohnenummer")])
