"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import re
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from ledgerline.llm.byte_bpe import SPLIT_PATTERN, decode_ids, default_ranks_path, encode_texts, read_ranks, round_trip_digests
from ledgerline.llm.language_id import identify_languages, learn_languages, with_known_language
from ledgerline.llm.mixing import mix_sources, mixed_documents
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.personal_data import find_personal_data, personal_data_report
from ledgerline.llm.queries import toxicity
from ledgerline.llm.secret_scan import labelled_strings, learn_random_strings, mask_secrets, scan_secrets, secret_report
from ledgerline.llm.toxicity import learn_toxicity, score_toxicity

DOCS = "doc_id long, text string"


def _words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One  TWO\n"), (5, "one"), (None, "no id at all"), (7, "x" * 70_000)]
    for _ in range(12):
        base = _words(rng, rng.choice([6, 40, 150, 400]))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3, 9])):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((10 + len(rows), " ".join(copy)))
    rows += [(9, rows[20][1]), (9, rows[20][1])]
    table = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash"))
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(table).collect()}
    sets = {doc: _shingles(text) for doc, text in rows if doc is not None}
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert got == {(doc, len(items), group[doc], group[doc] == doc) for doc, items in sets.items()} | {(None, 1, None, True)}
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_tokens_equal_the_reference_encoder(spark):
    ranks = read_ranks(open(default_ranks_path(), "rb").read())
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, pool = random.Random(3), list(ranks)
    texts = [None, "", " ", "\r\n\n  x", "a" * 150_000, "word " * 60_000, "é\U0001F600漢字 don't 12345", "<|endoftext|>"]
    texts += [b"".join(rng.choices(pool, k=rng.randint(1, 8))).decode("utf-8", "ignore") for _ in range(2000)]
    table = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("ids", F.lit(1))
    encoded = encode_texts(table)
    ids = {r.doc_id: (r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.restored) for r in encoded.collect()}
    expected = {k: known.encode_ordinary(text or "") for k, text in enumerate(texts)}
    assert ids == {k: (len(tokens), tokens, True) for k, tokens in expected.items()}
    assert {r.doc_id: r.text for r in decode_ids(encoded).collect()} == {k: text or "" for k, text in enumerate(texts)}
    digests = {tuple(r) for r in round_trip_digests(table).collect()}
    assert digests == {(k, len(t), hashlib.sha256(np.array(t, "<u4").tobytes()).hexdigest(),
                        hashlib.sha256((texts[k] or "").encode()).hexdigest()) for k, t in expected.items()}


def test_toxicity_finds_held_out_insults(spark):
    """Insults are stood in for by made-up words."""
    rng = random.Random(1)
    rows = []
    for k in range(600):
        words, toxic = _words(rng, 60), int(k % 4 == 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["Zorkface!!", "$$$zorkface###", "GRUMPLE"])
        rows.append((k, " ".join(words), toxic))
    table = spark.createDataFrame(rows, DOCS + ", toxic int")
    weights = learn_toxicity(table.where("doc_id % 5 <> 0"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "zorkface " * 50_000)], DOCS)
    scores = {r.doc_id: r.score for r in score_toxicity(table.select("doc_id", "text").union(odd), weights).collect()}
    held_out = [(scores[k] >= 0.5) == bool(toxic) for k, _, toxic in rows if k % 5 == 0]
    assert np.mean(held_out) >= 0.95
    assert scores[1000] == scores[1001] < 0.5 <= scores[1002] <= 1
    untrained = learn_toxicity(table.where("false"))
    assert {r.score for r in score_toxicity(odd, untrained).collect()} == {0.5}


def test_held_out_labels_change_no_score(spark, tmp_path):
    """Every fifth document by hash is held out: its label may say anything."""
    rng = random.Random(12)
    rows = [(k, " ".join(_words(rng, 30) + ["zorkface"] * (k % 4 == 0))) for k in range(300)]
    held_out = {k for k, _ in rows if zlib.crc32(str(k).encode()) % 5 == 0}
    scores = []
    for turn in (0, 1):
        folder = str(tmp_path / str(turn))
        labels = [(k, 1, (turn if k in held_out else int(k % 4 == 0))) for k, _ in rows]
        spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: (r.held_out, r.score) for r in toxicity(spark, folder).collect()})
    assert scores[0] == scores[1] and {k for k, (out, _) in scores[0].items() if out} == held_out
    assert min(s for k, (_, s) in scores[0].items() if k % 4 == 0) > max(s for k, (_, s) in scores[0].items() if k % 4)


def test_languages_on_held_out_rows(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdeé", "bb": "cdefgh", "cc": "ghijkl"}
    rows = [(k, " ".join(_words(rng, 40, letters[lang])), lang) for k, lang in enumerate(list(letters) * 60)]
    odd = [(900, None, None), (901, "12 — 34 …", "aa"), (902, "", "bb"), (903, "abc de " * 300_000, None)]
    table = spark.createDataFrame(rows + odd, DOCS + ", lang string").withColumn("score", F.lit("clash"))
    model = learn_languages(table.where("doc_id % 4 <> 2"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table, model).collect()}
    assert np.mean([found[k][0] == lang for k, _, lang in rows if k % 4 == 2]) >= 0.95
    assert {found[k] for k in (900, 901, 902)} == {("und", 0.0)} and found[903][0] == "aa"
    kept = with_known_language(table, model)
    assert kept.columns == table.columns and kept.count() == len(rows) + 1
    assert {r.lang_pred for r in identify_languages(table, learn_languages(table.where("false"))).collect()} == {"und"}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    sources = ["b", "a", None, "c", "tiny"]
    rows = [(k, " ".join("w" * rng.randint(0, 60)), rng.choices(sources, [60, 20, 10, 9, 1])[0]) for k in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "empty"), (5001, "", "empty")]
    table = spark.createDataFrame(rows, DOCS + ", source string").withColumn("size", F.lit(7))
    got = mix_sources(table).collect()
    size = {k: len((text or "").split()) for k, text, _ in rows}
    assert len(got) == len(rows) and all(r["size"] == size[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    names = sorted({s for *_, s in rows if s is not None}) + [None]
    totals = {s: sum(size[k] for k, _, of in rows if of == s) for s in names}
    weight, budget, target = dict(zip(names, [3, 1, 2] * 2)), 1.5 * sum(totals.values()), {}
    while weight:
        level = (budget - sum(target.values())) / sum(weight.values())
        full = [s for s in weight if level * weight[s] >= 2 * totals[s]]
        for s in full or list(weight):
            target[s] = 2 * totals[s] if full else level * weight[s]
            del weight[s]
    of = {k: s for k, _, s in rows}
    for s in names:
        mine = [r for r in got if of[r.doc_id] == s]
        assert {r.source_size for r in mine} == {totals[s]}
        assert all(abs(r.target - target[s]) < 1e-6 * max(1, target[s]) for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 60
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in got)
    assert mix_sources(table.where("false")).count() == 0


def test_mix_takes_repeated_rows_as_planned(spark):
    rows = [(1, "one two three", "a")] * 5 + [(None, "four five", "a")] * 3 + [(k, "six seven eight nine", "b") for k in range(10, 20)]
    table = spark.createDataFrame(rows, DOCS + ", source string")
    planned = {r.doc_id: r.n for r in mix_sources(table).groupBy("doc_id").agg(F.sum(F.size("times")).alias("n")).collect() if r.n}
    assert {r.doc_id: r["count"] for r in mixed_documents(table).groupBy("doc_id").count().collect()} == planned
    assert planned[None] and planned[1]


def _digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)).encode()).hexdigest()


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def _number(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(_number(v)) <= 19 and _luhn(_number(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(_number(v)) <= 15)]
SECRETS = [
    ("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", None),
    ("access", r"AKIA[A-Z0-9]+", lambda v: len(v) >= 16),
    ("hex", r"[0-9a-f]+", lambda v: len(v) >= 32)]


def _expected(forms, text):
    return _digest([(m.start(), place, kind, m.end()) for place, (kind, pattern, right) in enumerate(forms)
                    for m in re.finditer(pattern, text or "") if (right(m[0]) if right else len(m[1]) >= 8)])


def test_personal_data_equals_plain_patterns(spark):
    """Addresses and numbers are made up for the test."""
    rng = random.Random(3)
    pool = ["a@b.c", "x", "@", ".", ".c", "1.2.3.4", ".5", "255", "256", "+", "49 ", "(0)", "-", "4111 1111 1111 1111", " ", "_", "é", "\U0001F600", "7", "b-c.de", "\n"]
    texts = [None, "", "9" * 60_000, "a." * 30_000 + "@", "1-" * 30_000] + ["".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(1500)]
    report = personal_data_report(find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("found", F.lit(1))))
    assert {r.doc_id: r.base_sha256 for r in report.collect()} == {k: _expected(PERSONAL, text) for k, text in enumerate(texts)}
    assert find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_contexts_reveal_unseen_identifiers(spark):
    """The card numbers are made up; the last one fails the check digit, so only its context gives it away."""
    cards = [n for n in (str(4000_0000_0000_0000 + 7919 * k) for k in range(400)) if _luhn(n)][:20]
    rows = [(k, f"please charge card {number} today") for k, number in enumerate(cards)]
    rows += [(100, "please charge card 4000000000000001 today"), (101, "order 4000000000000001 shipped")]
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[100] == [("context", "4000000000000001")] and found[101] == []
    assert all(found[k] == [("card", number)] for k, number in enumerate(cards))


def test_found_identifiers_reveal_more_contexts(spark):
    """All numbers are made up. National ones are found after 'call', and teach that those after 'hotline' are alike."""
    national = [f"555-01{k:02}" for k in range(9)]
    texts = [f"please call +49 30 5550{k:03} now" for k in range(60)] + [f"please call {n} now" for n in national]
    texts += [f"our hotline {n} answers" for n in national] + ["our hotline (555) 019-9123 answers.", "invoice 555-0177 paid"]
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert [found[k] for k in range(60, 78)] == [[("context", n)] for n in national * 2]
    assert found[78] == [("context", "(555) 019-9123")] and found[79] == []


def test_secrets_equal_plain_patterns_and_random_strings_are_found(spark):
    """All keys and passwords are made up for the test."""
    rng = random.Random(6)
    pool = ["token", "API_KEY", "apikey", '"', " ", "=", ":", "abcd1234", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "f", "\n", "é", "secret"]

    def random_string():
        return "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=32))

    words = ["".join(rng.choices(["con", "nec", "tion", "data", "base", "read", "er", "val", "ue"], k=5)) for _ in range(400)]
    labelled = spark.createDataFrame([(random_string(), True) for _ in range(400)] + [(w, False) for w in words] + [(None, True), ("x", None)], "value string, random boolean")
    ratios = learn_random_strings(labelled)
    key = random_string()
    texts = [None, "", "a" * 50_000, f"see {key} here", "see connectiondatabasereadervalue here"] + ["".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(1000)]
    table = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("secrets", F.lit(1))
    report = {r.doc_id: r for r in secret_report(scan_secrets(table, ratios)).collect()}
    assert {k: r.base_sha256 for k, r in report.items()} == {k: _expected(SECRETS, text) for k, text in enumerate(texts)}
    assert report[3].spans == "random:4:36" and report[4].spans == ""
    safe = {r.doc_id: r.text for r in mask_secrets(table, ratios).collect()}
    assert safe[3] == "see [secret] here" and safe[4] == texts[4] and safe[0] is None and safe[1] == ""
    assert not any(ratios and m for m in learn_random_strings(labelled.where("false")))


def test_texts_with_few_forms_teach_to_tell_any_key_from_identifiers(spark):
    """All keys are made up for the test; the texts learned from hold hexadecimal ones only."""
    rng = random.Random(8)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    parts = ["con", "nec", "tion", "data", "base", "read", "er", "val", "ue", "re", "port", "in", "ter", "na", "al", "sys", "tem"]
    texts = [" ".join("".join(rng.choices(parts, k=4)) for _ in range(30)) for _ in range(600)]
    texts = [f"{text} {''.join(rng.choices(digits + 'abcdef', k=40))}" if k % 2 else text for k, text in enumerate(texts)]
    ratios = learn_random_strings(labelled_strings(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    keys = ["".join(rng.choices(letters, k=32)) for letters in (lower + upper + digits, lower + upper + digits + "+/", upper + digits) for _ in range(100)]
    plain = ["report-2024-11-30-0001", "12345678901234567890", "20241130120000123456", "readInternationalValue2", "READ_DATABASE_CONNECTION",
             "/reports/2024/11/30/database_17", "=" * 40, "-" * 40, "_" * 40, "internationalconnection"]
    table = spark.createDataFrame(list(enumerate(keys + plain)), DOCS)
    found = {r.doc_id: r.n_random for r in secret_report(scan_secrets(table, ratios)).collect()}
    assert sum(found[k] for k in range(len(keys))) >= 0.95 * len(keys)
    assert [text for k, text in enumerate(plain, len(keys)) if found[k]] == []


@pytest.mark.parametrize("find", [find_personal_data, near_duplicate_groups, encode_texts])
def test_rows_of_nulls(spark, find):
    assert find(spark.createDataFrame([(None, None), (None, None)], DOCS)).count() == 2


def test_ordinary_names_are_no_secrets(spark, sf_medium):
    """Learns from whole documents; the names are common forms that no document holds, the keys are made up for the test."""
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["".join(rng.choices(alphabet, k=length)) for alphabet in (letters, letters + "+/", letters[26:]) for length in (20, 32) for _ in range(50)]
    names = ["/usr/share/doc/python3/examples/readme", "TransactionAwareDataSourceProxy", "/shop/garden/chairs-and-tables/page/3", "DEFAULT_REQUEST_TIMEOUT_SECONDS",
             "123e4567-e89b-12d3-a456-426614174000", "/orders/123e4567-e89b-12d3-a456-426614174000/lines", "calculateMonthlyPaymentAmount", "/news/2023/11/02/city-opens-new-library",
             "monthly_sales_by_region_2024", "src/main/resources/templates/invoice", "UserAccountSettingsController", "backup-2025-01-31-full-0007", "/opt/app/releases/20240131/config"]
    ratios = learn_random_strings(labelled_strings(spark.read.parquet(f"{sf_medium}/documents.parquet")))
    found = {r.doc_id: r.spans for r in secret_report(scan_secrets(spark.createDataFrame(list(enumerate(keys + names)), DOCS), ratios)).collect()}
    assert sum(found[k] != "" for k in range(len(keys))) >= 0.95 * len(keys)
    assert [name for k, name in enumerate(names, len(keys)) if found[k]] == []
    assert labelled_strings(spark.createDataFrame([], DOCS)).where("not random").count() == 0
