"""Vector searches against brute force, URL lists against a day-by-day reading, on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.url_filter import filter_captures
from ledgerline.llm.vector_graph import nearest_neighbours
from ledgerline.llm.vector_topk import exact_top_k

VECTORS = "vec_id long, embedding array<float>"


def _rows(n, length=16):
    rng = np.random.default_rng(1)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((n, length)).astype("f4"))]
    for k in range(0, n // 3):
        rows[k] = (k, rows[0][1])
    return rows


ODD = [(9000, None), (9001, [None] + [1.0] * 15), (9002, [float("nan")] * 16), (9003, [float("inf")] * 16), (None, [1.0] * 16)]


def _best(rows, query, k, whole):
    vectors = np.array([v for _, v in rows], "f8")
    vectors = np.floor(256 * vectors) if whole else vectors
    scores, ids = vectors @ vectors[query], np.array([i for i, _ in rows])
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != rows[query][0]][:k]
    return [(int(ids[i]), scores[i]) for i in order]


def test_exact_top_k_equals_brute_force(spark):
    rows = _rows(700)
    table = spark.createDataFrame(rows + ODD, VECTORS).withColumn("score", F.lit("clash"))
    got = {}
    for r in exact_top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {k: _best(rows, k, 5, True) for k in range(0, 700, 50)}
    assert exact_top_k(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert exact_top_k(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_neighbours_reach_recall(spark):
    rows = _rows(1500)
    table = spark.createDataFrame(rows + ODD + [(9004, [0.0] * 16)], VECTORS).withColumn("asked", F.lit("clash"))
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 20))
    hits = []
    for query, found in got.items():
        best = _best(rows, query, 10, False)
        hits.append(np.mean([score >= best[-1][1] - 1e-9 for _, score in found]))
        assert len(found) == 10 and query not in dict(found)
    assert np.mean(hits) >= 0.9
    assert nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(table.where("false"), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("size", [1e-6, 1e6])
def test_neighbours_of_any_size_with_ties_to_the_smaller_id(spark, size):
    """A third of the vectors are equal; one vector is far larger than all others."""
    rows = [(k, (np.array(v) * size).astype("f4").tolist()) for k, v in _rows(900)]
    rows[700] = (700, (np.array(rows[700][1]) * 1000).tolist())
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20)) and {len(found) for found in got.values()} == {20}
    expected = {query: [i for i, _ in _best(rows, query, 20, False)] for query in got}
    assert np.mean([len({i for i, _ in found} & set(expected[query])) / 20 for query, found in got.items()]) >= 0.9
    assert [i for i, _ in got[20]] == expected[20]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    def day(k):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=k)

    entries = [("Bad.example", "block", day(10)), ("bad.example", "release", day(20)), ("bad.example", "block", day(30)),
               ("ok.bad.example", "allow", day(12)), (None, "block", day(0)), ("bad.example", "block", None), ("x.example", "frown", day(0))]
    captures = [(1, "http://bad.example/", 9), (2, "https://u:p@Bad.Example.:80/x?y", 10), (3, "//www.bad.example/a", 19), (4, "http://bad.example", 20),
                (5, "http://bad.example", 400), (6, "http://ok.bad.example", 15), (7, "http://notbad.example", 15), (8, None, 15), (9, "bad.example", 15),
                (10, "http://bad.example", None), (10, "http://bad.example", None)]
    pages = spark.createDataFrame([(k, url, None if n is None else day(n)) for k, url, n in captures], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(entries, "domain string, action string, listed_at timestamp")
    judged = filter_captures(pages.withColumn("host", F.lit("clash")), listed).collect()
    assert len(judged) == len(captures) and {r.page_id for r in judged if r.blocked} == {2, 3, 5}
    assert {r.page_id: r.matched_domain for r in judged}[6] == "ok.bad.example"
    assert filter_captures(pages, listed.where("false")).where("blocked").count() == 0
