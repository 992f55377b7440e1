"""Ordered scans and ranks split across ranges equal the single-window answers."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import sampling
from ledgerline.operators.ranking import competition_rank, top_k_with_ties
from ledgerline.operators.sequence import number_rows, ordered_scan


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is not None, v if v is not None else 0)
                                                                 if not isinstance(v, str) else (True, v)
                                                                 for v in t))


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randint(0, 60)}")
        order = None if i % 53 == 0 else rnd.randint(0, 500)
        rows.append((key, order, i, rnd.randint(-50, 50)))
    return spark.createDataFrame(rows, "k string, o int, id int, v int")


def test_scan_matches_window_with_a_hot_key(spark):
    df = _data(spark)
    got = ordered_scan(df, ["k"], ["o", "id"], seq="seq", running=("v", "run"),
                       lag={"prev_id": "id"}, lead={"next_id": "id"}, partitions=13)
    plain = ordered_scan(df, ["k"], ["o", "id"], seq="seq", running=("v", "run"),
                         lag={"prev_id": "id"}, lead={"next_id": "id"}, few_rows_per_key=True)
    w = Window.partitionBy("k").orderBy(F.col("o").asc_nulls_first(), "id")
    expected = df.select("k", "o", "id", "v", F.row_number().over(w).alias("seq"),
                         F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                         F.lag("id").over(w).alias("prev_id"), F.lead("id").over(w).alias("next_id"))
    assert _sorted(got.collect()) == _sorted(expected.collect())
    assert _sorted(plain.collect()) == _sorted(expected.collect())


def test_global_numbering_is_dense_and_ordered(spark):
    df = _data(spark)
    got = number_rows(df, ["o", "id"], "n").collect()
    assert sorted(r.n for r in got) == list(range(1, 4001))
    by_n = sorted(got, key=lambda r: r.n)
    keys = [((r.o is not None, r.o or 0), r.id) for r in by_n]
    assert keys == sorted(keys)


def test_ranks_match_window_ranks(spark):
    df = _data(spark).where(F.col("o").isNotNull())
    got = competition_rank(df, ["k"], "o", "r")
    w = Window.partitionBy("k").orderBy(F.desc("o"))
    expected = df.withColumn("r", F.rank().over(w))
    assert _sorted(got.select("k", "o", "id", "r").collect()) == \
        _sorted(expected.select("k", "o", "id", "r").collect())
    top = top_k_with_ties(df, "v", 10, "r")
    ranked = df.withColumn("r", F.rank().over(Window.orderBy(F.desc("v")))).where("r <= 10")
    assert sorted(tuple(r) for r in top.select("id", "r").collect()) == \
        sorted(tuple(r) for r in ranked.select("id", "r").collect())


def test_interval_join_matches_brute_force(spark):
    import datetime as dt

    from ledgerline.operators.joins import interval_join
    rnd = random.Random(11)
    base = dt.date(2020, 1, 1)
    events = [(f"p{rnd.randint(0, 4)}", base + dt.timedelta(days=rnd.randint(0, 900)), i) for i in range(600)]
    events += [("p1", None, 9999), ("p0", dt.date(9999, 12, 31), 10000)]
    intervals = []
    for j in range(200):
        start = None if j % 37 == 0 else base + dt.timedelta(days=rnd.randint(-100, 900))
        end = None if j % 3 == 0 or start is None else start + dt.timedelta(days=rnd.randint(-20, 200))
        intervals.append(("p0" if j % 2 else f"p{rnd.randint(0, 4)}", start, end, j))
    e = spark.createDataFrame(events, "k string, d date, eid int")
    v = spark.createDataFrame(intervals, "k string, s date, x date, vid int")
    got = sorted((r.eid, r.vid) for r in interval_join(e, v, "k", "d", "s", "x").collect())
    expected = sorted((eid, vid) for k, d, eid in events for kk, s, x, vid in intervals
                      if k == kk and d is not None and s is not None and s <= d and (x is None or d <= x))
    assert got == expected


def test_sampling_leaves_the_rows_of_a_stratum_spread(spark):
    """Two strata of many rows: joining their sizes must not bring each one's rows into one task."""
    rows = sampling.with_draw_key(spark.range(3_000_000).withColumn("half", F.col("id") % 2), 1, ["id"])
    drawn = sampling.stratified_sample(rows, ["half"], 5, tiebreak=["id"])
    assert "SortMergeJoin" not in drawn._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in drawn.groupBy("half").count().orderBy("half").collect()] == [(0, 5), (1, 5)]
