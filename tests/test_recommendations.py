"""Recommendations, sales by segment and restated months against plain Python."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

from ledgerline.plans import recommend, reports
from ledgerline.plans.storage import TableStore
from ledgerline.plans.warehouse import Warehouse

CUTOFF = dt.date(2025, 4, 1)


def test_recommendations_are_new_to_the_customer_and_near_bestsellers(spark, sf_medium):
    sales = Warehouse(spark, sf_medium).silver["crm_sls_details"]
    store = TableStore(spark, tempfile.mkdtemp(prefix="recommend-"))
    got = recommend.recommend_products(store, sales, CUTOFF).collect()
    own, later = defaultdict(set), set()
    for customer, product, day in recommend.purchases(sales).collect():
        if day < CUTOFF:
            own[customer].add(product)
        elif day < dt.date(2025, 7, 1):
            later.add((customer, product))
    buyers = Counter(p for products in own.values() for p in products)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    chosen = defaultdict(dict)
    for r in got:
        assert r.bought == ((r.customer_id, r.product_number) in later)
        chosen[r.customer_id][r["rank"]] = r.product_number
    best = 0
    for customer, products in own.items():
        ranks, free = chosen[customer], [p for p in popular if p not in products][:5]
        assert sorted(ranks) == list(range(1, len(free) + 1)) and len(set(ranks.values())) == len(free)
        assert not products & set(ranks.values()) and set(ranks.values()) <= buyers.keys()
        best += sum((customer, p) in later for p in free)
    assert len(chosen) == len(own) and sum(r.bought for r in got) >= 0.8 * best > 0
    past = sales.where(f"sls_order_dt < '{CUTOFF}'")
    again = {(r.customer_id, r["rank"], r.product_number) for r in recommend.recommend_products(store, past, CUTOFF).collect()}
    assert again == {(r.customer_id, r["rank"], r.product_number) for r in got}


def test_successors_outweigh_popularity(spark):
    """Made-up purchases: whoever buys a tent next buys pegs, though far more people buy a lamp."""
    day, rows = dt.date(2025, 1, 1), []
    for k in range(1, 900):
        rows += [(k, "TENT", day), (k, "PEGS", day + dt.timedelta(1))] if k % 3 == 0 else [(k, "LAMP", day)]
    rows.append((1000, "TENT", day))
    owned = spark.createDataFrame([(*r, r[2]) for r in rows], "customer_id long, product_number string, first_day date, last_day date")
    model = recommend.learn_products(owned)
    best = {r.customer_id: r.product_number for r in recommend.recommend(owned, *model, k=1).collect()}
    assert best[1000] == "PEGS" and best[3] == "LAMP"
    nothing = owned.where("false")
    assert recommend.recommend(nothing, *recommend.learn_products(nothing)).count() == 0


def test_successors_travel_as_one_row_per_product(spark):
    """Made-up products: 40 successors of one product are one row of numbers, not 40 rows for each of its buyers."""
    popular = spark.createDataFrame([(f"P{k:02}", 100 - k, 0.01, k + 1) for k in range(41)], "product_number string, buyers long, share double, place long")
    successors = spark.createDataFrame([("P00", f"P{k:02}", k) for k in range(1, 41)], "product_number string, successor string, followed long")
    [row] = recommend._successor_lists(popular, successors).collect()
    assert row.product_number == "P00" and row.found.place == list(range(2, 42)) and row.found.followed == list(range(1, 41))


def test_segment_sales_add_up_to_all_sales(spark):
    """Made-up sales; rows without a customer or date don't count."""
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(9)]), rng.choice([None, dt.date(2023, 5, 1), dt.date(2024, 5, 1)]), rng.choice([None, 5, -2])) for _ in range(300)]
    flat = spark.createDataFrame(rows, "customer_id long, order_date date, sales int")
    segments = spark.createDataFrame([(c, c % 4) for c in range(9)], "customer_id long, segment int")
    expected = defaultdict(list)
    for customer, day, sales in rows:
        if customer is not None and day:
            expected[customer % 4, day.year].append((customer, sales or 0))
    got = {(r.segment, r.order_year): (r.lines, r.customers, r.sales) for r in reports.sales_by_customer_segment(flat, segments).collect()}
    assert got == {k: (len(v), len({c for c, _ in v}), sum(s for _, s in v)) for k, v in expected.items()}


def test_restated_months_grow_by_what_arrived(spark):
    """Made-up lines, some known from the start and some delivered in later months."""
    rng = random.Random(5)
    rows = [(rng.choice([None, dt.date(2025, m, d)]), rng.choice([None, 3, 4]), rng.choice([None, dt.datetime(2025, r, 9, 23)]))
            for m in (5, 6) for r in (7, 8, 10) for d in range(1, 20)]
    sales = spark.createDataFrame(rows, "sls_order_dt date, sls_sales int, received_at timestamp_ntz")
    got = reports.sales_restatements(sales.where("received_at IS NULL").drop("received_at"), sales.where("received_at IS NOT NULL")).collect()
    expected = set()
    for month in (5, 6):
        lines = [(0 if at is None else at.month, amount or 0) for day, amount, at in rows if day and day.month == month]
        for report in sorted({at for at, _ in lines} - {0}):
            new, known = [s for at, s in lines if at == report], [s for at, s in lines if at <= report]
            expected.add((dt.date(2025, month, 1), dt.date(2025, report, 1), len(new), sum(new), len(known), sum(known)))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
