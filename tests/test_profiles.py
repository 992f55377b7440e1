"""Merged customers, misspelt second accounts, product profiles, the daily summary, repeat buyers and SQL layers."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import identity, layers, profiles
from ledgerline.plans.storage import TableStore
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.schemas import BRONZE, SILVER
from ledgerline.sources.tables import read_feed_files, table_path


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="profiles-"))


def _blank(text):
    return text is None or not text.strip(" \t \n\r\x0b\x0c")


def test_golden_customers_equal_brute_force(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    silver, sales = wh.silver["crm_cust_info"], wh.silver["crm_sls_details"].collect()
    persons = {r.cst_id: r.person_id for r in identity.customer_persons(silver, wh.silver["erp_cust_info"]).collect()}
    clusters = {r.cst_id: r.cluster_id for r in identity.customer_identity_clusters(silver, wh.silver["erp_cust_info"]).collect()}
    raw = [r for r in wh.bronze["crm_cust_info"].collect() if r.cst_id is not None]
    assert persons == {r.cst_id: clusters.get(r.cst_id, r.cst_id) for r in raw}

    def rank(r):
        return (r.cst_create_date is not None, r.cst_create_date or dt.date.min, *[(v is not None, v if isinstance(v, int) else (v or "").encode()) for v in tuple(r)[:6]])

    codes = {"M": "Married", "S": "Single"}, {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
    expected = {}
    for person in set(persons.values()):
        records = sorted((r for r in raw if persons[r.cst_id] == person), key=rank, reverse=True)
        name = [next((r[c].strip(" ") for r in records if not _blank(r[c])), None) for c in ("cst_firstname", "cst_lastname")]
        marks = [next((table[v] for r in records if (v := (r[c] or "").strip(" ").upper()) in table), "N/A")
                 for c, table in zip(("cst_marital_status", "cst_gendr"), codes)]
        since = min((r.cst_create_date for r in records if r.cst_create_date), default=None)
        lines = [s for s in sales if persons.get(s.sls_cust_id) == person]
        expected[person] = (sorted({r.cst_id for r in records}), *name, *marks, since, len({s.sls_ord_num for s in lines}), sum(s.sls_sales or 0 for s in lines))
    got = identity.golden_customers(wh.bronze["crm_cust_info"], spark.createDataFrame(list(persons.items()), "cst_id long, person_id long"), wh.silver["crm_sls_details"])
    assert {r.person_id: tuple(r)[1:] for r in got.collect()} == expected


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_customers_equal_brute_force(spark):
    """Made-up names, many of them misspelt copies; short ones included."""
    rng, people = random.Random(3), []
    for _ in range(45):
        first, last = ("".join(rng.choices("abcé", k=rng.choice([1, 2, 4, 6]))) for _ in range(2))
        born = dt.date(rng.choice([1970, 1971]), rng.choice([1, 2]), rng.choice([3, 4]))
        for _ in range(rng.choice([1, 2, 4])):
            letters = list(f"{first}{last}")
            for _ in range(rng.choice([0, 1, 2, 3])):
                at = rng.randrange(len(letters))
                letters[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "b"])
            text, cut = "".join(letters) or "a", len(first)
            birth = rng.choice([born, born.replace(year=1980), born.replace(month=5, day=9)])
            people.append((rng.randrange(90), f"K{len(people)}", text[:cut] or "x", f" {text[cut:].upper() or 'y'}", birth))
    customers = spark.createDataFrame([(i, k, f, l, None, None, None, None) for i, k, f, l, _ in people] + [(999, "none", "a", "b", None, None, None, None)], SILVER["crm_cust_info"])
    births = spark.createDataFrame([(k, b, None, None) for _, k, _, _, b in people], SILVER["erp_cust_info"])
    best = {}
    names = [(i, f"{f.upper()} {l.strip().upper()}", b) for i, _, f, l, b in people]
    for i, a, born in names:
        for j, b, other in names:
            if i != j and (born.year == other.year) + (born.month == other.month) + (born.day == other.day) >= 2 and (n := _edits(a, b)) <= 2:
                best[i] = min(best.get(i, (9, 0)), (n, j))
    got = {r.cst_id: (r.edits, r.match_id) for r in identity.similar_customers(customers, births).collect()}
    assert got == best and {n for n, _ in best.values()} == {0, 1, 2}


def test_name_parts_of_similar_customers_are_never_broadcast(spark, sf_small):
    """Small tables hold many name parts, more than the driver can send to every task."""
    silver = Warehouse(spark, sf_small).silver
    plan = identity.similar_customers(silver["crm_cust_info"], silver["erp_cust_info"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan and "BroadcastHashJoin [block" not in plan


def test_product_profile_ranks_ties_together(spark):
    """Twelve made-up products, two of them unsold and several with equal sales, ranked over many small ranges."""
    rows = [(f"O{k}", f"p{k % 10} ", k % 4 or None, dt.date(2024, 1, 1 + k % 28), None, None, amount, 1, amount, None)
            for k, amount in enumerate([50, 50, 30, 30, 30, 10, 10, 5, 5, 5] + [None] * 3)]
    sales = spark.createDataFrame(rows, SILVER["crm_sls_details"])
    products = spark.createDataFrame([(f"P{k}", f"Name {k}", "Bikes") for k in range(12)] + [("p1", "A name", None)],
                                     "product_number string, product_name string, category string")
    got = {r.product_number: r for r in profiles.product_profile(sales, products).collect()}
    totals = {f"P{k}": sum(r[6] or 0 for r in rows if r[1].strip().upper() == f"P{k}") for k in range(12)}
    for name, total in totals.items():
        better = sum(t for t in totals.values() if t > total)
        upto = sum(t for t in totals.values() if t >= total)
        r = got[name]
        assert (r.total_sales, r.sales_rank) == (total, 1 + sum(t > total for t in totals.values()))
        assert r.cumulative_share == pytest.approx(upto / sum(totals.values()))
        assert r.abc_class == ("A" if better < 0.8 * sum(totals.values()) else "B" if better < 0.95 * sum(totals.values()) else "C")
    assert (got["P1"].product_name, got["P1"].category, got["P0"].orders, got["P0"].customers, got["P11"].orders) == ("A name", "Bikes", 2, 1, 0)
    nothing = profiles.product_profile(sales.where("false"), products).collect()
    assert {(r.sales_rank, r.cumulative_share, r.abc_class) for r in nothing} == {(1, None, "C")}


def test_daily_summary_extends_by_deliveries(spark, sf_small):
    wh, feed = Warehouse(spark, sf_small), read_feed_files(spark, sf_small)
    base, once, twice = wh.bronze["crm_sls_details"], _store(spark), _store(spark)
    profiles.extend_summary(once, feed, base)
    profiles.extend_summary(twice, feed.where("received_at < '2025-09-01'"), base)
    for _ in range(2):
        profiles.extend_summary(twice, feed, base)
    first, second = ({r.order_date: tuple(r) for r in profiles.daily_sales_summary(s).collect()} for s in (once, twice))
    assert first == second
    assert "Window" not in profiles.daily_sales_summary(once)._jdf.queryExecution().executedPlan().toString()  # one task would hold all days

    from ledgerline.plans.silver import clean_sales
    from ledgerline.sources import feeds
    lines = clean_sales(base.unionByName(feeds.typed_rows(feeds.parse_feed_lines(feed), "crm_sls_details"))).where("sls_order_dt IS NOT NULL").collect()
    days = defaultdict(list)
    for r in lines:
        days[r.sls_order_dt].append(r)
    assert {d: v[1:4] for d, v in first.items()} == {
        d: (len(rs), sum(r.sls_sales or 0 for r in rs), sum(r.sls_quantity or 0 for r in rs)) for d, rs in days.items()}
    for day in sorted(days)[::40]:
        for place, length in ((4, 30), (5, 365)):
            exact = len({r.sls_cust_id for d, rs in days.items() if 0 <= (day - d).days < length for r in rs} - {None})
            assert abs(first[day][place] - exact) <= max(1, 0.05 * exact)
    exact = len({r.sls_cust_id for r in lines if r.sls_order_dt.year == 2024} - {None})
    assert abs(profiles.distinct_customers(once, dt.date(2024, 1, 1), dt.date(2024, 12, 31)) - exact) <= max(1, 0.05 * exact)


def test_repeat_buyer_scores(spark, sf_medium):
    sales, cutoff, store = Warehouse(spark, sf_medium).silver["crm_sls_details"], dt.date(2025, 4, 1), _store(spark)
    rows = profiles.predict_repeat_buyers(store, sales, cutoff).collect()
    known = {r[0]: r[1] for r in sales.where(F.col("sls_order_dt") < F.lit(cutoff)).where("sls_cust_id IS NOT NULL").groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num")).collect()}
    assert {r.customer_id: r.orders_before for r in rows} == known
    buyers, others = [r for r in rows if r.bought], [r for r in rows if not r.bought]

    def auc(value):
        return sum((value(a) > value(b)) + (value(a) == value(b)) / 2 for a in buyers for b in others) / (len(buyers) * len(others))

    assert auc(lambda r: r.score) >= auc(lambda r: r.orders_before) - 0.03
    assert abs(sum(r.score for r in rows) / len(rows) - len(buyers) / len(rows)) <= 0.1
    past = sales.where(F.col("sls_order_dt") < F.lit(cutoff))
    fresh = profiles.predict_repeat_buyers(_store(spark), past, cutoff).collect()
    assert {r.customer_id: round(r.score, 9) for r in fresh} == {r.customer_id: round(r.score, 9) for r in rows} and not any(r.bought for r in fresh)


def test_layers_answer_sql_in_a_new_session(spark, odd_dir):
    wh, store = Warehouse(spark, odd_dir), _store(spark)
    star = {"dim_customer": wh.dim_customer, "dim_product": wh.dim_product, "fact_sales": wh.fact_sales}
    for _ in range(2):
        layers.store_layers(store, {t: table_path(odd_dir, t) for t in BRONZE}, wh.silver, star)
        layers.open_layers(TableStore(spark, store.root))
    described = layers.describe_layers(spark).collect()
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM gold.fact_sales s JOIN gold.dim_customer c USING (customer_key)").first()[0] > 0
    assert len(described) == sum(len(other.table(f"{layer}.{t}").columns) for layer, tables in layers.LAYERS.items() for t in tables)
    for r in described[::7]:
        nulls = other.sql(f"SELECT count(*), count_if({r.column_name} IS NULL) FROM {r.layer}.{r.table_name}").first()
        assert (r.row_count, r.null_count) == tuple(nulls)
    assert {r.data_type for r in described} == {"bigint", "int", "string", "date", "timestamp_ntz"}
