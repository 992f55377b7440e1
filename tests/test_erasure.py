"""Erasing inactive customers: who goes, what stays, and that nobody comes back."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans import jobs, update
from ledgerline.plans.storage import TableStore
from ledgerline.sources.schemas import BRONZE, FEED_FILES, GOLD, SILVER
from ledgerline.sources.tables import read_bronze_tables, read_feed_files

SINCE = dt.date(2023, 1, 1)
SALES = "crm_sls_details"


def _number(table, row):
    if table == "erp_cust_info" and row[0].upper().startswith("NAS"):
        return row[0][3:].rstrip(" ").upper()
    value = row[1] if table == "crm_cust_info" else row[0].replace("-", "") if table == "erp_cust_loc" else row[0]
    return None if value is None else value.rstrip(" ").upper()


def _expected(tables, silver_sales):
    """The bronze tables after erasing, in plain Python."""
    customers = tables["crm_cust_info"]
    active = {r.sls_cust_id for r in silver_sales if r.sls_order_dt and r.sls_order_dt >= SINCE}
    active |= {r.cst_id for r in customers if r.cst_create_date and r.cst_create_date >= SINCE}
    gone = {r.cst_id for r in customers} - active - {None}
    numbers = {_number("crm_cust_info", r) for r in customers if r.cst_id in gone} - {None}
    numbers -= {_number("crm_cust_info", r) for r in customers if r.cst_id is not None and r.cst_id not in gone}
    left = {t: [r for r in tables[t] if _number(t, r) not in numbers] for t in ("erp_cust_info", "erp_cust_loc")}
    left["crm_cust_info"] = [r for r in customers if r.cst_id not in gone and (r.cst_id is not None or _number("crm_cust_info", r) not in numbers)]
    left[SALES] = [(*r[:2], None if r.sls_cust_id in gone else r.sls_cust_id, *r[3:]) for r in tables[SALES]]
    return gone, {t: Counter(tuple(r) for r in rows) for t, rows in left.items()}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_inactive_customers_leave_every_layer_and_stay_out(spark, odd_dir):
    bronze, feed = read_bronze_tables(spark, odd_dir), read_feed_files(spark, odd_dir)
    tables = {t: df.collect() for t, df in bronze.items()}
    store = TableStore(spark, tempfile.mkdtemp(prefix="erase-"))
    update.start_warehouse(store, bronze)
    gone, expected = _expected(tables, store.read(f"silver_{SALES}", SILVER[SALES]).collect())
    lines_sold = store.read(f"silver_{SALES}", SILVER[SALES]).groupBy("sls_prd_key", "sls_order_dt").agg(F.sum("sls_sales"), F.count("*"))
    sold = _rows(lines_sold)
    report = {r.table_name: tuple(r)[1:] for r in update.erase_customers(store, SINCE).collect()}
    assert gone
    for table, rows in expected.items():
        assert _rows(store.read(table, BRONZE[table])) == rows, table
        blanked = sum(r.sls_cust_id in gone for r in tables[SALES]) if table == SALES else 0
        assert report[table] == (len(tables[table]), len(tables[table]) - rows.total(), blanked), table
    silver = store.read(f"silver_{SALES}", SILVER[SALES])
    assert _rows(silver.groupBy("sls_prd_key", "sls_order_dt").agg(F.sum("sls_sales"), F.count("*"))) == sold
    assert not gone & {r.customer_id for r in store.read("dim_customer", GOLD["dim_customer"]).collect()}
    assert store.older_versions() == []

    commits = len(store.log_entries())
    again = {r.table_name: tuple(r)[1:] for r in update.erase_customers(store, SINCE).collect()}
    assert again == report and len(store.log_entries()) == commits

    one = min(gone)
    number = next(r.cst_key for r in tables["crm_cust_info"] if r.cst_id == one)
    made_up = [("a/cust_info_20260105.csv", 2, f"{one},{number},Ann,Example,M,F,2020-01-01"), ("a/cust_info_20260105.csv", 3, f"{one},{number},Ann,Example,M,F,never"),
               ("a/sales_details_20260105.csv", 2, f"SO1,P1,{one},20220101,20220102,20220103,10,1,10")]
    late = spark.createDataFrame([(f, None, n, line) for f, n, line in made_up], FEED_FILES).withColumn(
        "received_at", F.lit("2026-01-05 08:00:00").cast("timestamp_ntz"))
    assert update.take_deliveries(store, late.union(feed))
    assert not gone & {r.cst_id for r in store.read("crm_cust_info", BRONZE["crm_cust_info"]).select("cst_id").collect()}
    assert not gone & {r.sls_cust_id for r in store.read(SALES, BRONZE[SALES]).select("sls_cust_id").distinct().collect()}
    assert store.read(SALES, BRONZE[SALES]).where("sls_ord_num = 'SO1'").count() == 1
    assert store.read(jobs.REJECTS).where("line LIKE '%Example%'").isEmpty()


def test_versions_of_earlier_runs_are_listed_not_deleted(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="erase-")
    update.start_warehouse(TableStore(spark, root), read_bronze_tables(spark, odd_dir))
    store = TableStore(spark, root)
    update.erase_customers(store, SINCE)
    assert {"crm_cust_info", "dim_customer", "silver_erp_cust_loc"} <= {table for table, _ in store.older_versions()}


def test_lines_that_name_a_customer_are_counted_without_a_join(spark):
    lines = spark.createDataFrame([("o1", 7), ("o1", 7), ("o2", None)], "sls_ord_num string, sls_cust_id long")
    assert update._rows_and_named(lines) == (3, 2)
    assert update._rows_and_named(lines.select("sls_ord_num")) == (3, 0)
    assert update._rows_and_named(lines.where("false")) == (0, 0)
