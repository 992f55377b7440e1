"""Runnable warehouse queries: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the bronze tables as Parquet datasets named
after the tables (``crm_sls_details.parquet`` and so on). The as-of date and
run timestamp default to the library's fixed values so that results are
reproducible; the underlying plan functions take them as parameters.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF, DEFAULT_RUN_AT
from ledgerline.plans import checks, gold, identity, jobs, layers, profiles, recommend, reports, update
from ledgerline.plans.silver import clean_sales
from ledgerline.plans.storage import TableStore
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import work_dir
from ledgerline.sources import feeds
from ledgerline.sources.schemas import BRONZE
from ledgerline.sources.tables import read_feed_files, table_path, table_states


_WAREHOUSES: dict[tuple, tuple] = {}


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of ``source_dir`` for this session, shared by queries while the source tables stay the same.

    Its materialised pieces (rebuilt product intervals, numbered dimensions)
    are then computed once per state of the tables instead of once per query.
    """
    state = table_states(spark, source_dir)
    known, wh = _WAREHOUSES.get((id(spark), source_dir), (None, None))
    if known != state or wh.spark is not spark:
        wh = Warehouse(spark, source_dir)
        _WAREHOUSES[id(spark), source_dir] = state, wh
    return wh


def forget_warehouses() -> None:
    """Drop the shared warehouses (after the source tables changed)."""
    _WAREHOUSES.clear()


# Silver tables.

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned CRM customers."""
    return _wh(spark, source_dir).silver["crm_cust_info"]


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned CRM product versions with rebuilt validity end dates."""
    return _wh(spark, source_dir).silver["crm_prd_info"]


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned CRM sales lines: parsed dates, repaired amounts, derived prices."""
    return _wh(spark, source_dir).silver["crm_sls_details"]


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ERP demographics: NAS prefix stripped, future birth dates blanked, gender decoded."""
    return _wh(spark, source_dir).silver["erp_cust_info"]


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ERP locations: hyphens removed, countries standardised."""
    return _wh(spark, source_dir).silver["erp_cust_loc"]


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category master copied into silver."""
    return _wh(spark, source_dir).silver["erp_prd_cat"]


# Gold star and flat rows.

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with ERP attributes and surrogate keys."""
    return _wh(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of current versions with categories and surrogate keys."""
    return _wh(spark, source_dir).dim_product


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with customer and product surrogate keys."""
    return _wh(spark, source_dir).fact_sales


def sales_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide reporting row per fact row."""
    return _wh(spark, source_dir).sales_flat


def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: lines, sales and quantity by customer country and product category."""
    return gold.sales_summary(_wh(spark, source_dir).sales_flat, ["country", "category"])


# Data-quality checks.

def _check(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = _wh(spark, source_dir)
        return checks.quality_checks(wh.bronze, wh.silver, wh.as_of)[name]()
    run.__name__ = name
    run.__doc__ = getattr(checks, name).__doc__
    return run


dq_marital_profile = _check("dq_marital_profile")
dq_crm_gender_profile = _check("dq_crm_gender_profile")
dq_customer_domain = _check("dq_customer_domain")
dq_missing_names = _check("dq_missing_names")
dq_invalid_cost = _check("dq_invalid_cost")
dq_product_line_profile = _check("dq_product_line_profile")
dq_product_line_domain = _check("dq_product_line_domain")
dq_inverted_intervals = _check("dq_inverted_intervals")
dq_short_product_keys = _check("dq_short_product_keys")
dq_malformed_dates = _check("dq_malformed_dates")
dq_dates_out_of_range = _check("dq_dates_out_of_range")
dq_sales_inconsistencies = _check("dq_sales_inconsistencies")
dq_zero_division_risk = _check("dq_zero_division_risk")
dq_prefixed_ids = _check("dq_prefixed_ids")
dq_future_birthdates = _check("dq_future_birthdates")
dq_erp_gender_profile = _check("dq_erp_gender_profile")
dq_hyphenated_ids = _check("dq_hyphenated_ids")
dq_country_profile = _check("dq_country_profile")
dq_missing_country = _check("dq_missing_country")
dq_layer_row_counts = _check("dq_layer_row_counts")
dq_missing_category = _check("dq_missing_category")
dq_issue_summary = _check("dq_issue_summary")


def dq_duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that are NULL or repeat."""
    return checks.dq_duplicate_customer_ids(_wh(spark, source_dir).bronze["crm_cust_info"])


def dq_duplicate_product_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers held by several current versions."""
    return checks.dq_duplicate_product_numbers(_wh(spark, source_dir).silver["crm_prd_info"])


def dq_orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose customer matches no customer."""
    wh = _wh(spark, source_dir)
    return checks.dq_orphan_sales_customers(wh.silver["crm_sls_details"], wh.customer_rows)


def dq_orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose product matches no current product."""
    wh = _wh(spark, source_dir)
    return checks.dq_orphan_sales_products(wh.silver["crm_sls_details"], wh.product_rows)


def dq_unmatched_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product category ids missing from the category master."""
    wh = _wh(spark, source_dir)
    return checks.dq_unmatched_categories(wh.silver["crm_prd_info"], wh.bronze["erp_prd_cat"])


def dq_customers_without_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without ERP demographics or location."""
    s = _wh(spark, source_dir).silver
    return checks.dq_customers_without_demographics(s["crm_cust_info"], s["erp_cust_info"], s["erp_cust_loc"])


def dq_overlong_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored bronze text longer than its declared length."""
    return checks.dq_overlong_values(_wh(spark, source_dir).bronze)


# Reports.

def _flat_report(builder):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return builder(_wh(spark, source_dir).sales_flat)
    run.__name__ = builder.__name__
    run.__doc__ = builder.__doc__
    return run


def _sales_report(builder):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return builder(_wh(spark, source_dir).silver["crm_sls_details"])
    run.__name__ = builder.__name__
    run.__doc__ = builder.__doc__
    return run


monthly_sales_trend = _flat_report(reports.monthly_sales_trend)
category_sales_by_year = _flat_report(reports.category_sales_by_year)
sales_rollup_country_category = _flat_report(reports.sales_rollup_country_category)
top_customers_by_sales = _flat_report(reports.top_customers_by_sales)
top_products_per_category = _flat_report(reports.top_products_per_category)
customer_rfm = _flat_report(reports.customer_rfm)
cohort_retention = _flat_report(reports.cohort_retention)
shipping_performance = _flat_report(reports.shipping_performance)
customer_age_band_sales = _flat_report(reports.customer_age_band_sales)
category_month_over_month = _flat_report(reports.category_month_over_month)
gender_marital_sales = _flat_report(reports.gender_marital_sales)
customer_profile = _flat_report(reports.customer_profile)
sales_by_year_product_line = _flat_report(reports.sales_by_year_product_line)

market_basket_pairs = _sales_report(reports.market_basket_pairs)
repeat_purchase_gap = _sales_report(reports.repeat_purchase_gap)
customer_running_sales = _sales_report(reports.customer_running_sales)
order_headers = _sales_report(reports.order_headers)


def product_margin_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin per product and order year with the cost valid on each order date."""
    s = _wh(spark, source_dir).silver
    return reports.product_margin_asof(s["crm_sls_details"], s["crm_prd_info"])


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost changes between consecutive product versions."""
    return reports.product_cost_changes(_wh(spark, source_dir).bronze["crm_prd_info"])


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct CRM customer record as a dated version."""
    return reports.customer_versions(_wh(spark, source_dir).bronze["crm_cust_info"])


def latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest CRM record per customer id, raw values."""
    return reports.latest_records(
        _wh(spark, source_dir).bronze["crm_cust_info"], ["cst_id"],
        ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gendr"])


# Jobs that write tables. Each writes under the session's work folder, in a
# store keyed by the source folder, so reruns on the same input are idempotent.

def job_store(spark: SparkSession, source_dir: str, job: str) -> TableStore:
    """Where the named job keeps its tables for ``source_dir``; later runs find them again."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return TableStore(spark, work_dir(spark, f"{job}-{tag}"))


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered data line that cannot be parsed, with the reason."""
    return feeds.rejected_lines(feeds.parse_feed_lines(read_feed_files(spark, source_dir)))


def load_bronze_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse all delivered files into the six bronze tables and the quarantine; counts per table."""
    return jobs.load_bronze_feeds(job_store(spark, source_dir, "bronze"), read_feed_files(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables; rows in and out per table."""
    wh = _wh(spark, source_dir)
    return jobs.load_silver(job_store(spark, source_dir, "silver"), wh.bronze, wh.as_of, wh.run_at)


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write both dimensions and the fact from one silver snapshot and publish them as views."""
    wh = _wh(spark, source_dir)
    return jobs.publish_gold(job_store(spark, source_dir, "gold"), wh.silver)


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run and store the 22 checks with one as-of date; rows returned per check."""
    wh = _wh(spark, source_dir)
    return jobs.run_quality_checks(job_store(spark, source_dir, "checks"), wh.bronze, wh.silver, wh.as_of)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files through bronze, silver, gold and checks; resumes after a stop."""
    return jobs.refresh_warehouse(job_store(spark, source_dir, "refresh"), read_feed_files(spark, source_dir),
                                  DEFAULT_AS_OF, DEFAULT_RUN_AT)


def incremental_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly delivered sales files to bronze sales once each; one row per file."""
    wh = _wh(spark, source_dir)
    return jobs.incremental_feed_load(job_store(spark, source_dir, "incremental"), read_feed_files(spark, source_dir),
                                      base_sales=wh.bronze["crm_sls_details"])


def upsert_customers_from_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge weekly customer files into the CRM customers, newest record per id winning."""
    wh = _wh(spark, source_dir)
    return jobs.upsert_customers_from_feed(job_store(spark, source_dir, "customers"), wh.bronze["crm_cust_info"],
                                           read_feed_files(spark, source_dir))


# Reconciliation, identity, approximations and samples.

def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and sales totals of bronze, silver and gold sales."""
    wh = _wh(spark, source_dir)
    return reports.layer_reconciliation(wh.bronze["crm_sls_details"], wh.silver["crm_sls_details"], wh.fact_sales)


def duplicate_customer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different customer ids sharing a normalised full name and birth date."""
    s = _wh(spark, source_dir).silver
    return identity.duplicate_customer_candidates(s["crm_cust_info"], s["erp_cust_info"])


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked transitively by name and birth date or by customer key."""
    s = _wh(spark, source_dir).silver
    return identity.customer_identity_clusters(s["crm_cust_info"], s["erp_cust_info"])


approx_distinct_customers_by_month = _sales_report(reports.approx_distinct_customers_by_month)
approx_sales_quantiles_by_category = _flat_report(reports.approx_sales_quantiles_by_category)
approx_top_products = _sales_report(reports.approx_top_products)


def sample_sales_by_category(spark: SparkSession, source_dir: str, per_stratum: int = 1000,
                             seed: int = 20260101) -> DataFrame:
    """Stratified random sample of flat sales rows, up to ``per_stratum`` per category."""
    from ledgerline.operators.sampling import with_draw_key
    wh = _wh(spark, source_dir)
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    sales = clean_sales(wh.bronze["crm_sls_details"].withColumn("_place", place), wh.run_at, keep=("_place",))
    identity_of_row = ("_place", "customer_key", "product_key")
    flat = gold.build_sales_flat(sales, wh.dim_customer, wh.dim_product, keep=identity_of_row)
    return reports.sample_sales_by_category(with_draw_key(flat, seed, identity_of_row), per_stratum)


# Models.

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four customer segments by recency, frequency and monetary value."""
    return reports.customer_segments(reports.customer_rfm(_wh(spark, source_dir).sales_flat))


def sales_by_customer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines, customers and amount per customer segment and order year; the segments are stored first."""
    store = job_store(spark, source_dir, "segments")
    store.replace(customer_segments(spark, source_dir).select("customer_id", "segment"), "customer_segments")
    return reports.sales_by_customer_segment(_wh(spark, source_dir).sales_flat, store.read("customer_segments"))


def recommend_products(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Five products for each customer that they haven't bought yet, and whether they bought them in the next quarter."""
    return recommend.recommend_products(job_store(spark, source_dir, "models"), _wh(spark, source_dir).silver["crm_sls_details"], cutoff)


def impute_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender predicted from first names for customers whose gender is unknown."""
    return reports.impute_gender(_wh(spark, source_dir).silver["crm_cust_info"])


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months of sales per category from each category's recent trend."""
    wh = _wh(spark, source_dir)
    return reports.sales_forecast(wh.sales_flat, wh.as_of)


def dq_source_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose source end date disagrees with the rebuilt validity interval."""
    return checks.dq_source_end_dates(_wh(spark, source_dir).bronze["crm_prd_info"])


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions with a surrogate key per version (a type-2 customer dimension)."""
    return reports.customer_history(_wh(spark, source_dir).bronze["crm_cust_info"])


def sales_customer_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines linked to the customer version valid on their order date."""
    wh = _wh(spark, source_dir)
    return reports.sales_customer_asof(wh.silver["crm_sls_details"], reports.customer_history(wh.bronze["crm_cust_info"]))


def product_validity_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored and delivered product versions whose validity, as sent, overlaps earlier ones or leaves a gap."""
    lines = read_feed_files(spark, source_dir).where(feeds.feed_name("file_name") == "prd_info")
    delivered = feeds.typed_rows(feeds.parse_feed_lines(lines), "crm_prd_info")
    return checks.product_validity_overlaps(_wh(spark, source_dir).bronze["crm_prd_info"].unionByName(delivered))


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sales figures of each order month changed with the deliveries of later months."""
    wh = _wh(spark, source_dir)
    lines = read_feed_files(spark, source_dir).where(feeds.feed_name("file_name") == "sales_details")
    delivered = feeds.typed_rows(feeds.parse_feed_lines(lines), "crm_sls_details", extra=("received_at",))
    return reports.sales_restatements(wh.silver["crm_sls_details"], clean_sales(delivered, wh.run_at, keep=("received_at",)))


# Keeping a warehouse up to date.

def update_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored tables brought up to date with all deliveries; rows per table before and after."""
    return update.update_warehouse(job_store(spark, source_dir, "update"), _wh(spark, source_dir).bronze, read_feed_files(spark, source_dir))


def compare_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """What bringing the bronze tables up to date added, removed and changed, per table and key."""
    store, bronze = job_store(spark, source_dir, "update"), _wh(spark, source_dir).bronze
    update.update_warehouse(store, bronze, read_feed_files(spark, source_dir))
    return update.compare_loads(store, dict(bronze.items()), {t: store.read(t, BRONZE[t]) for t in BRONZE})


def erase_customers(spark: SparkSession, source_dir: str, since: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Customers inactive since ``since`` erased from every layer of a stored warehouse; what each table lost."""
    store = job_store(spark, source_dir, "erasure")
    update.start_warehouse(store, _wh(spark, source_dir).bronze)
    return update.erase_customers(store, since)


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals and distinct customers of the last 30 and 365 days, from a summary that each delivery extends."""
    store = job_store(spark, source_dir, "summary")
    profiles.extend_summary(store, read_feed_files(spark, source_dir), _wh(spark, source_dir).bronze["crm_sls_details"])
    return profiles.daily_sales_summary(store)


def publish_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The databases bronze, silver and gold, and every column they offer."""
    wh, store = _wh(spark, source_dir), job_store(spark, source_dir, "layers")
    gold_tables = {"dim_customer": wh.dim_customer, "dim_product": wh.dim_product, "fact_sales": wh.fact_sales}
    layers.store_layers(store, {t: table_path(source_dir, t) for t in BRONZE}, wh.silver, gold_tables)
    layers.open_layers(store)
    return layers.describe_layers(spark)


# People and products.

def golden_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person with the best known attributes and the sales of all accounts."""
    wh, store = _wh(spark, source_dir), job_store(spark, source_dir, "persons")
    store.replace(identity.customer_persons(wh.silver["crm_cust_info"], wh.silver["erp_cust_info"]), "customer_persons")
    return identity.golden_customers(wh.bronze["crm_cust_info"], store.read("customer_persons"), wh.silver["crm_sls_details"])


def similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's likeliest second account despite misspelt names or partly wrong birth dates."""
    s = _wh(spark, source_dir).silver
    return identity.similar_customers(s["crm_cust_info"], s["erp_cust_info"])


def product_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales history, buyers, rank and ABC class of every current product."""
    wh = _wh(spark, source_dir)
    return profiles.product_profile(wh.silver["crm_sls_details"], wh.product_rows)


def predict_repeat_buyers(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Each customer's chance of ordering again in the quarter that begins on ``cutoff``."""
    return profiles.predict_repeat_buyers(job_store(spark, source_dir, "models"), _wh(spark, source_dir).silver["crm_sls_details"], cutoff)
