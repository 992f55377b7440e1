"""Silver and gold tables against their SQL statements, on the small and the odd tables."""

import pytest

from ledgerline import catalog
from ledgerline.plans import gold, silver
from tests.oracle import assert_same_rows

CASES = [
    (catalog.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (catalog.silver_products, silver.SILVER_PRODUCTS_SQL),
    (catalog.silver_sales, silver.SILVER_SALES_SQL),
    (catalog.silver_demographics, silver.SILVER_DEMOGRAPHICS_SQL),
    (catalog.silver_locations, silver.SILVER_LOCATIONS_SQL),
    (catalog.silver_categories, silver.SILVER_CATEGORIES_SQL),
    (catalog.dim_customer, gold.DIM_CUSTOMER_SQL),
    (catalog.dim_product, gold.DIM_PRODUCT_SQL),
    (catalog.fact_sales, gold.FACT_SALES_SQL),
    (catalog.sales_flat, gold.SALES_FLAT_SQL),
    (catalog.sales_by_country_category, gold.SALES_BY_COUNTRY_CATEGORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_star_matches_sql_statement(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


def test_range_split_scans_match_sql_statements(spark, odd_dir):
    from ledgerline.plans import reports
    from ledgerline.plans.warehouse import Warehouse
    wh = Warehouse(spark, odd_dir)
    assert_same_rows(wh.silver["crm_prd_info"], silver.SILVER_PRODUCTS_SQL, odd_dir)
    assert_same_rows(wh.dim_product, gold.DIM_PRODUCT_SQL, odd_dir)
    assert_same_rows(wh.dim_customer, gold.DIM_CUSTOMER_SQL, odd_dir)
    assert_same_rows(reports.customer_running_sales(wh.silver["crm_sls_details"]),
                     reports.CUSTOMER_RUNNING_SALES_SQL, odd_dir)
    assert_same_rows(reports.customer_versions(wh.bronze["crm_cust_info"]), reports.CUSTOMER_VERSIONS_SQL,
                     odd_dir)
    assert_same_rows(reports.product_cost_changes(wh.bronze["crm_prd_info"]),
                     reports.PRODUCT_COST_CHANGES_SQL, odd_dir)
