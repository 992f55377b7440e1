"""Reports against their SQL statements on the odd tables."""

import pytest

from ledgerline import catalog
from ledgerline.plans import reports
from tests.oracle import assert_same_rows

NAMES = [
    "monthly_sales_trend", "category_sales_by_year", "sales_rollup_country_category",
    "top_customers_by_sales", "top_products_per_category", "customer_rfm", "cohort_retention",
    "product_margin_asof", "shipping_performance", "customer_age_band_sales", "market_basket_pairs",
    "repeat_purchase_gap", "customer_running_sales", "category_month_over_month", "product_cost_changes",
    "order_headers", "customer_versions", "gender_marital_sales", "customer_profile",
    "sales_by_year_product_line", "latest_customers", "customer_history", "sales_customer_asof",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_statement(spark, odd_dir, name):
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same_rows(getattr(catalog, name)(spark, odd_dir), sql, odd_dir)
