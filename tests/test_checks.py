"""Quality checks against their SQL statements on the odd tables."""

import pytest

from ledgerline import catalog
from ledgerline.plans import checks
from tests.oracle import assert_same_rows

NAMES = list(checks.QUALITY_CHECKS) + [
    "dq_duplicate_customer_ids", "dq_duplicate_product_numbers", "dq_unmatched_categories",
    "dq_customers_without_demographics", "dq_overlong_values", "dq_source_end_dates",
]


@pytest.mark.parametrize("name", NAMES)
def test_check_matches_sql_statement(spark, odd_dir, name):
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same_rows(getattr(catalog, name)(spark, odd_dir), sql, odd_dir)


def test_orphans_match_sql_statements(spark, odd_dir):
    from ledgerline.plans.gold import GOLD_CTES_SQL
    customers = f"""WITH {GOLD_CTES_SQL}
    SELECT sls_ord_num, sls_cust_id, sls_prd_key, sls_order_dt, sls_sales FROM silver_sales s
    WHERE NOT EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = s.sls_cust_id)"""
    assert_same_rows(catalog.dq_orphan_sales_customers(spark, odd_dir), customers, odd_dir)
    products = f"""WITH {GOLD_CTES_SQL}
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales FROM silver_sales s
    WHERE NOT EXISTS (SELECT 1 FROM product_rows p
                      WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))"""
    assert_same_rows(catalog.dq_orphan_sales_products(spark, odd_dir), products, odd_dir)


def test_issue_summary_always_has_five_rows(spark, odd_dir):
    rows = catalog.dq_issue_summary(spark, odd_dir).collect()
    assert len(rows) == 5


def test_product_validity_gaps_and_overlaps(spark):
    rows = [(1, "ab-1", "2024-01-01", "2024-01-31"), (2, "AB-1 ", "2024-02-05", "2024-02-10"), (3, "AB-1", "2024-02-08", "2024-02-01"),
            (4, "AB-1", "2024-02-09", None), (5, "AB-1", "2024-03-01", "2024-03-03"), (6, "AB-1", "2024-04-01", None),
            (7, "CD-1", "2024-01-01", "2024-01-31"), (8, "CD-1", "2024-02-01", None), (9, "CD-1", None, None)]
    products = spark.createDataFrame(rows, "prd_id long, prd_key string, a string, b string").selectExpr(
        "prd_id", "prd_key", "date(a) as prd_start_dt", "date(b) as prd_end_dt")
    found = {r.prd_id: (r.product_key, str(r.covered_until), r.issue, r.days) for r in checks.product_validity_overlaps(products).collect()}
    assert found == {2: ("AB-1", "2024-01-31", "gap", 4), 4: ("AB-1", "2024-02-10", "overlap", 2),
                     5: ("AB-1", "None", "overlap", 3), 6: ("AB-1", "None", "overlap", None)}
