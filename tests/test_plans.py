"""Physical plans: no Python in the row path, pruned scans, no one-task windows over rows."""

import contextlib
import io
import re

import pytest

from ledgerline import catalog


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


ROW_QUERIES = ["silver_sales", "sales_flat", "sales_by_country_category", "fact_sales", "monthly_sales_trend",
               "dq_sales_inconsistencies", "dq_dates_out_of_range", "order_headers", "customer_running_sales",
               "feed_rejects", "approx_distinct_customers_by_month"]


@pytest.mark.parametrize("name", ROW_QUERIES)
def test_no_python_and_no_single_partition_exchange(spark, sf_small, name):
    plan = _plan(getattr(catalog, name)(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_out_of_range_dates_scan_sales_once(spark, sf_small):
    plan = _plan(catalog.dq_dates_out_of_range(spark, sf_small))
    assert len(set(re.findall(r"Scan parquet\s*\((\d+)\)", plan))) == 1


def test_flagship_reads_only_needed_sales_columns(spark, sf_small):
    plan = _plan(catalog.sales_by_country_category(spark, sf_small))
    schema = re.search(r"crm_sls_details.parquet.*?ReadSchema: (struct<[^>]*>)", plan, re.S).group(1)
    assert "sls_ord_num" not in schema and "sls_order_dt" not in schema
    assert "sls_prd_key" in schema and "sls_cust_id" in schema


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(catalog.dq_future_birthdates(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*bdate", plan)
