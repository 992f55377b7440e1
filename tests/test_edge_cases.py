"""A hand-written edge-case warehouse with values worked out from the source rules.

The rows are made up for the test; each exercises one rule (spacing and case
of codes, tied and missing start dates, impossible and short dates, repaired
amounts, prefixed and hyphenated ids, keys that match only when normalised).
"""

import datetime as dt

import pytest

from ledgerline.plans import checks, gold
from ledgerline.plans.silver import silver_tables
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.schemas import BRONZE

D = dt.date


@pytest.fixture(scope="module")
def bronze(spark):
    rows = {
        "crm_cust_info": [
            (101, "CU101", " Ada ", "Reyes ", "m", "Female", D(2024, 1, 5)),
            (102, "CU102", "Bo", "Lind", " S", None, D(2024, 1, 6)),
            (103, "CU103", " ", None, "Married", "U", D(2024, 1, 7)),
            (104, "CU104", "Cy", "Okoro", None, " male", None),
        ],
        "crm_prd_info": [
            (1, "BI-01-RD-100", "Racer", 100, "R ", D(2021, 1, 1), D(2020, 1, 1)),
            (2, "BI-01-RD-100", "Racer", 120, "r", D(2022, 1, 1), D(2022, 6, 30)),
            (3, "AC-02-HL-200", "Helmet", None, "S", D(2022, 3, 1), None),
            (4, "AC-02-HL-200", "Helmet", -5, "T", D(2022, 3, 1), None),
            (5, "X1", "Stub", 7, "Z", None, None),
            (6, "ZZ-09-MT-300", "Trail", 90, "M", D(2023, 1, 1), None),
            (7, "AC-02-SP-400", "Spare", 3, None, D(2021, 1, 1), None),
            (8, "BI-01-SP-400", "Spare", 4, None, D(2022, 1, 1), None),
        ],
        "crm_sls_details": [
            ("SO1", "RD-100", 101, 20240131, 20240205, 20240301, 20, 2, 10),
            ("SO2", "rd-100 ", 102, 0, 20240205, 20240301, None, 2, 10),
            ("SO3", "HL-200", 102, 202401, 20240205, 20240301, 25, 2, 10),
            ("SO4", "HL-200", 103, 20240230, 20240205, 20240301, 7, 2, None),
            ("SO5", "MT-300", 104, 18991231, 20240205, 20240301, 20, 2, -10),
            ("SO6", "RD-100", 101, None, 20240205, 20240301, 50, 2, 0),
            ("SO7", "NOPE", 101, 20240229, -1, 20240301, None, 2, -10),
            ("SO8", "RD-100", 1, 20240131, 20240205, 20500102, 0, 0, 0),
            ("SO9", "RD-100", 101, 20240131, 20240205, 20500101, -20, 2, -10),
            ("SO10", "RD-100", 101, 20240131, 20240205, 20240301, 20, None, 10),
            ("SO11", "RD-100", 101, 20240131, 20240205, 20240301, -7, 2, None),
        ],
        "erp_cust_info": [("NASCU101", D(1980, 2, 29), "M"), ("nasCU102", D(2026, 1, 2), " f"),
                          ("CU104", D(2026, 1, 1), " ")],
        "erp_cust_loc": [("CU-101", " de "), ("C-U-102", "USA"), ("CU104", " "), ("CU-999", " France")],
        "erp_prd_cat": [("BI-01", "Bikes", "Road", "Yes"), ("AC-02", "Accessories", "Helmets", None)],
    }
    return {t: spark.createDataFrame(r, BRONZE[t]) for t, r in rows.items()}


def test_silver_values(bronze):
    s = silver_tables(bronze)
    cust = {r.cst_id: r for r in s["crm_cust_info"].collect()}
    assert (cust[101].cst_firstname, cust[101].cst_lastname, cust[101].cst_marital_status, cust[101].cst_gendr) == \
        ("Ada", "Reyes", "Married", "Female")
    assert (cust[102].cst_marital_status, cust[102].cst_gendr) == ("Single", "N/A")
    assert (cust[103].cst_firstname, cust[103].cst_lastname, cust[103].cst_marital_status, cust[103].cst_gendr) == \
        ("", None, "N/A", "N/A")
    assert (cust[104].cst_marital_status, cust[104].cst_gendr) == ("N/A", "Male")

    prd = {r.prd_id: r for r in s["crm_prd_info"].collect()}
    expected = {1: ("BI-01", "RD-100", 100, "Road", D(2021, 12, 31)), 2: ("BI-01", "RD-100", 120, "Road", None),
                3: ("AC-02", "HL-200", 0, "Other Sales", D(2022, 2, 28)),
                4: ("AC-02", "HL-200", -5, "Touring", None), 5: ("X1", "", 7, "N/A", None),
                6: ("ZZ-09", "MT-300", 90, "Mountain", None), 7: ("AC-02", "SP-400", 3, "N/A", None),
                8: ("BI-01", "SP-400", 4, "N/A", None)}
    assert {k: (r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_end_dt) for k, r in prd.items()} == expected

    sales = {r.sls_ord_num: (r.sls_order_dt, r.sls_sales, r.sls_price) for r in s["crm_sls_details"].collect()}
    assert sales == {
        "SO1": (D(2024, 1, 31), 20, 10), "SO2": (None, 20, 10), "SO3": (None, 20, 10), "SO4": (None, 7, 3),
        "SO5": (D(1899, 12, 31), 20, 10), "SO6": (None, 0, 25), "SO7": (D(2024, 2, 29), 20, None),
        "SO8": (D(2024, 1, 31), 0, None), "SO9": (D(2024, 1, 31), 20, -10), "SO10": (D(2024, 1, 31), 20, 10),
        "SO11": (D(2024, 1, 31), None, -3)}

    assert sorted((r.cid, r.bdate, r.gen) for r in s["erp_cust_info"].collect()) == [
        ("CU101", D(1980, 2, 29), "Male"), ("CU102", None, "Female"), ("CU104", D(2026, 1, 1), "N/A")]
    assert sorted((r.cid, r.cntry) for r in s["erp_cust_loc"].collect()) == [
        ("CU101", "Germany"), ("CU102", "United States"), ("CU104", "N/A"), ("CU999", " France")]


def test_issue_labels(bronze):
    labels = {r.sls_ord_num: r.issue_type for r in checks.dq_sales_inconsistencies(bronze["crm_sls_details"]).collect()}
    assert labels == {"SO2": "Missing sales", "SO3": "Calculation mismatch", "SO4": "Missing price",
                      "SO5": "Calculation mismatch", "SO6": "Calculation mismatch", "SO7": "Missing sales",
                      "SO8": "Invalid quantity", "SO9": "Invalid price", "SO10": "Missing quantity",
                      "SO11": "Missing price"}
    summary = {r.check_type: r.issue_count for r in checks.dq_issue_summary(
        bronze["crm_cust_info"], bronze["crm_prd_info"], bronze["crm_sls_details"], bronze["erp_cust_info"]).collect()}
    assert summary == {"CRM Customer - Invalid Marital Status": 1, "CRM Customer - Invalid Gender": 1,
                       "CRM Product - Invalid Cost": 2, "CRM Sales - Invalid Dates": 3,
                       "ERP Customer - Future Birth Dates": 1}
    inverted = [r.prd_id for r in checks.dq_inverted_intervals(silver_tables(bronze)["crm_prd_info"]).collect()]
    assert inverted == [3]


def test_star_and_flagship(spark, bronze):
    wh = Warehouse(spark, "unused", bronze=bronze)
    dim_c = {r.customer_id: (r.customer_key, r.gender, r.birth_date, r.country) for r in wh.dim_customer.collect()}
    assert dim_c == {101: (1, "Female", D(1980, 2, 29), "Germany"), 102: (2, "Female", None, "United States"),
                     103: (3, "N/A", None, None), 104: (4, "Male", D(2026, 1, 1), "N/A")}
    dim_p = sorted((r.product_key, r.product_id, r.product_number, r.category) for r in wh.dim_product.collect())
    assert dim_p == [(1, 5, "", None), (2, 4, "HL-200", "Accessories"), (3, 6, "MT-300", None),
                     (4, 2, "RD-100", "Bikes"), (5, 7, "SP-400", "Accessories"), (6, 8, "SP-400", "Bikes")]
    keys = {r.order_number: (r.product_key, r.customer_key) for r in wh.fact_sales.collect()}
    assert keys == {"SO1": (4, 1), "SO2": (4, 2), "SO3": (2, 2), "SO4": (2, 3), "SO5": (3, 4), "SO6": (4, 1),
                    "SO7": (None, 1), "SO8": (4, None), "SO9": (4, 1), "SO10": (4, 1), "SO11": (4, 1)}
    flagship = {(r.country, r.category): (r.lines, r.sales) for r in
                gold.sales_summary(wh.sales_flat, ["country", "category"]).collect()}
    assert flagship == {("Germany", "Bikes"): (5, 60), ("Germany", None): (1, 20),
                        ("United States", "Bikes"): (1, 20), ("United States", "Accessories"): (1, 20),
                        ("N/A", None): (1, 20), (None, "Accessories"): (1, 7), (None, "Bikes"): (1, 0)}
