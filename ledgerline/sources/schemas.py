"""Declared schemas of the bronze, silver and gold tables.

Bronze tables keep the source layouts (field order of the CSV feeds); text
columns carry a declared maximum length that Spark does not enforce, so the
lengths are kept beside the schemas and checked explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gendr", S), ("cst_create_date", D)),
    "crm_prd_info": _struct(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D)),
    "crm_sls_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I)),
    "erp_cust_info": _struct(("cid", S), ("bdate", D), ("gen", S)),
    "erp_cust_loc": _struct(("cid", S), ("cntry", S)),
    "erp_prd_cat": _struct(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

BRONZE_TABLES = tuple(BRONZE)

# Declared text lengths of the source layouts: 30 for these codes, 50 for all other text.
SHORT_TEXT_COLUMNS = {"cst_marital_status", "cst_gendr", "prd_line", "gen"}
SHORT_TEXT_LENGTH = 30
TEXT_LENGTH = 50


def declared_length(column: str) -> int:
    return SHORT_TEXT_LENGTH if column in SHORT_TEXT_COLUMNS else TEXT_LENGTH


# Feed name (file name without folders, date suffix and .csv) -> bronze table.
FEED_TABLES = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sls_details",
    "CUST_AZ12": "erp_cust_info",
    "LOC_A101": "erp_cust_loc",
    "PX_CAT_G1V2": "erp_prd_cat",
}

SILVER = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gendr", S), ("cst_create_date", D), ("loaded_at", TS)),
    "crm_prd_info": _struct(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), ("loaded_at", TS)),
    "crm_sls_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", L), ("sls_quantity", I),
        ("sls_price", L), ("loaded_at", TS)),
    "erp_cust_info": _struct(("cid", S), ("bdate", D), ("gen", S), ("loaded_at", TS)),
    "erp_cust_loc": _struct(("cid", S), ("cntry", S), ("loaded_at", TS)),
    "erp_prd_cat": _struct(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("loaded_at", TS)),
}

GOLD = {
    "dim_customer": _struct(
        ("customer_key", L), ("customer_id", L), ("customer_no", S), ("first_name", S),
        ("last_name", S), ("marital_status", S), ("gender", S), ("created_date", D),
        ("birth_date", D), ("country", S)),
    "dim_product": _struct(
        ("product_key", L), ("product_id", L), ("category_id", S), ("product_number", S),
        ("product_name", S), ("cost", I), ("product_line", S), ("start_date", D),
        ("category", S), ("subcategory", S), ("maintenance", S)),
    "fact_sales": _struct(
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("shipment_date", D), ("due_date", D), ("sales", L), ("quantity", I), ("price", L),
        ("loaded_at", TS)),
}

FEED_FILES = _struct(("file_name", S), ("received_at", TS), ("line_no", L), ("line", S))
