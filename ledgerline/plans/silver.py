"""Bronze to silver: one cleansing transform per source table.

Every transform keeps every input row (no filter, no deduplication), is a
single ``select`` so that each rule reads the raw columns, and takes the load
timestamp and the as-of date as parameters instead of reading the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF, DEFAULT_RUN_AT
from ledgerline.functions.amounts import default_cost, derive_price, repair_sales
from ledgerline.functions.dates import as_timestamp_literal, null_future_date, parse_int_date
from ledgerline.functions.text import (
    decode_gender,
    decode_marital_status,
    decode_product_line,
    key,
    split_product_key,
    standardize_country,
    strip_id_prefix,
    strip_id_separators,
    trim_names,
)
from ledgerline.operators.sequence import close_intervals
from ledgerline.sources.schemas import BRONZE_TABLES


def stamp_load_time(df: DataFrame, run_at: str | dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Add the run's load timestamp to every row."""
    return df.withColumn("loaded_at", as_timestamp_literal(run_at))


def clean_customers(df: DataFrame, run_at=DEFAULT_RUN_AT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim names, decode marital status and gender; ids, key and creation date unchanged.

    ``keep`` names extra input columns passed through unchanged.
    """
    return df.select(
        F.col("cst_id"), F.col("cst_key"),
        trim_names("cst_firstname").alias("cst_firstname"),
        trim_names("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_gender("cst_gendr").alias("cst_gendr"),
        F.col("cst_create_date"),
        as_timestamp_literal(run_at).alias("loaded_at"), *keep)


def clean_products(df: DataFrame, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """Split the raw key, default the cost, decode the line and rebuild validity end dates.

    The end date of a version is the day before the next version of the same
    raw key starts (keys compared ignoring case and trailing spaces); the
    source's end date is not used.
    """
    cat_id, number = split_product_key("prd_key")
    prepared = df.select(
        F.col("prd_id"), cat_id.alias("cat_id"), number.alias("_number"), F.col("prd_nm"),
        default_cost("prd_cost").cast("int").alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        F.col("prd_start_dt"), key("prd_key").alias("_raw_key"))
    closed = close_intervals(prepared, "_raw_key", "prd_start_dt", "prd_id", "prd_end_dt")
    return closed.select(
        "prd_id", "cat_id", F.col("_number").alias("prd_key"), "prd_nm", "prd_cost", "prd_line",
        "prd_start_dt", "prd_end_dt", as_timestamp_literal(run_at).alias("loaded_at"))


def clean_sales(df: DataFrame, run_at=DEFAULT_RUN_AT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the integer dates, repair the amount and derive missing prices from raw values.

    ``keep`` names extra input columns passed through unchanged.
    """
    return df.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        derive_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        as_timestamp_literal(run_at).alias("loaded_at"), *keep)


def clean_demographics(df: DataFrame, as_of=DEFAULT_AS_OF, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """Strip the NAS prefix, blank out birth dates after ``as_of``, decode gender."""
    return df.select(
        strip_id_prefix("cid").alias("cid"),
        null_future_date("bdate", as_of).alias("bdate"),
        decode_gender("gen").alias("gen"),
        as_timestamp_literal(run_at).alias("loaded_at"))


def clean_locations(df: DataFrame, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """Remove hyphens from ids and standardise country codes and blanks."""
    return df.select(
        strip_id_separators("cid").alias("cid"),
        standardize_country("cntry").alias("cntry"),
        as_timestamp_literal(run_at).alias("loaded_at"))


def clean_categories(df: DataFrame, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """Copy the category master unchanged."""
    return df.select("id", "cat", "subcat", "maintenance",
                     as_timestamp_literal(run_at).alias("loaded_at"))


def silver_tables(bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                  run_at=DEFAULT_RUN_AT) -> dict[str, DataFrame]:
    """All six silver tables, named as their bronze tables."""
    silver = LazySilver(bronze, as_of, run_at)
    return {name: silver[name] for name in BRONZE_TABLES}


class LazySilver(dict):
    """Silver tables built on first use, so a job pays only for the tables it reads."""

    def __init__(self, bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF, run_at=DEFAULT_RUN_AT):
        super().__init__()
        self._bronze, self._as_of, self._run_at = bronze, as_of, run_at

    def __missing__(self, name: str) -> DataFrame:
        b = self._bronze
        builders = {
            "crm_cust_info": lambda: clean_customers(b["crm_cust_info"], self._run_at),
            "crm_prd_info": lambda: clean_products(b["crm_prd_info"], self._run_at),
            "crm_sls_details": lambda: clean_sales(b["crm_sls_details"], self._run_at),
            "erp_cust_info": lambda: clean_demographics(b["erp_cust_info"], self._as_of, self._run_at),
            "erp_cust_loc": lambda: clean_locations(b["erp_cust_loc"], self._run_at),
            "erp_prd_cat": lambda: clean_categories(b["erp_prd_cat"], self._run_at),
        }
        value = builders[name]()
        self[name] = value
        return value


# SQL statements of the silver rules (DuckDB dialect),
# over the bronze tables registered as views under their own names. They fix
# run_at and as_of to the library defaults and are used to test the plans.

SILVER_CTES_SQL = """
silver_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
              ELSE 'N/A' END AS cst_marital_status,
         CASE WHEN upper(trim(cst_gendr, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(cst_gendr, ' ')) IN ('M', 'MALE') THEN 'Male'
              ELSE 'N/A' END AS cst_gendr,
         cst_create_date,
         TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
  FROM crm_cust_info),
silver_products AS (
  SELECT prd_id,
         substring(prd_key, 1, 5) AS cat_id,
         substring(prd_key, 7) AS prd_key,
         prd_nm,
         CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
         prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                                       ORDER BY prd_start_dt NULLS FIRST, prd_id) - 1 AS DATE) AS prd_end_dt,
         TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
  FROM crm_prd_info),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CASE WHEN CAST(sls_sales AS BIGINT) IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              ELSE CAST(sls_sales AS BIGINT) END AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
              ELSE CAST(sls_price AS BIGINT) END AS sls_price,
         TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
  FROM crm_sls_details),
silver_demographics AS (
  SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
              ELSE 'N/A' END AS gen,
         TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
  FROM erp_cust_info),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
              ELSE cntry END AS cntry,
         TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
  FROM erp_cust_loc),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS loaded_at
  FROM erp_prd_cat)"""

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CTES_SQL}\nSELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_CTES_SQL}\nSELECT * FROM silver_products"
SILVER_SALES_SQL = f"WITH {SILVER_CTES_SQL}\nSELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = f"WITH {SILVER_CTES_SQL}\nSELECT * FROM silver_demographics"
SILVER_LOCATIONS_SQL = f"WITH {SILVER_CTES_SQL}\nSELECT * FROM silver_locations"
SILVER_CATEGORIES_SQL = f"WITH {SILVER_CTES_SQL}\nSELECT * FROM silver_categories"
