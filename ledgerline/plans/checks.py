"""Data-quality checks of the raw (bronze) and cleaned (silver) tables.

Each check returns an ordinary DataFrame of the rows or counts it finds; an
empty result means the rule holds. Inputs are bronze tables unless the
argument says silver. Checks over the same table share nothing at run time;
``run_quality_checks`` in ``plans.jobs`` runs them together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions.amounts import line_amount
from ledgerline.functions.dates import as_date_literal, is_eight_digit
from ledgerline.functions.text import code, is_blank, key, strip_id_separators
from ledgerline.operators.profile import (
    distinct_domain,
    duplicate_keys,
    orphans,
    row_count_reconciliation,
    rule_summary,
    value_profile,
    violations,
)
from ledgerline.plans.silver import SILVER_CTES_SQL
from ledgerline.sources.schemas import BRONZE, declared_length

SALES_DATE_FIELDS = [("Order Date", "sls_order_dt"), ("Ship Date", "sls_ship_dt"), ("Due Date", "sls_due_dt")]


# CRM customers.

def dq_marital_profile(customers: DataFrame) -> DataFrame:
    """Raw marital status codes with row counts, most frequent first."""
    return value_profile(customers, "cst_marital_status")


def dq_crm_gender_profile(customers: DataFrame) -> DataFrame:
    """Raw CRM gender codes with row counts, most frequent first."""
    return value_profile(customers, "cst_gendr")


def dq_customer_domain(silver_customers: DataFrame) -> DataFrame:
    """Distinct cleaned (marital status, gender) pairs."""
    return distinct_domain(silver_customers, ["cst_marital_status", "cst_gendr"])


def dq_missing_names(customers: DataFrame) -> DataFrame:
    """Customer rows whose first or last name is NULL or blank."""
    return violations(customers, is_blank("cst_firstname") | is_blank("cst_lastname"),
                      ["cst_id", "cst_firstname", "cst_lastname"])


# CRM products.

def dq_invalid_cost(products: DataFrame) -> DataFrame:
    """Product versions with a negative or missing cost."""
    return violations(products, (F.col("prd_cost") < 0) | F.col("prd_cost").isNull(),
                      ["prd_id", "prd_key", "prd_cost"])


def dq_product_line_profile(products: DataFrame) -> DataFrame:
    """Raw product line codes with row counts, most frequent first."""
    return value_profile(products, "prd_line")


def dq_product_line_domain(silver_products: DataFrame) -> DataFrame:
    """Distinct decoded product lines."""
    return distinct_domain(silver_products, ["prd_line"])


def dq_inverted_intervals(silver_products: DataFrame) -> DataFrame:
    """Cleaned product versions that start after they end (tied start dates)."""
    return violations(silver_products, F.col("prd_start_dt") > F.col("prd_end_dt"),
                      ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"])


def dq_short_product_keys(products: DataFrame) -> DataFrame:
    """Raw product keys too short to hold a category id and a product number."""
    length = F.length(F.rtrim("prd_key"))
    return violations(products, length < 7, [
        "prd_key", length.cast("int").alias("key_length"),
        F.lit("Invalid: Too short").alias("validation_status")])


# CRM sales.

def _malformed(c: str):
    return F.col(c).isNotNull() & ~is_eight_digit(c)


def dq_malformed_dates(sales: DataFrame) -> DataFrame:
    """Row counts per date triple where a sales date is not a positive eight-digit number."""
    bad = _malformed("sls_order_dt") | _malformed("sls_ship_dt") | _malformed("sls_due_dt")
    return (sales.where(bad).groupBy("sls_order_dt", "sls_ship_dt", "sls_due_dt")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("record_count")))


def dq_dates_out_of_range(sales: DataFrame, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Values outside [lo, hi] per date column, from one scan of the sales table."""
    stack_args = ", ".join(f"'{label}', {c}" for label, c in SALES_DATE_FIELDS)
    long = sales.selectExpr(f"stack(3, {stack_args}) AS (date_field, sls_order_dt)")
    out = long.where(F.col("sls_order_dt").isNotNull() & (
        (F.col("sls_order_dt") < lo) | (F.col("sls_order_dt") > hi)))
    return out.groupBy("date_field", "sls_order_dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("invalid_count"))


def dq_sales_inconsistencies(sales: DataFrame) -> DataFrame:
    """Sales lines with a missing, non-positive or inconsistent measure, first issue named."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    calculated = line_amount(q, p)
    issue = (F.when(s.cast("bigint") != calculated, "Calculation mismatch")
              .when(q.isNull(), "Missing quantity")
              .when(p.isNull(), "Missing price")
              .when(s.isNull(), "Missing sales")
              .when(q <= 0, "Invalid quantity")
              .when(p <= 0, "Invalid price"))
    labelled = sales.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                            calculated.alias("calculated_sales"), issue.alias("issue_type"))
    return labelled.where(F.col("issue_type").isNotNull())


def dq_zero_division_risk(sales: DataFrame) -> DataFrame:
    """Sales lines whose price would be derived by dividing by a zero quantity."""
    p = F.col("sls_price")
    return violations(sales, (F.col("sls_quantity") == 0) & (p.isNull() | (p <= 0)),
                      ["sls_ord_num", "sls_quantity", "sls_price", "sls_sales"])


# ERP customers and locations.

def dq_prefixed_ids(demographics: DataFrame) -> DataFrame:
    """Distinct ERP customer ids carrying the NAS prefix."""
    prefixed = demographics.where(F.upper("cid").startswith("NAS")).select("cid")
    raw = prefixed.distinct()
    return raw.groupBy(key("cid").alias("_k")).agg(F.min("cid").alias("cid")).select(
        "cid", F.lit("Has NAS prefix").alias("prefix_status"))


def dq_future_birthdates(demographics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP customer rows born after ``as_of``."""
    return violations(demographics, F.col("bdate") > as_date_literal(as_of), ["cid", "bdate"])


def dq_erp_gender_profile(demographics: DataFrame) -> DataFrame:
    """Raw ERP gender values with row counts, most frequent first."""
    return value_profile(demographics, "gen")


def dq_hyphenated_ids(locations: DataFrame) -> DataFrame:
    """ERP location ids containing hyphens, beside their cleaned form."""
    return violations(locations, F.col("cid").contains("-"),
                      ["cid", strip_id_separators("cid").alias("cleaned_cid")])


def dq_country_profile(locations: DataFrame) -> DataFrame:
    """Raw country values with row counts, most frequent first."""
    return value_profile(locations, "cntry")


def dq_missing_country(locations: DataFrame) -> DataFrame:
    """ERP location rows without a usable country."""
    return violations(locations, is_blank("cntry"), ["cid", "cntry"])


# ERP categories.

def dq_layer_row_counts(categories: DataFrame, silver_categories: DataFrame) -> DataFrame:
    """Category row counts in bronze and silver."""
    return row_count_reconciliation([("Bronze", categories), ("Silver", silver_categories)])


def dq_missing_category(categories: DataFrame) -> DataFrame:
    """Category rows with a missing category, subcategory or maintenance flag."""
    return violations(categories, F.col("cat").isNull() | F.col("subcat").isNull()
                      | F.col("maintenance").isNull(), ["id", "cat", "subcat", "maintenance"])


# Summary.

def dq_issue_summary(customers: DataFrame, products: DataFrame, sales: DataFrame,
                     demographics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five headline issue counts; NULL codes are not counted, NULL costs are."""
    bad_date = F.lit(False)
    for _, c in SALES_DATE_FIELDS:
        bad_date = bad_date | _malformed(c)
    return rule_summary([
        (customers, {
            "CRM Customer - Invalid Marital Status": ~code("cst_marital_status").isin("M", "S"),
            "CRM Customer - Invalid Gender": ~code("cst_gendr").isin("F", "FEMALE", "M", "MALE"),
        }),
        (products, {"CRM Product - Invalid Cost": (F.col("prd_cost") < 0) | F.col("prd_cost").isNull()}),
        (sales, {"CRM Sales - Invalid Dates": bad_date}),
        (demographics, {"ERP Customer - Future Birth Dates": F.col("bdate") > as_date_literal(as_of)}),
    ])


# Integrity checks of keys and lengths.

def dq_duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeat, with row and distinct-row counts."""
    return duplicate_keys(customers.select(*BRONZE["crm_cust_info"].fieldNames()), ["cst_id"]).select(
        "cst_id", "row_count", "distinct_rows")


def dq_duplicate_product_numbers(silver_products: DataFrame) -> DataFrame:
    """Product numbers held by two or more current versions."""
    current = silver_products.where(F.col("prd_end_dt").isNull())
    grouped = current.groupBy(key("prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).cast("bigint").alias("current_rows"),
        F.count_distinct("cat_id").cast("bigint").alias("categories"))
    return grouped.where(F.col("current_rows") >= 2)


def dq_orphan_sales_customers(silver_sales: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Cleaned sales lines whose customer id matches no customer."""
    found = orphans(silver_sales, customer_rows, silver_sales["sls_cust_id"], F.col("customer_id"))
    return found.select("sls_ord_num", "sls_cust_id", "sls_prd_key", "sls_order_dt", "sls_sales")


def dq_orphan_sales_products(silver_sales: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Cleaned sales lines whose product matches no current product."""
    found = orphans(silver_sales, product_rows, key(silver_sales["sls_prd_key"]), key("product_number"))
    return found.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales")


def dq_unmatched_categories(silver_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product category ids with no row in the category master."""
    ids = categories.select(key("id").alias("_id")).distinct()
    p = silver_products.select(key("cat_id").alias("_k"), "cat_id")
    unmatched = p.join(ids, p["_k"] == ids["_id"], "left_anti")
    per_raw = unmatched.groupBy("_k", "cat_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_raw.groupBy("_k").agg(
        F.min("cat_id").alias("cat_id"), F.sum("_n").cast("bigint").alias("product_rows")).drop("_k")


def dq_customers_without_demographics(silver_customers: DataFrame, silver_demographics: DataFrame,
                                      silver_locations: DataFrame) -> DataFrame:
    """Customers lacking an ERP demographics row or location row."""
    d = silver_demographics.select(key("cid").alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
    loc = silver_locations.select(key("cid").alias("_lk")).where(F.col("_lk").isNotNull()).distinct()
    c = silver_customers.withColumn("_ck", key("cst_key"))
    joined = (c.join(d, c["_ck"] == d["_dk"], "left").join(loc, c["_ck"] == loc["_lk"], "left"))
    out = joined.select("cst_id", "cst_key", F.col("_dk").isNull().alias("missing_demographics"),
                        F.col("_lk").isNull().alias("missing_location"))
    return out.where(F.col("missing_demographics") | F.col("missing_location"))


def dq_overlong_values(bronze: dict[str, DataFrame]) -> DataFrame:
    """Stored text longer than its declared length, per table and column (one scan per table)."""
    parts = []
    for table, schema in BRONZE.items():
        texts = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
        if not texts:
            continue
        aggs = []
        for c in texts:
            aggs += [F.count_if(F.length(c) > declared_length(c)).alias(f"{c}__n"),
                     F.max(F.length(c)).alias(f"{c}__max")]
        counts = bronze[table].agg(*aggs)
        stack_args = ", ".join(f"'{c}', {c}__n, {c}__max" for c in texts)
        parts.append(counts.selectExpr(
            f"stack({len(texts)}, {stack_args}) AS (column_name, overlong_count, max_length)")
            .select(F.lit(table).alias("table_name"), "column_name", "overlong_count", "max_length"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("overlong_count") > 0).select(
        "table_name", "column_name", F.col("overlong_count").cast("bigint").alias("overlong_count"),
        F.col("max_length").cast("int").alias("max_length"))


QUALITY_CHECKS = (
    "dq_marital_profile", "dq_crm_gender_profile", "dq_customer_domain", "dq_missing_names",
    "dq_invalid_cost", "dq_product_line_profile", "dq_product_line_domain", "dq_inverted_intervals",
    "dq_short_product_keys", "dq_malformed_dates", "dq_dates_out_of_range", "dq_sales_inconsistencies",
    "dq_zero_division_risk", "dq_prefixed_ids", "dq_future_birthdates", "dq_erp_gender_profile",
    "dq_hyphenated_ids", "dq_country_profile", "dq_missing_country", "dq_layer_row_counts",
    "dq_missing_category", "dq_issue_summary",
)


def quality_checks(bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                   as_of=DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """The 22 checks of the raw and cleaned tables as builders sharing one ``as_of``.

    Builders keep a single check from paying for the plans of the others
    (silver products, for instance, is materialised once it is built).
    """
    b, s = bronze, silver
    return {
        "dq_marital_profile": lambda: dq_marital_profile(b["crm_cust_info"]),
        "dq_crm_gender_profile": lambda: dq_crm_gender_profile(b["crm_cust_info"]),
        "dq_customer_domain": lambda: dq_customer_domain(s["crm_cust_info"]),
        "dq_missing_names": lambda: dq_missing_names(b["crm_cust_info"]),
        "dq_invalid_cost": lambda: dq_invalid_cost(b["crm_prd_info"]),
        "dq_product_line_profile": lambda: dq_product_line_profile(b["crm_prd_info"]),
        "dq_product_line_domain": lambda: dq_product_line_domain(s["crm_prd_info"]),
        "dq_inverted_intervals": lambda: dq_inverted_intervals(s["crm_prd_info"]),
        "dq_short_product_keys": lambda: dq_short_product_keys(b["crm_prd_info"]),
        "dq_malformed_dates": lambda: dq_malformed_dates(b["crm_sls_details"]),
        "dq_dates_out_of_range": lambda: dq_dates_out_of_range(b["crm_sls_details"]),
        "dq_sales_inconsistencies": lambda: dq_sales_inconsistencies(b["crm_sls_details"]),
        "dq_zero_division_risk": lambda: dq_zero_division_risk(b["crm_sls_details"]),
        "dq_prefixed_ids": lambda: dq_prefixed_ids(b["erp_cust_info"]),
        "dq_future_birthdates": lambda: dq_future_birthdates(b["erp_cust_info"], as_of),
        "dq_erp_gender_profile": lambda: dq_erp_gender_profile(b["erp_cust_info"]),
        "dq_hyphenated_ids": lambda: dq_hyphenated_ids(b["erp_cust_loc"]),
        "dq_country_profile": lambda: dq_country_profile(b["erp_cust_loc"]),
        "dq_missing_country": lambda: dq_missing_country(b["erp_cust_loc"]),
        "dq_layer_row_counts": lambda: dq_layer_row_counts(b["erp_prd_cat"], s["erp_prd_cat"]),
        "dq_missing_category": lambda: dq_missing_category(b["erp_prd_cat"]),
        "dq_issue_summary": lambda: dq_issue_summary(b["crm_cust_info"], b["crm_prd_info"],
                                                     b["crm_sls_details"], b["erp_cust_info"], as_of),
    }


# SQL statements of the checks (DuckDB dialect), over the
# bronze tables registered as views; as_of is the library default.

def _profile_sql(table: str, column: str) -> str:
    return (f"SELECT min({column}) AS {column}, CAST(count(*) AS BIGINT) AS record_count\n"
            f"FROM {table} GROUP BY upper(rtrim({column}, ' '))")


DQ_MARITAL_PROFILE_SQL = _profile_sql("crm_cust_info", "cst_marital_status")
DQ_CRM_GENDER_PROFILE_SQL = _profile_sql("crm_cust_info", "cst_gendr")
DQ_PRODUCT_LINE_PROFILE_SQL = _profile_sql("crm_prd_info", "prd_line")
DQ_ERP_GENDER_PROFILE_SQL = _profile_sql("erp_cust_info", "gen")
DQ_COUNTRY_PROFILE_SQL = _profile_sql("erp_cust_loc", "cntry")

DQ_CUSTOMER_DOMAIN_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT DISTINCT cst_marital_status, cst_gendr FROM silver_customers"""

DQ_MISSING_NAMES_SQL = """SELECT cst_id, cst_firstname, cst_lastname FROM crm_cust_info
WHERE cst_firstname IS NULL OR trim(cst_firstname, ' ') = ''
   OR cst_lastname IS NULL OR trim(cst_lastname, ' ') = ''"""

DQ_INVALID_COST_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"

DQ_PRODUCT_LINE_DOMAIN_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT DISTINCT prd_line FROM silver_products"""

DQ_INVERTED_INTERVALS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_start_dt > prd_end_dt"""

DQ_SHORT_PRODUCT_KEYS_SQL = """SELECT prd_key, CAST(length(rtrim(prd_key, ' ')) AS INTEGER) AS key_length,
       'Invalid: Too short' AS validation_status
FROM crm_prd_info WHERE length(rtrim(prd_key, ' ')) < 7"""

DQ_MALFORMED_DATES_SQL = """SELECT sls_order_dt, sls_ship_dt, sls_due_dt, CAST(count(*) AS BIGINT) AS record_count
FROM crm_sls_details
WHERE (sls_order_dt IS NOT NULL AND NOT sls_order_dt BETWEEN 10000000 AND 99999999)
   OR (sls_ship_dt IS NOT NULL AND NOT sls_ship_dt BETWEEN 10000000 AND 99999999)
   OR (sls_due_dt IS NOT NULL AND NOT sls_due_dt BETWEEN 10000000 AND 99999999)
GROUP BY sls_order_dt, sls_ship_dt, sls_due_dt"""

DQ_DATES_OUT_OF_RANGE_SQL = """SELECT date_field, sls_order_dt, CAST(count(*) AS BIGINT) AS invalid_count FROM (
  SELECT 'Order Date' AS date_field, sls_order_dt FROM crm_sls_details
  UNION ALL SELECT 'Ship Date', sls_ship_dt FROM crm_sls_details
  UNION ALL SELECT 'Due Date', sls_due_dt FROM crm_sls_details)
WHERE sls_order_dt < 19000101 OR sls_order_dt > 20500101
GROUP BY date_field, sls_order_dt"""

DQ_SALES_INCONSISTENCIES_SQL = """SELECT * FROM (
  SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
         CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT) AS calculated_sales,
         CASE WHEN sls_sales <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT) THEN 'Calculation mismatch'
              WHEN sls_quantity IS NULL THEN 'Missing quantity'
              WHEN sls_price IS NULL THEN 'Missing price'
              WHEN sls_sales IS NULL THEN 'Missing sales'
              WHEN sls_quantity <= 0 THEN 'Invalid quantity'
              WHEN sls_price <= 0 THEN 'Invalid price' END AS issue_type
  FROM crm_sls_details) WHERE issue_type IS NOT NULL"""

DQ_ZERO_DIVISION_RISK_SQL = """SELECT sls_ord_num, sls_quantity, sls_price, sls_sales FROM crm_sls_details
WHERE sls_quantity = 0 AND (sls_price IS NULL OR sls_price <= 0)"""

DQ_PREFIXED_IDS_SQL = """SELECT min(cid) AS cid, 'Has NAS prefix' AS prefix_status FROM erp_cust_info
WHERE upper(cid) LIKE 'NAS%' GROUP BY upper(rtrim(cid, ' '))"""

DQ_FUTURE_BIRTHDATES_SQL = "SELECT cid, bdate FROM erp_cust_info WHERE bdate > DATE '2026-01-01'"

DQ_HYPHENATED_IDS_SQL = "SELECT cid, replace(cid, '-', '') AS cleaned_cid FROM erp_cust_loc WHERE cid LIKE '%-%'"

DQ_MISSING_COUNTRY_SQL = "SELECT cid, cntry FROM erp_cust_loc WHERE cntry IS NULL OR trim(cntry, ' ') = ''"

DQ_LAYER_ROW_COUNTS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT 'Bronze' AS source_layer, CAST(count(*) AS BIGINT) AS record_count FROM erp_prd_cat
UNION ALL SELECT 'Silver', CAST(count(*) AS BIGINT) FROM silver_categories"""

DQ_MISSING_CATEGORY_SQL = """SELECT id, cat, subcat, maintenance FROM erp_prd_cat
WHERE cat IS NULL OR subcat IS NULL OR maintenance IS NULL"""

DQ_ISSUE_SUMMARY_SQL = """SELECT 'CRM Customer - Invalid Marital Status' AS check_type,
       CAST(count(*) FILTER (WHERE upper(trim(cst_marital_status, ' ')) NOT IN ('M', 'S')) AS BIGINT) AS issue_count
FROM crm_cust_info
UNION ALL SELECT 'CRM Customer - Invalid Gender',
       CAST(count(*) FILTER (WHERE upper(trim(cst_gendr, ' ')) NOT IN ('F', 'FEMALE', 'M', 'MALE')) AS BIGINT)
FROM crm_cust_info
UNION ALL SELECT 'CRM Product - Invalid Cost',
       CAST(count(*) FILTER (WHERE prd_cost < 0 OR prd_cost IS NULL) AS BIGINT) FROM crm_prd_info
UNION ALL SELECT 'CRM Sales - Invalid Dates',
       CAST(count(*) FILTER (WHERE (sls_order_dt IS NOT NULL AND NOT sls_order_dt BETWEEN 10000000 AND 99999999)
                             OR (sls_ship_dt IS NOT NULL AND NOT sls_ship_dt BETWEEN 10000000 AND 99999999)
                             OR (sls_due_dt IS NOT NULL AND NOT sls_due_dt BETWEEN 10000000 AND 99999999)) AS BIGINT)
FROM crm_sls_details
UNION ALL SELECT 'ERP Customer - Future Birth Dates',
       CAST(count(*) FILTER (WHERE bdate > DATE '2026-01-01') AS BIGINT) FROM erp_cust_info"""

DQ_DUPLICATE_CUSTOMER_IDS_SQL = """SELECT cst_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gendr, cst_create_date,
             count(*) AS n
      FROM crm_cust_info GROUP BY ALL)
GROUP BY cst_id HAVING sum(n) > 1 OR cst_id IS NULL"""

DQ_DUPLICATE_PRODUCT_NUMBERS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT upper(rtrim(prd_key, ' ')) AS product_number, CAST(count(*) AS BIGINT) AS current_rows,
       CAST(count(DISTINCT cat_id) AS BIGINT) AS categories
FROM silver_products WHERE prd_end_dt IS NULL
GROUP BY upper(rtrim(prd_key, ' ')) HAVING count(*) >= 2"""

DQ_UNMATCHED_CATEGORIES_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT min(cat_id) AS cat_id, CAST(count(*) AS BIGINT) AS product_rows FROM silver_products
WHERE upper(rtrim(cat_id, ' ')) NOT IN (SELECT upper(rtrim(id, ' ')) FROM erp_prd_cat WHERE id IS NOT NULL)
GROUP BY upper(rtrim(cat_id, ' '))"""

DQ_CUSTOMERS_WITHOUT_DEMOGRAPHICS_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT * FROM (
  SELECT cst_id, cst_key,
         NOT EXISTS (SELECT 1 FROM silver_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS missing_demographics,
         NOT EXISTS (SELECT 1 FROM silver_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS missing_location
  FROM silver_customers c)
WHERE missing_demographics OR missing_location"""


def _overlong_sql() -> str:
    parts = []
    for table, schema in BRONZE.items():
        for f in schema.fields:
            if f.dataType.simpleString() != "string":
                continue
            limit = declared_length(f.name)
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE length({f.name}) > {limit}) AS BIGINT) AS overlong_count, "
                f"CAST(max(length({f.name})) AS INTEGER) AS max_length FROM {table}")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE overlong_count > 0"


DQ_OVERLONG_VALUES_SQL = _overlong_sql()


def dq_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are NULL or repeat, with their row counts and distinct full rows."""
    return duplicate_keys(df, keys)


def dq_orphan_facts(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None,
                    normalise: bool = False) -> DataFrame:
    """Fact rows whose key matches no dimension row (a NULL key never matches)."""
    dim_key = dim_key or fact_key
    left = key(fact[fact_key]) if normalise else fact[fact_key]
    right = key(dim_key) if normalise else F.col(dim_key)
    return orphans(fact, dim, left, right)


def product_validity_overlaps(products: DataFrame) -> DataFrame:
    """Product versions whose validity, as sent, overlaps earlier versions of the product or leaves a gap after them.

    Last days are inclusive, a NULL end is open and an end before the start
    covers no day. ``covered_until`` is the last day that earlier versions
    cover, NULL if one of them is open; ``days`` is NULL for an endless overlap.
    """
    last = F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), F.date_sub("prd_start_dt", 1)).otherwise(F.col("prd_end_dt"))
    in_order = Window.partitionBy("product_key").orderBy("prd_start_dt", "prd_id", "prd_end_dt")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    versions = (products.where("prd_start_dt is not null").withColumn("product_key", key("prd_key")).withColumn("_last", last)
                .withColumn("_number", F.row_number().over(in_order))
                .withColumn("covered_until", F.when(~F.bool_or(F.col("_last").isNull()).over(earlier), F.max("_last").over(earlier))))
    missing = F.date_diff("prd_start_dt", "covered_until") - 1
    shared = F.date_diff(F.least("_last", "covered_until"), "prd_start_dt") + 1
    issue = F.when(missing > 0, "gap").when(shared.isNull() | (shared > 0), "overlap")
    return versions.where("_number > 1").withColumn("issue", issue).where("issue is not null").select(
        "prd_id", "product_key", "prd_start_dt", "prd_end_dt", "covered_until", "issue",
        F.when(F.col("issue") == "gap", missing).otherwise(shared).alias("days"))


def dq_source_end_dates(products: DataFrame) -> DataFrame:
    """Product versions whose source end date disagrees with the rebuilt one, and how.

    Versions of a raw key (ignoring case and trailing spaces) are ordered by
    start date (NULL first), then id; the rebuilt end is the day before the
    next version starts. ``issue`` is 'overlap' (source end on or after the
    next start), 'gap' (source end more than a day before it), 'open but
    superseded' (no source end although a later version exists) or 'closed
    but current' (a source end on the last version).
    """
    from ledgerline.operators.sequence import ordered_scan
    versions = products.select("prd_id", key("prd_key").alias("product_key"), "prd_start_dt",
                               F.col("prd_end_dt").alias("source_end_dt"))
    scanned = ordered_scan(versions, ["product_key"], ["prd_start_dt", "prd_id"],
                           lead={"_next_id": "prd_id", "_next_start": "prd_start_dt"}, few_rows_per_key=True)
    rebuilt = F.date_sub("_next_start", 1)
    last = F.col("_next_id").isNull()
    src = F.col("source_end_dt")
    issue = (F.when(~last & src.isNull(), "open but superseded")
              .when(last & src.isNotNull(), "closed but current")
              .when(~last & (src >= F.col("_next_start")), "overlap")
              .when(~last & (src < rebuilt), "gap"))
    out = scanned.select("prd_id", "product_key", "prd_start_dt", "source_end_dt",
                         rebuilt.alias("rebuilt_end_dt"), issue.alias("issue"))
    return out.where(F.col("issue").isNotNull())


DQ_SOURCE_END_DATES_SQL = """SELECT * FROM (
  SELECT prd_id, product_key, prd_start_dt, source_end_dt, CAST(next_start - 1 AS DATE) AS rebuilt_end_dt,
         CASE WHEN next_id IS NOT NULL AND source_end_dt IS NULL THEN 'open but superseded'
              WHEN next_id IS NULL AND source_end_dt IS NOT NULL THEN 'closed but current'
              WHEN next_id IS NOT NULL AND source_end_dt >= next_start THEN 'overlap'
              WHEN next_id IS NOT NULL AND source_end_dt < next_start - 1 THEN 'gap' END AS issue
  FROM (SELECT prd_id, upper(rtrim(prd_key, ' ')) AS product_key, prd_start_dt, prd_end_dt AS source_end_dt,
               lead(prd_id) OVER w AS next_id, lead(prd_start_dt) OVER w AS next_start
        FROM crm_prd_info
        WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id)))
WHERE issue IS NOT NULL"""
