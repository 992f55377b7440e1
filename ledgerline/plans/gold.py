"""Silver to gold: customer and product dimensions, the sales fact, flat rows.

Joins are left outer equi-joins on normalised keys (``key()``): NULL never
matches and repeated keys on the right multiply rows, as the source model
does. Join strategies are left to adaptive execution: a dimension is
broadcast only when its measured shuffle output is below the broadcast
threshold, otherwise the join is a sort-merge join whose skewed partitions
(a reseller customer, a best-selling product) are split at run time.

Surrogate keys are numbered with ``number_rows`` (range partitions plus
offsets), never with a window over the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import key, prefer_master
from ledgerline.operators.sequence import number_rows
from ledgerline.plans.silver import SILVER_CTES_SQL

CUSTOMER_COLUMNS = ["customer_id", "customer_no", "first_name", "last_name", "marital_status",
                    "gender", "created_date", "birth_date", "country"]
PRODUCT_COLUMNS = ["product_id", "category_id", "product_number", "product_name", "cost",
                   "product_line", "start_date", "category", "subcategory", "maintenance"]


def enrich(master: DataFrame, other: DataFrame, left_key: str, right_key: str,
           columns: list[str]) -> DataFrame:
    """Left join ``columns`` of ``other`` onto ``master`` where the normalised keys are equal."""
    right = other.select(key(right_key).alias("_enrich_key"), *columns)
    joined = master.join(right, key(master[left_key]) == right["_enrich_key"], "left")
    return joined.drop("_enrich_key")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension rows before numbering: CRM rows with ERP birth date, gender, country."""
    c = customers.withColumn("_ckey", key("cst_key"))
    d = demographics.select(key("cid").alias("_dkey"), F.col("bdate"), F.col("gen").alias("_erp_gen"))
    loc = locations.select(key("cid").alias("_lkey"), F.col("cntry"))
    joined = (c.join(d, c["_ckey"] == d["_dkey"], "left")
               .join(loc, c["_ckey"] == loc["_lkey"], "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_no"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_master("cst_gendr", "_erp_gen").alias("gender"),
        F.col("cst_create_date").alias("created_date"), F.col("bdate").alias("birth_date"),
        F.col("cntry").alias("country"))


def current_versions(df: DataFrame, end_col: str = "prd_end_dt") -> DataFrame:
    """Rows whose validity interval is still open."""
    return df.where(F.col(end_col).isNull())


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension rows before numbering: current versions with category attributes."""
    current = current_versions(products)
    cats = categories.select(key("id").alias("_catkey"), "cat", "subcat", "maintenance")
    joined = current.join(cats, key(current["cat_id"]) == cats["_catkey"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"), F.col("cat_id").alias("category_id"),
        F.col("prd_key").alias("product_number"), F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").alias("cost"), F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"), F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"), F.col("maintenance"))


def build_dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer rows numbered by id; ties are broken by the remaining columns so a rerun is stable."""
    rows = customer_rows(customers, demographics, locations)
    numbered = number_rows(rows, CUSTOMER_COLUMNS, "customer_key")
    return numbered.select("customer_key", *CUSTOMER_COLUMNS)


def build_dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product rows numbered by normalised product number, start date and id."""
    rows = product_rows(products, categories).withColumn("_sort_number", key("product_number"))
    numbered = number_rows(
        rows, ["_sort_number", "start_date", "product_id", "category", "subcategory", "maintenance"],
        "product_key")
    return numbered.select("product_key", *PRODUCT_COLUMNS)


def lookup_surrogate_key(fact: DataFrame, dim: DataFrame, fact_key, natural_key, surrogate: str,
                         normalise: bool = False) -> DataFrame:
    """Add ``surrogate`` from ``dim`` where the business keys match; unmatched rows get NULL."""
    nat = key(natural_key) if normalise else F.col(natural_key)
    right = dim.select(nat.alias("_lookup_key"), F.col(surrogate))
    left_key = key(fact[fact_key]) if normalise else fact[fact_key]
    return fact.join(right, left_key == right["_lookup_key"], "left").drop("_lookup_key")


def build_fact_sales(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales lines with customer and product surrogate keys (a sale links to the current version)."""
    with_customer = lookup_surrogate_key(sales, dim_customer, "sls_cust_id", "customer_id", "customer_key")
    with_product = lookup_surrogate_key(with_customer, dim_product, "sls_prd_key", "product_number",
                                        "product_key", normalise=True)
    return with_product.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipment_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"), "loaded_at")


FLAT_COLUMNS = ["order_number", "order_date", "shipment_date", "due_date", "sales", "quantity", "price",
                "customer_id", "customer_no", "first_name", "last_name", "gender", "marital_status",
                "birth_date", "country", "product_number", "product_name", "category", "subcategory",
                "product_line", "cost"]


def build_sales_flat(sales: DataFrame, customers: DataFrame, products: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per fact row, from silver sales and the dimension rows.

    A fact row carries the surrogate key of the dimension row it matched, so
    extending it by that key is the same as joining the sale to the matching
    dimension rows directly. Joining on the business keys skips the numbering
    and lets column pruning reach the Parquet scans. ``keep`` names further
    columns to carry along, whichever of the three inputs has them.
    """
    cust = customers.select(
        F.col("customer_id").alias("_cid"), "customer_id", "customer_no", "first_name", "last_name",
        "gender", "marital_status", "birth_date", "country", *[c for c in keep if c in customers.columns])
    prod = products.select(
        key("product_number").alias("_pkey"), "product_number", "product_name", "category",
        "subcategory", "product_line", "cost", *[c for c in keep if c in products.columns])
    joined = (sales.join(cust, sales["sls_cust_id"] == cust["_cid"], "left")
                   .join(prod, key(sales["sls_prd_key"]) == prod["_pkey"], "left"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipment_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"), F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"), *FLAT_COLUMNS[7:], *keep)


def flat_from_star(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The same flat rows built from a stored star (joins on surrogate keys)."""
    c = dim_customer.select(F.col("customer_key").alias("_ck"), *[F.col(x) for x in
                            ["customer_id", "customer_no", "first_name", "last_name", "gender",
                             "marital_status", "birth_date", "country"]])
    p = dim_product.select(F.col("product_key").alias("_pk"), *[F.col(x) for x in
                           ["product_number", "product_name", "category", "subcategory",
                            "product_line", "cost"]])
    joined = (fact.join(c, fact["customer_key"] == c["_ck"], "left")
                  .join(p, fact["product_key"] == p["_pk"], "left"))
    return joined.select(*FLAT_COLUMNS)


def sales_summary(flat: DataFrame, by: list[str]) -> DataFrame:
    """Lines, sales and quantity per group of any dimension attributes."""
    return flat.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("quantity").cast("bigint").alias("quantity"))


# SQL statements of the gold layer (DuckDB dialect), on
# top of the silver statements; used to test the plans.

GOLD_CTES_SQL = SILVER_CTES_SQL + """,
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_no, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
         CASE WHEN upper(rtrim(c.cst_gendr, ' ')) <> 'N/A' THEN c.cst_gendr
              ELSE coalesce(d.gen, 'N/A') END AS gender,
         c.cst_create_date AS created_date, d.bdate AS birth_date, l.cntry AS country
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))),
product_rows AS (
  SELECT p.prd_id AS product_id, p.cat_id AS category_id, p.prd_key AS product_number,
         p.prd_nm AS product_name, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date, k.cat AS category, k.subcat AS subcategory, k.maintenance
  FROM silver_products p
  LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
  WHERE p.prd_end_dt IS NULL),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_no NULLS FIRST,
              first_name NULLS FIRST, last_name NULLS FIRST, marital_status NULLS FIRST,
              gender NULLS FIRST, created_date NULLS FIRST, birth_date NULLS FIRST,
              country NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customer_rows),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY upper(rtrim(product_number, ' ')) NULLS FIRST,
              start_date NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST,
              subcategory NULLS FIRST, maintenance NULLS FIRST) AS BIGINT) AS product_key, *
  FROM product_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipment_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales, s.sls_quantity AS quantity, s.sls_price AS price, s.loaded_at
  FROM silver_sales s
  LEFT JOIN dim_customer c ON s.sls_cust_id = c.customer_id
  LEFT JOIN dim_product p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))),
sales_flat AS (
  SELECT s.sls_ord_num AS order_number, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipment_date, s.sls_due_dt AS due_date, s.sls_sales AS sales,
         s.sls_quantity AS quantity, s.sls_price AS price,
         c.customer_id, c.customer_no, c.first_name, c.last_name, c.gender, c.marital_status,
         c.birth_date, c.country, p.product_number, p.product_name, p.category, p.subcategory,
         p.product_line, p.cost
  FROM silver_sales s
  LEFT JOIN customer_rows c ON s.sls_cust_id = c.customer_id
  LEFT JOIN product_rows p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' ')))"""

DIM_CUSTOMER_SQL = f"WITH {GOLD_CTES_SQL}\nSELECT * FROM dim_customer"
DIM_PRODUCT_SQL = f"WITH {GOLD_CTES_SQL}\nSELECT * FROM dim_product"
FACT_SALES_SQL = f"WITH {GOLD_CTES_SQL}\nSELECT * FROM fact_sales"
SALES_FLAT_SQL = f"WITH {GOLD_CTES_SQL}\nSELECT * FROM sales_flat"
SALES_BY_COUNTRY_CATEGORY_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT country, category, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS sales,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM sales_flat GROUP BY country, category"""
