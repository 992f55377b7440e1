"""Sales reports over the flat gold rows and the cleaned sales lines.

Every report is a grouped aggregation (partial aggregation before the
shuffle, so a hot customer or product costs no more than a cold one) or a
scan-based rank from ``operators``; none sorts a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF
from ledgerline.functions.dates import (
    as_date_literal,
    month_start,
    months_between_starts,
    whole_years_between,
)
from ledgerline.functions.text import decode_gender, decode_marital_status, key, trim_names
from ledgerline.operators.ranking import competition_rank, rank_table, top_k_with_ties
from ledgerline.operators.sequence import ordered_scan
from ledgerline.session import reliable_checkpoint


def _sum(c: str, alias: str, zero_when_empty: bool = False):
    total = F.sum(c).cast("bigint")
    return (F.coalesce(total, F.lit(0).cast("bigint")) if zero_when_empty else total).alias(alias)


def _lines():
    return F.count(F.lit(1)).cast("bigint").alias("lines")


def monthly_sales_trend(flat: DataFrame) -> DataFrame:
    """Lines, orders, distinct customers, sales and quantity per order month (NULL dates form one group)."""
    return flat.groupBy(month_start("order_date").alias("order_month")).agg(
        _lines(), F.count_distinct("order_number").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        _sum("sales", "sales"), _sum("quantity", "quantity"))


def category_sales_by_year(flat: DataFrame, years=(2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """Sales per category with one column per order year and a total (one pass, no pivot job)."""
    year = F.year("order_date")
    per_year = [F.sum(F.when(year == y, F.col("sales"))).cast("bigint").alias(f"sales_{y}") for y in years]
    return flat.groupBy("category").agg(*per_year, _sum("sales", "total_sales"))


def sales_rollup_country_category(flat: DataFrame) -> DataFrame:
    """Detail, per-country subtotal and grand-total rows; ``level`` tells rolled-up NULLs apart."""
    rolled = flat.rollup("country", "category").agg(
        _lines(), _sum("sales", "sales"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "category", "lines", "sales")


def top_customers_by_sales(flat: DataFrame, k: int = 100) -> DataFrame:
    """Customers ranked by total sales; every customer ranked within ``k``, ties included."""
    per_customer = flat.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _sum("sales", "total_sales", zero_when_empty=True),
        F.count_distinct("order_number").cast("bigint").alias("orders"), _lines())
    top = top_k_with_ties(per_customer, "total_sales", k, "sales_rank")
    return top.select("customer_id", "total_sales", "orders", "lines", "sales_rank")


def top_products_per_category(flat: DataFrame, k: int = 5) -> DataFrame:
    """Products ranked by quantity within each category; ranks up to ``k``, ties included."""
    per_product = flat.where(F.col("product_number").isNotNull()).groupBy("category", "product_number").agg(
        _sum("quantity", "quantity", zero_when_empty=True), _sum("sales", "sales", zero_when_empty=True))
    ranked = competition_rank(per_product, ["category"], "quantity", "product_rank")
    return ranked.where(F.col("product_rank") <= k).select(
        "category", "product_number", "quantity", "sales", "product_rank")


def _score(rank_col: str, n) -> F.Column:
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank_col) - 1) / n)).cast("int")


def customer_rfm(flat: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile-style scores 1..5."""
    base = flat.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per = base.groupBy("customer_id").agg(
        F.date_diff(as_date_literal(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_number").cast("bigint").alias("frequency"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("monetary"))
    per = reliable_checkpoint(per)
    n = per.agg(F.count(F.lit(1))).scalar()
    r = rank_table(per, [], "recency_days", "_r_rank", descending=False)
    f = rank_table(per, [], "frequency", "_f_rank")
    m = rank_table(per, [], "monetary", "_m_rank")
    ranked = per.join(r, "recency_days").join(f, "frequency").join(m, "monetary")
    scored = ranked.select("customer_id", "recency_days", "frequency", "monetary",
                           _score("_r_rank", n).alias("r_score"), _score("_f_rank", n).alias("f_score"),
                           _score("_m_rank", n).alias("m_score"))
    return scored.withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def cohort_retention(flat: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again in each later month."""
    base = flat.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = base.select("customer_id", month_start("order_date").alias("order_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    joined = active.join(cohorts, "customer_id")
    counts = joined.groupBy("cohort_month", months_between_starts("order_month", "cohort_month").alias(
        "months_since")).agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    out = counts.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def product_margin_asof(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Margin with the cost of the product version valid on each order date.

    A bucketed range join (``interval_join``): a sale meets only the versions
    of its product that touch its order month, then the exact validity test
    applies; a sale matches every version valid on its date.
    """
    from ledgerline.operators.joins import interval_join
    s = silver_sales.where(F.col("sls_order_dt").isNotNull()).select(
        key("sls_prd_key").alias("product_number"), "sls_order_dt", "sls_sales", "sls_quantity")
    v = silver_products.select(key("prd_key").alias("product_number"), "prd_start_dt", "prd_end_dt", "prd_cost")
    matched = interval_join(s, v, "product_number", "sls_order_dt", "prd_start_dt", "prd_end_dt")
    per = matched.groupBy("product_number", F.year("sls_order_dt").alias("order_year")).agg(
        _lines(), _sum("sls_sales", "sales", zero_when_empty=True),
        F.coalesce(F.sum(F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint")),
                   F.lit(0).cast("bigint")).alias("cost"))
    return per.withColumn("margin", F.col("sales") - F.col("cost"))


def shipping_performance(flat: DataFrame) -> DataFrame:
    """Lines, mean days to ship and late shipments by order year and product line."""
    base = flat.where(F.col("order_date").isNotNull() & F.col("shipment_date").isNotNull())
    late = F.col("due_date").isNotNull() & (F.col("due_date") < F.col("shipment_date"))
    per = base.groupBy(F.year("order_date").alias("order_year"), "product_line").agg(
        _lines(), F.avg(F.date_diff("shipment_date", "order_date")).alias("avg_days_to_ship"),
        F.count_if(late).cast("bigint").alias("late_lines"))
    return per.withColumn("late_share", F.col("late_lines") / F.col("lines"))


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def customer_age_band_sales(flat: DataFrame) -> DataFrame:
    """Lines, customers and sales by the customer's age band on the order date."""
    base = flat.where(F.col("birth_date").isNotNull() & F.col("order_date").isNotNull())
    age = whole_years_between("birth_date", "order_date")
    band = F.when(age < 0, "invalid")
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, label)
    band = band.otherwise("65+")
    return base.groupBy(band.alias("age_band")).agg(
        _lines(), F.count_distinct("customer_id").cast("bigint").alias("customers"), _sum("sales", "sales"))


def market_basket_pairs(silver_sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs in at least ``min_orders`` baskets, with support.

    Baskets are de-duplicated first (repeated lines count once) and reduced to
    products that are themselves in at least ``min_orders`` orders, since a
    pair can never be more frequent than either of its products. Pairs are
    then formed within each basket and counted with a partial aggregation.
    """
    baskets = silver_sales.select("sls_ord_num", key("sls_prd_key").alias("product")).distinct()
    frequent = (baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_orders"))
                .where(F.col("_orders") >= min_orders).select("product"))
    kept = baskets.join(frequent, "product", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.sls_ord_num") == F.col("b.sls_ord_num"))
                   & (F.col("a.product") < F.col("b.product")))
    counted = pairs.groupBy(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"))
    total_orders = silver_sales.agg(F.count_distinct("sls_ord_num")).scalar()
    return counted.where(F.col("orders") >= min_orders).withColumn(
        "support", F.col("orders") / total_orders)


def repeat_purchase_gap(silver_sales: DataFrame) -> DataFrame:
    """Days between each returning customer's first and second distinct order dates."""
    days = (silver_sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
            .select("sls_cust_id", "sls_order_dt").distinct())
    first = days.groupBy("sls_cust_id").agg(F.min("sls_order_dt").alias("first_order_date"))
    later = days.join(first, "sls_cust_id").where(F.col("sls_order_dt") > F.col("first_order_date"))
    second = later.groupBy("sls_cust_id", "first_order_date").agg(
        F.min("sls_order_dt").alias("second_order_date"))
    return second.withColumn("gap_days", F.date_diff("second_order_date", "first_order_date").cast("int"))


def customer_running_sales(silver_sales: DataFrame) -> DataFrame:
    """Orders per customer in sequence with a running total (split across ranges for big customers)."""
    orders = silver_sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id", "sls_ord_num").agg(
        F.min("sls_order_dt").alias("order_date"), _sum("sls_sales", "order_sales", zero_when_empty=True))
    scanned = ordered_scan(orders, ["sls_cust_id"], ["order_date", "sls_ord_num"], seq="order_seq",
                           running=("order_sales", "cumulative_sales"))
    return scanned.select("sls_cust_id", "sls_ord_num", "order_date", "order_sales",
                          F.col("order_seq").cast("int").alias("order_seq"), "cumulative_sales")


def category_month_over_month(flat: DataFrame) -> DataFrame:
    """Monthly sales per category beside the previous calendar month, with growth."""
    monthly = flat.where(F.col("order_date").isNotNull()).groupBy(
        "category", month_start("order_date").alias("order_month")).agg(
        _sum("sales", "sales", zero_when_empty=True))
    prev = monthly.select(F.col("category").alias("_pcat"),
                          F.add_months("order_month", 1).alias("_pmonth"), F.col("sales").alias("prev_sales"))
    joined = monthly.join(prev, monthly["category"].eqNullSafe(prev["_pcat"])
                          & (monthly["order_month"] == prev["_pmonth"]), "left")
    growth = F.when(F.col("prev_sales").isNull() | (F.col("prev_sales") == 0), F.lit(None)).otherwise(
        (F.col("sales") - F.col("prev_sales")) / F.col("prev_sales"))
    return joined.select("category", "order_month", "sales", "prev_sales", growth.cast("double").alias("growth"))


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Cost changes between consecutive versions of each product key."""
    versions = products.select("prd_id", key("prd_key").alias("product_key"), "prd_start_dt",
                               F.coalesce("prd_cost", F.lit(0)).cast("int").alias("cost"))
    scanned = ordered_scan(versions, ["product_key"], ["prd_start_dt", "prd_id"],
                           lag={"prev_prd_id": "prd_id", "prev_cost": "cost"}, few_rows_per_key=True)
    changed = scanned.where(F.col("prev_prd_id").isNotNull() & (F.col("cost") != F.col("prev_cost")))
    pct = F.when(F.col("prev_cost") == 0, F.lit(None)).otherwise(
        F.lit(100.0) * (F.col("cost") - F.col("prev_cost")) / F.col("prev_cost"))
    return changed.select("prd_id", "prev_prd_id", "product_key", "prd_start_dt", "prev_cost", "cost",
                          pct.cast("double").alias("change_pct"))


def order_headers(silver_sales: DataFrame) -> DataFrame:
    """One summary row per order: lines, products, customer, dates and totals."""
    return silver_sales.groupBy("sls_ord_num").agg(
        _lines(), F.count_distinct(key("sls_prd_key")).cast("bigint").alias("products"),
        F.min("sls_cust_id").alias("customer_id"),
        F.count_distinct("sls_cust_id").cast("bigint").alias("customers"),
        F.min("sls_order_dt").alias("order_date"), F.max("sls_ship_dt").alias("ship_date"),
        _sum("sls_sales", "order_sales"), _sum("sls_quantity", "quantity"))


def gender_marital_sales(flat: DataFrame) -> DataFrame:
    """Lines, customers, sales and mean line sales by gender and marital status."""
    return flat.groupBy("gender", "marital_status").agg(
        _lines(), F.count_distinct("customer_id").cast("bigint").alias("customers"),
        _sum("sales", "sales"), F.avg("sales").alias("avg_line_sales"))


def customer_profile(flat: DataFrame) -> DataFrame:
    """One profile per buying customer: country, order span, counts, sales and favourite category."""
    base = flat.where(F.col("customer_id").isNotNull())
    per = base.groupBy("customer_id").agg(
        F.min("country").alias("country"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").cast("bigint").alias("orders"), _lines(),
        _sum("sales", "total_sales", zero_when_empty=True),
        F.count_distinct("product_number").cast("bigint").alias("products"))
    per_category = base.where(F.col("category").isNotNull()).groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("_n"))
    favourite = per_category.groupBy("customer_id").agg(
        F.min_by("category", F.struct((-F.col("_n")).alias("n"), F.col("category"))).alias("favourite_category"))
    return per.join(favourite, "customer_id", "left")


def sales_by_year_product_line(flat: DataFrame) -> DataFrame:
    """Lines, orders, sales and quantity by order year and product line."""
    return flat.groupBy(F.year("order_date").alias("order_year"), "product_line").agg(
        _lines(), F.count_distinct("order_number").cast("bigint").alias("orders"),
        _sum("sales", "sales"), _sum("quantity", "quantity"))


def latest_records(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The newest row per key: greatest ``order_by`` values, NULL lowest (a partial aggregate).

    Rows with a NULL key are dropped; among rows equal on ``order_by`` the one
    greatest in the remaining columns wins, so identical rows count once.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = df.where(*[F.col(k).isNotNull() for k in keys]).groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def customer_versions(customers: DataFrame) -> DataFrame:
    """Each distinct CRM record of a customer as a version with validity dates (cleaned attributes)."""
    order = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gendr"]
    distinct = (customers.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
                .select("cst_id", *order).distinct())
    scanned = ordered_scan(distinct, ["cst_id"], order, seq="version", lead={"_next_from": "cst_create_date"})
    return scanned.select(
        "cst_id", F.col("version").cast("int").alias("version"), "cst_key",
        trim_names("cst_firstname").alias("first_name"), trim_names("cst_lastname").alias("last_name"),
        decode_marital_status("cst_marital_status").alias("marital_status"),
        decode_gender("cst_gendr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub("_next_from", 1).alias("valid_to"),
        F.col("_next_from").isNull().alias("is_current"))


# SQL statements of the reports (DuckDB dialect), on top
# of the gold statements; as_of is the library default.

def _with_gold(body: str) -> str:
    from ledgerline.plans.gold import GOLD_CTES_SQL
    if body.startswith("WITH "):
        return f"WITH {GOLD_CTES_SQL},\n{body[len('WITH '):]}"
    return f"WITH {GOLD_CTES_SQL}\n{body}"


MONTHLY_SALES_TREND_SQL = _with_gold("""SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales,
  CAST(sum(quantity) AS BIGINT) AS quantity
FROM sales_flat GROUP BY 1""")

CATEGORY_SALES_BY_YEAR_SQL = _with_gold("""SELECT category,
  CAST(sum(sales) FILTER (WHERE year(order_date) = 2021) AS BIGINT) AS sales_2021,
  CAST(sum(sales) FILTER (WHERE year(order_date) = 2022) AS BIGINT) AS sales_2022,
  CAST(sum(sales) FILTER (WHERE year(order_date) = 2023) AS BIGINT) AS sales_2023,
  CAST(sum(sales) FILTER (WHERE year(order_date) = 2024) AS BIGINT) AS sales_2024,
  CAST(sum(sales) FILTER (WHERE year(order_date) = 2025) AS BIGINT) AS sales_2025,
  CAST(sum(sales) AS BIGINT) AS total_sales
FROM sales_flat GROUP BY category""")

SALES_ROLLUP_COUNTRY_CATEGORY_SQL = _with_gold("""SELECT 'detail' AS level, country, category,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(sales) AS BIGINT) AS sales FROM sales_flat GROUP BY country, category
UNION ALL SELECT 'country', country, NULL, CAST(count(*) AS BIGINT), CAST(sum(sales) AS BIGINT) FROM sales_flat GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(sales) AS BIGINT) FROM sales_flat""")

TOP_CUSTOMERS_BY_SALES_SQL = _with_gold("""SELECT * FROM (
  SELECT customer_id, total_sales, orders, lines,
         CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT customer_id, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
               CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
        FROM sales_flat WHERE customer_id IS NOT NULL GROUP BY customer_id))
WHERE sales_rank <= 100""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with_gold("""SELECT * FROM (
  SELECT category, product_number, quantity, sales,
         CAST(rank() OVER (PARTITION BY category ORDER BY quantity DESC) AS INTEGER) AS product_rank
  FROM (SELECT category, product_number, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
               CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales
        FROM sales_flat WHERE product_number IS NOT NULL GROUP BY category, product_number))
WHERE product_rank <= 5""")

CUSTOMER_RFM_SQL = _with_gold("""SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm FROM (
  SELECT *,
    CAST(5 - floor(5 * (rank() OVER (ORDER BY recency_days ASC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
    CAST(5 - floor(5 * (rank() OVER (ORDER BY frequency DESC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
    CAST(5 - floor(5 * (rank() OVER (ORDER BY monetary DESC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
  FROM (SELECT customer_id, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
               CAST(count(DISTINCT order_number) AS BIGINT) AS frequency,
               CAST(coalesce(sum(sales), 0) AS BIGINT) AS monetary
        FROM sales_flat WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id))""")

COHORT_RETENTION_SQL = _with_gold("""WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM sales_flat WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.order_month) - year(c.cohort_month)) * 12 + month(a.order_month) - month(c.cohort_month) AS INTEGER) AS months_since,
       CAST(max(s.cohort_size) AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       count(*) / max(s.cohort_size) AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2""")

PRODUCT_MARGIN_ASOF_SQL = _with_gold("""SELECT upper(rtrim(s.sls_prd_key, ' ')) AS product_number,
       CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS sales,
       CAST(coalesce(sum(CAST(s.sls_quantity AS BIGINT) * p.prd_cost), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(s.sls_sales), 0) - coalesce(sum(CAST(s.sls_quantity AS BIGINT) * p.prd_cost), 0) AS BIGINT) AS margin
FROM silver_sales s JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
WHERE s.sls_order_dt IS NOT NULL
GROUP BY 1, 2""")

SHIPPING_PERFORMANCE_SQL = _with_gold("""SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_line,
       CAST(count(*) AS BIGINT) AS lines, avg(shipment_date - order_date) AS avg_days_to_ship,
       CAST(count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < shipment_date) AS BIGINT) AS late_lines,
       count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < shipment_date) / count(*) AS late_share
FROM sales_flat WHERE order_date IS NOT NULL AND shipment_date IS NOT NULL GROUP BY 1, 2""")

CUSTOMER_AGE_BAND_SALES_SQL = _with_gold("""SELECT age_band, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales
FROM (SELECT *, CASE WHEN age < 0 THEN 'invalid' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
                     WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
                     ELSE '65+' END AS age_band
      FROM (SELECT *, year(order_date) - year(birth_date)
                      - CASE WHEN month(order_date) < month(birth_date)
                               OR (month(order_date) = month(birth_date) AND day(order_date) < day(birth_date))
                             THEN 1 ELSE 0 END AS age
            FROM sales_flat WHERE birth_date IS NOT NULL AND order_date IS NOT NULL))
GROUP BY age_band""")

MARKET_BASKET_PAIRS_SQL = _with_gold("""WITH baskets AS (
  SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_sales)
SELECT a.product AS product_a, b.product AS product_b, CAST(count(*) AS BIGINT) AS orders,
       count(*) / (SELECT count(DISTINCT sls_ord_num) FROM silver_sales) AS support
FROM baskets a JOIN baskets b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY 1, 2 HAVING count(*) >= 20""")

REPEAT_PURCHASE_GAP_SQL = _with_gold("""WITH d AS (
  SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales
  WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS n FROM d)
SELECT a.sls_cust_id, a.sls_order_dt AS first_order_date, b.sls_order_dt AS second_order_date,
       CAST(b.sls_order_dt - a.sls_order_dt AS INTEGER) AS gap_days
FROM r a JOIN r b ON a.sls_cust_id = b.sls_cust_id AND a.n = 1 AND b.n = 2""")

CUSTOMER_RUNNING_SALES_SQL = _with_gold("""WITH o AS (
  SELECT sls_cust_id, sls_ord_num, min(sls_order_dt) AS order_date,
         CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS order_sales
  FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1, 2)
SELECT sls_cust_id, sls_ord_num, order_date, order_sales,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(sum(order_sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_sales
FROM o WINDOW w AS (PARTITION BY sls_cust_id ORDER BY order_date NULLS FIRST, sls_ord_num)""")

CATEGORY_MONTH_OVER_MONTH_SQL = _with_gold("""WITH m AS (
  SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales
  FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT m.category, m.order_month, m.sales, p.sales AS prev_sales,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL ELSE (m.sales - p.sales) / p.sales END AS growth
FROM m LEFT JOIN m p ON m.category IS NOT DISTINCT FROM p.category
  AND p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)""")

PRODUCT_COST_CHANGES_SQL = """SELECT prd_id, prev_prd_id, product_key, prd_start_dt, prev_cost, cost,
       CASE WHEN prev_cost = 0 THEN NULL ELSE 100.0 * (cost - prev_cost) / prev_cost END AS change_pct
FROM (SELECT prd_id, upper(rtrim(prd_key, ' ')) AS product_key, prd_start_dt,
             CAST(coalesce(prd_cost, 0) AS INTEGER) AS cost,
             lag(prd_id) OVER w AS prev_prd_id, lag(CAST(coalesce(prd_cost, 0) AS INTEGER)) OVER w AS prev_cost
      FROM crm_prd_info
      WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id))
WHERE prev_prd_id IS NOT NULL AND cost <> prev_cost"""

ORDER_HEADERS_SQL = _with_gold("""SELECT sls_ord_num, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS BIGINT) AS products,
       min(sls_cust_id) AS customer_id, CAST(count(DISTINCT sls_cust_id) AS BIGINT) AS customers,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS ship_date,
       CAST(sum(sls_sales) AS BIGINT) AS order_sales, CAST(sum(sls_quantity) AS BIGINT) AS quantity
FROM silver_sales GROUP BY sls_ord_num""")

CUSTOMER_VERSIONS_SQL = """WITH d AS (
  SELECT DISTINCT cst_id, cst_create_date, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gendr
  FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
v AS (SELECT *, row_number() OVER w AS version, lead(cst_create_date) OVER w AS next_from FROM d
      WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                   cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gendr NULLS FIRST))
SELECT cst_id, CAST(version AS INTEGER) AS version, cst_key,
       trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'N/A' END AS marital_status,
       CASE WHEN upper(trim(cst_gendr, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(cst_gendr, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gender,
       cst_create_date AS valid_from, CAST(next_from - 1 AS DATE) AS valid_to, next_from IS NULL AS is_current
FROM v"""

GENDER_MARITAL_SALES_SQL = _with_gold("""SELECT gender, marital_status, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(sales) AS BIGINT) AS sales,
       avg(sales) AS avg_line_sales
FROM sales_flat GROUP BY gender, marital_status""")

CUSTOMER_PROFILE_SQL = _with_gold("""WITH base AS (SELECT * FROM sales_flat WHERE customer_id IS NOT NULL),
fav AS (SELECT customer_id, arg_min(category, (-n, category)) AS favourite_category
        FROM (SELECT customer_id, category, count(*) AS n FROM base WHERE category IS NOT NULL GROUP BY 1, 2)
        GROUP BY customer_id)
SELECT b.customer_id, min(country) AS country, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT product_number) AS BIGINT) AS products, any_value(f.favourite_category) AS favourite_category
FROM base b LEFT JOIN fav f USING (customer_id) GROUP BY b.customer_id""")

SALES_BY_YEAR_PRODUCT_LINE_SQL = _with_gold("""SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_line,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity
FROM sales_flat GROUP BY 1, 2""")

LATEST_CUSTOMERS_SQL = """SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gendr, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
        cst_marital_status DESC NULLS LAST, cst_gendr DESC NULLS LAST) AS n
      FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE n = 1"""


def layer_reconciliation(bronze_sales: DataFrame, silver_sales: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Row counts and sales totals of bronze, silver and gold sales."""
    parts = [
        bronze_sales.agg(F.lit("bronze").alias("layer"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
                         F.sum("sls_sales").cast("bigint").alias("total_sales")),
        silver_sales.agg(F.lit("silver").alias("layer"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
                         F.sum("sls_sales").cast("bigint").alias("total_sales")),
        fact_sales.agg(F.lit("gold").alias("layer"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
                       F.sum("sales").cast("bigint").alias("total_sales")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LAYER_RECONCILIATION_SQL = _with_gold("""SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales FROM crm_sls_details
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT), CAST(sum(sls_sales) AS BIGINT) FROM silver_sales
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT), CAST(sum(sales) AS BIGINT) FROM fact_sales""")


def approx_distinct_customers_by_month(silver_sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++, about 1% error)."""
    from ledgerline.operators.sketches import approx_distinct
    base = silver_sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return approx_distinct(base, [month_start("sls_order_dt").alias("order_month")], "sls_cust_id",
                           "approx_customers")


def approx_sales_quantiles_by_category(flat: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per category (rank error below 0.01%)."""
    from ledgerline.operators.sketches import approx_quantiles
    base = flat.where(F.col("sales").isNotNull())
    out = approx_quantiles(base, ["category"], "sales", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.select("category", "lines", *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")])


def approx_top_products(silver_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sales lines, with their line counts."""
    from ledgerline.operators.sketches import heavy_hitters
    hits = heavy_hitters(silver_sales, key("sls_prd_key"), share)
    return hits.select(F.col("item").alias("product_number"), F.col("est_lines").cast("bigint").alias("est_lines"))


SAMPLE_COLUMNS = ["category", "order_number", "product_number", "customer_id", "order_date", "sales"]


def sample_sales_by_category(flat_with_draw: DataFrame, per_stratum: int = 1000) -> DataFrame:
    """Up to ``per_stratum`` uniformly drawn flat rows per category (``_draw`` holds the keys)."""
    from ledgerline.operators.sampling import stratified_sample
    picked = stratified_sample(flat_with_draw, ["category"], per_stratum, "_draw",
                               tiebreak=["customer_no", "first_name", "last_name", "product_name", "subcategory"])
    return picked.select(*SAMPLE_COLUMNS)


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four customer segments from standardised recency, frequency and log monetary value."""
    from ledgerline.operators.learn import kmeans_segments, standardise
    feats = rfm.select("customer_id", F.col("recency_days").cast("double").alias("recency"),
                       F.col("frequency").cast("double").alias("frequency"),
                       F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("monetary"))
    z = standardise(feats, ["recency", "frequency", "monetary"])
    seg = kmeans_segments(z.select("customer_id", "z_recency", "z_frequency", "z_monetary"),
                          ["z_recency", "z_frequency", "z_monetary"], k, seed)
    return seg.select("customer_id", "segment", "z_recency", "z_frequency", "z_monetary")


def sales_by_customer_segment(flat: DataFrame, segments: DataFrame) -> DataFrame:
    """Sales lines, customers and amount per segment and order year, given ``(customer_id, segment)``."""
    dated = flat.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    buyers = dated.groupBy("customer_id", F.year("order_date").alias("order_year")).agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    return buyers.join(segments, "customer_id").groupBy("segment", "order_year").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count("*").alias("customers"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"))


def sales_restatements(base_sales: DataFrame, delivered_sales: DataFrame) -> DataFrame:
    """How each order month's lines and sales grew with the deliveries of each later month.

    ``base_sales`` are cleaned lines known from the start, ``delivered_sales``
    cleaned lines with the time ``received_at`` from which they are known. Both are
    summed by month first, so the running totals see a few rows per order month.
    """
    def monthly(sales: DataFrame, known_from: Column) -> DataFrame:
        return sales.where("sls_order_dt IS NOT NULL").groupBy(month_start("sls_order_dt").alias("order_month"), known_from.alias("report_month")).agg(
            F.count("*").alias("lines_added"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("sales_added"))

    months = monthly(delivered_sales, month_start(F.col("received_at").cast("date"))).unionByName(monthly(base_sales, F.lit(None).cast("date")))
    so_far = Window.partitionBy("order_month").orderBy(F.asc_nulls_first("report_month")).rowsBetween(Window.unboundedPreceding, 0)
    known = months.select("*", F.sum("lines_added").over(so_far).alias("lines_known"), F.sum("sales_added").over(so_far).alias("sales_known"))
    return known.where("report_month IS NOT NULL")


def impute_gender(silver_customers: DataFrame) -> DataFrame:
    """Predict gender for customers without one, from first names of customers with one."""
    from ledgerline.operators.learn import predict_gender_by_name, train_gender_by_name
    usable = F.col("cst_firstname").isNotNull() & (F.trim("cst_firstname") != "")
    labelled = silver_customers.where(usable & F.col("cst_gendr").isin("Female", "Male"))
    unknown = silver_customers.where(usable & (F.col("cst_gendr") == "N/A")).select("cst_id", "cst_firstname")
    return predict_gender_by_name(train_gender_by_name(labelled), unknown)


def sales_forecast(flat: DataFrame, as_of=DEFAULT_AS_OF, horizon: int = 3, half_life: float = 12) -> DataFrame:
    """Monthly sales per category for the next ``horizon`` months from a linear trend.

    History is the order months from 1900 up to ``as_of`` (later or earlier
    dates are data errors); the trend is fitted per category on all of them,
    months without sales counting as zero and a month's weight halving with
    every ``half_life`` months of age.
    """
    from ledgerline.operators.learn import linear_trend_forecast
    base = flat.where(F.col("order_date").between(F.lit("1900-01-01").cast("date"), as_date_literal(as_of)))
    month_index = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("_m")
    monthly = base.groupBy("category", month_index).agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("_sales"))
    fc = linear_trend_forecast(monthly, "category", "_m", "_sales", horizon, half_life)
    month = F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    return fc.select("category", month.alias("forecast_month"),
                     F.round("forecast").cast("bigint").alias("forecast_sales"),
                     F.lit("linear trend").alias("method"))


def customer_history(customers: DataFrame) -> DataFrame:
    """Customer versions with a surrogate ``history_key`` numbered by (cst_id, version)."""
    from ledgerline.operators.sequence import number_rows
    versions = customer_versions(customers)
    numbered = number_rows(versions, ["cst_id", "version"], "history_key")
    return numbered.select("history_key", *versions.columns)


def sales_customer_asof(silver_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sales line with the customer version valid on its order date (NULL when none is)."""
    from ledgerline.operators.joins import interval_join
    sales = silver_sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales")
    versions = history.select(F.col("cst_id").alias("sls_cust_id"), "history_key", "version",
                              "valid_from", "valid_to")
    matched = interval_join(sales, versions, "sls_cust_id", "sls_order_dt", "valid_from", "valid_to", how="left")
    return matched.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales",
                          "history_key", "version")


CUSTOMER_HISTORY_SQL = f"""WITH v AS ({CUSTOMER_VERSIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY cst_id, version) AS BIGINT) AS history_key, * FROM v"""

SALES_CUSTOMER_ASOF_SQL = _with_gold(f"""WITH h AS ({CUSTOMER_HISTORY_SQL})
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales, h.history_key, h.version
FROM silver_sales s LEFT JOIN h ON s.sls_cust_id = h.cst_id
 AND h.valid_from <= s.sls_order_dt AND (h.valid_to IS NULL OR s.sls_order_dt <= h.valid_to)""")
