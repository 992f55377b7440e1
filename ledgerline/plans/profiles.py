"""Product profiles, repeat buyers and a daily sales summary that new deliveries extend."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import key
from ledgerline.operators.sequence import ordered_scan
from ledgerline.plans.jobs import file_register, untaken_files
from ledgerline.plans.silver import clean_sales
from ledgerline.plans.storage import TableStore, Transaction
from ledgerline.session import stored
from ledgerline.sources import feeds

# Products.


def product_profile(silver_sales: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Sales history, buyers, sales rank and ABC class of every current product, sold or not.

    Products whose sales together make the first 80% are class A, up to 95% B.
    Equal sales share a rank and count together: ranks and running shares
    come from one row per amount, so ties never span two ranges of the scan.
    """
    products = product_rows.groupBy(key("product_number").alias("product_number")).agg(
        F.min("product_name").alias("product_name"), F.min("category").alias("category"))
    sold = silver_sales.groupBy(key("sls_prd_key").alias("product_number")).agg(
        F.min("sls_order_dt").alias("first_order_date"), F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("orders"), F.count_distinct("sls_cust_id").alias("customers"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"), F.sum("sls_sales").cast("bigint").alias("total_sales"))
    counts = ["orders", "customers", "quantity", "total_sales"]
    profile = stored(products.join(sold, "product_number", "left").fillna(0, counts))
    amounts = profile.groupBy("total_sales").agg(F.count("*").alias("_n"), F.sum("total_sales").alias("_sales")).withColumn("_order", -F.col("total_sales"))
    ranked = ordered_scan(ordered_scan(amounts, [], ["_order"], running=("_n", "_upto")), [], ["_order"], running=("_sales", "_sales_upto"))
    everything, better = profile.agg(F.sum("total_sales")).scalar(), F.col("_sales_upto") - F.col("_sales")
    abc = F.when(100 * better < 80 * everything, "A").when(100 * better < 95 * everything, "B").otherwise("C")
    places = ranked.select("total_sales", (F.col("_upto") - F.col("_n") + 1).alias("sales_rank"),
                           F.when(everything != 0, F.col("_sales_upto") / everything).alias("cumulative_share"), abc.alias("abc_class"))
    return profile.join(places, "total_sales").select(*profile.columns, "sales_rank", "cumulative_share", "abc_class")


# Repeat buyers.

BUYER_FEATURES = ["log_orders", "log_recent_orders", "log_year_orders", "log_days_since", "log_days_known", "log_sales"]


def months_after(day: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` after the month of ``day``."""
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1)


def buyer_features(silver_sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """What lines dated before ``cutoff`` tell about each customer, and whether the three months from then on brought an order."""
    end, at = months_after(cutoff, 3), F.col("sls_order_dt")
    lines = silver_sales.where(F.col("sls_cust_id").isNotNull() & (at < F.lit(end)))
    orders = lines.groupBy(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num", at.alias("day")).agg(F.sum("sls_sales").alias("sales"))
    before, age = F.col("day") < F.lit(cutoff), F.date_diff(F.lit(cutoff), "day")
    buyers = orders.groupBy("customer_id").agg(
        F.count_distinct(F.when(before, F.col("sls_ord_num"))).alias("orders_before"),
        F.count_if(before & (age <= 91)).alias("recent_orders"), F.count_if(before & (age <= 365)).alias("year_orders"),
        F.min(F.when(before, age)).alias("days_since"), F.max(F.when(before, age)).alias("days_known"),
        F.greatest(F.sum(F.when(before, F.col("sales"))), F.lit(0)).alias("sales"), F.max(~before).alias("bought"))
    known = buyers.where("orders_before > 0").withColumnRenamed("orders_before", "orders")
    logs = [F.log1p(F.coalesce(F.col(c.removeprefix("log_")), F.lit(0)).cast("double")).alias(c) for c in BUYER_FEATURES]
    return known.select("customer_id", F.col("orders").alias("orders_before"), *logs, "bought")


def learn_repeat_buyers(silver_sales: DataFrame, cutoff: dt.date) -> PipelineModel:
    """Logistic regression fitted to the last quarter before ``cutoff`` whose outcome is known by then."""
    rows = stored(buyer_features(silver_sales, months_after(cutoff, -3)).withColumn("label", F.col("bought").cast("double")))
    features = VectorAssembler(inputCols=BUYER_FEATURES, outputCol="features")
    fitted = LogisticRegression(regParam=1e-3).fit(features.transform(rows))
    return PipelineModel([features, fitted])


def score_repeat_buyers(silver_sales: DataFrame, cutoff: dt.date, model: PipelineModel) -> DataFrame:
    """``(customer_id, orders_before, score, bought)``: the chance that each known customer orders in the three months from ``cutoff``."""
    scored = model.transform(buyer_features(silver_sales, cutoff))
    return scored.select("customer_id", "orders_before", vector_to_array("probability")[1].alias("score"), "bought")


def predict_repeat_buyers(store: TableStore, silver_sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Scores from a model of the quarter before ``cutoff``, which is kept in the store and loaded from there.

    A later run with the same ``cutoff`` scores with the stored model. The
    months after ``cutoff`` decide ``bought`` alone. ``cutoff`` is the first day of a month.
    """
    name = f"repeat_buyer_model_{cutoff}"
    if not store.exists(name):
        path = store.new_path(name)
        learn_repeat_buyers(silver_sales, cutoff).save(path)
        store.commit([{"table_name": name, "path": path, "stage": "model"}])
    return score_repeat_buyers(silver_sales, cutoff, PipelineModel.load(store.current_paths(name)[0]))


# The daily summary.

SUMMARY, SUMMARISED_FILES = "daily_sales_summary", "_summarised_files"
#: Size of a day's sketch of its customers: its estimates are off by under 1% on average.
SKETCH_BITS = 14


def summarise_days(silver_sales: DataFrame) -> DataFrame:
    """Lines, sales, quantity and a mergeable sketch of the customers of each order date."""
    return silver_sales.where("sls_order_dt IS NOT NULL").groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count("*").alias("lines"), F.sum("sls_sales").cast("bigint").alias("sales"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"), F.hll_sketch_agg("sls_cust_id", SKETCH_BITS).alias("customers"))


def extend_summary(store: TableStore, feed_lines: DataFrame, base_sales: DataFrame) -> None:
    """Add sales files not summarised before to the stored summary; only their own lines are read.

    The first run starts with ``base_sales``, raw lines of earlier loads. The
    summary has one row per order date, so it stays small.
    """
    if not store.exists(SUMMARY):
        store.replace(summarise_days(clean_sales(base_sales)), SUMMARY, stage="base")
    sales = feed_lines.where(feeds.feed_name("file_name") == "sales_details")
    fresh = stored(untaken_files(store, sales, SUMMARISED_FILES))
    if fresh.isEmpty():
        return
    parsed = feeds.parse_feed_lines(sales.join(fresh, ["file_name", "received_at"], "left_semi"), earliest_copy_only=False)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    days = summarise_days(clean_sales(feeds.typed_rows(parsed, "crm_sls_details")))
    merged = store.read(SUMMARY).unionByName(days).groupBy("order_date").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
        F.hll_union_agg("customers").alias("customers"))
    change = Transaction(store, stage="summary")
    change.replace(merged, SUMMARY)
    change.append(file_register(parsed), SUMMARISED_FILES)
    change.commit()
    parsed.unpersist()


def distinct_customers(store: TableStore, first: dt.date, last: dt.date) -> int:
    """About how many different customers bought from ``first`` to ``last``, by the summary alone."""
    days = store.read(SUMMARY).where(F.col("order_date").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def _widened(sketches: DataFrame, shifts: list[int]) -> DataFrame:
    """``(day, customers)`` in which each day's sketch also holds those of the days that lie ``shifts`` before it.

    A day's few sketches are united in the order of ``shifts``, as estimates depend a little on it and reruns should agree.
    """
    moves = F.explode(F.array(*map(F.lit, shifts))).alias("shift")
    moved = sketches.select("day", "customers", moves).select((F.col("day") + F.col("shift")).alias("day"), F.struct("shift", "customers").alias("part"))
    parts = moved.groupBy("day").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    united = F.reduce(F.slice("parts", 2, len(shifts)), F.col("parts")[0]["customers"], lambda held, part: F.hll_union(held, part["customers"]))
    return parts.select("day", united.alias("customers"))


def daily_sales_summary(store: TableStore) -> DataFrame:
    """The stored summary with the estimated different customers of the 30 and 365 days that end with each date.

    Sketches of short periods are united to longer ones: 6 days, 30, then 365.
    Periods may overlap, as a customer met twice counts once. A day so needs 24
    unions instead of 395, spread over many tasks.
    """
    summary = store.read(SUMMARY).withColumn("day", F.date_diff("order_date", F.lit(dt.date(1970, 1, 1))))
    month = _widened(_widened(summary, list(range(6))), list(range(0, 30, 6)))
    year = _widened(month, [*range(0, 335, 30), 335])
    nothing = F.lit(0).cast("bigint")
    found = summary.select("day", "order_date", "lines", F.coalesce("sales", nothing).alias("sales"), F.coalesce("quantity", nothing).alias("quantity"))
    for sketches, name in ((month, "customers_30d"), (year, "customers_365d")):
        found = found.join(sketches.select("day", F.hll_sketch_estimate("customers").alias(name)), "day")
    return found.drop("day")
