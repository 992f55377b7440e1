"""Product recommendations learned from what customers bought one after the other.

The model is two tables: how popular each product is, and which products its
buyers turned to next. A customer's chance to buy a product mixes what followed
the products that they bought last with what is popular; the fewer buyers a
product had, the more popularity counts. Work and data grow with the
distinct products per customer, never with pairs of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import key
from ledgerline.operators.sequence import number_rows, ordered_scan
from ledgerline.plans.profiles import months_after
from ledgerline.plans.storage import TableStore, Transaction
from ledgerline.session import stored

#: Products that a customer bought last and that suggest the next one.
RECENT = 5
#: Successors kept for each product.
SUCCESSORS = 50
#: Buyers that a product needs for its successors to count as much as popularity.
ENOUGH_BUYERS = 200


def purchases(silver_sales: DataFrame) -> DataFrame:
    """``(customer_id, product_number, day)`` of every line with a customer and an order date."""
    known = silver_sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return known.select(F.col("sls_cust_id").alias("customer_id"), key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))


def _first(rows: DataFrame, by: str, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each ``by``; Spark drops the rest before the shuffle."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= most)


def learn_products(owned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Popularity and successors of products from ``(customer_id, product_number, first_day)``, one row per product of a customer.

    Popularity is ``(product_number, buyers, share, place)`` with places from 1,
    best first; successors are ``(product_number, successor, followed)``.
    """
    counted = owned.groupBy("product_number").agg(F.count("*").alias("buyers"))
    total = counted.agg(F.sum("buyers")).first()[0] or 1
    ordered = number_rows(counted.withColumn("_fewer", -F.col("buyers")), ["_fewer", "product_number"], "place")
    popular = ordered.select("product_number", "buyers", (F.col("buyers") / total).alias("share"), "place")
    steps = ordered_scan(owned.select("customer_id", "first_day", "product_number"), ["customer_id"], ["first_day", "product_number"], lead={"successor": "product_number"})
    followed = steps.where("successor IS NOT NULL").groupBy("product_number", "successor").agg(F.count("*").alias("followed"))
    best = _first(followed, "product_number", [F.desc("followed"), "successor"], SUCCESSORS)
    return popular, best.select("product_number", "successor", "followed")


def _successor_lists(popular: DataFrame, successors: DataFrame) -> DataFrame:
    """``(product_number, found)``: a product's successors as short arrays of their places, followers and buyers."""
    named = successors.join(popular.select(F.col("product_number").alias("successor"), "place", F.col("buyers").alias("sold")), "successor")
    rows = F.array_sort(F.collect_list(F.struct(*[F.col(c).cast("int").alias(c) for c in ("place", "followed", "sold")])))
    return named.groupBy("product_number").agg(rows.alias("rows")).select("product_number", F.struct(
        *[F.col(f"rows.{c}").alias(c) for c in ("place", "followed", "sold")]).alias("found"))


def _found(place: Column, sold: Column) -> Column:
    """Places that no successor list brought, in the layout of one."""
    return F.struct(place.alias("place"), F.transform(place, lambda _: F.lit(0)).alias("followed"), sold.alias("sold"))


def _open_bestsellers(had: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """``(customer_id, found)``: the ``k`` most popular products that each customer doesn't have, among the first ``k`` more than they have."""
    first = F.sequence(F.lit(1), F.size("places") + k)
    free = had.select("customer_id", F.explode(F.slice(F.array_except(first, "places"), 1, k)).alias("place"))
    sold = free.join(popular.select(F.col("place").cast("int"), F.col("buyers").cast("int").alias("sold")), "place")
    return sold.select("customer_id", _found(F.array("place"), F.array("sold")).alias("found"))


def recommend(owned: DataFrame, popular: DataFrame, successors: DataFrame, k: int = 5) -> DataFrame:
    """``(customer_id, rank, product_number)``: the likeliest ``k`` products that each customer doesn't have, ties in byte order.

    Successors travel to their customers as arrays of numbers, one for each
    product bought last, and are unpacked only where they are added up. What a
    customer has goes there as one more array.
    """
    recent = _first(owned, "customer_id", [F.desc("last_day"), "product_number"], RECENT).select("customer_id", "product_number")
    trust = recent.join(popular.select("product_number", (F.col("buyers") + ENOUGH_BUYERS).alias("trust")), "product_number")
    hints = trust.join(_successor_lists(popular, successors), "product_number", "left").select("customer_id", "trust", "found")
    had = stored(owned.join(popular.select("product_number", F.col("place").cast("int").alias("place")), "product_number", "left").groupBy(
        "customer_id").agg(F.collect_list("place").alias("places")))
    others = _open_bestsellers(had, popular, k).withColumn("has", F.lit(False)).unionByName(
        had.select("customer_id", _found(F.col("places"), F.col("places")).alias("found"), F.lit(True).alias("has")))
    lists = hints.withColumn("has", F.lit(False)).unionByName(others, allowMissingColumns=True)
    customers = lists.groupBy("customer_id").agg(
        F.sum(ENOUGH_BUYERS / F.col("trust")).alias("weight"), F.collect_list(F.struct("trust", "has", "found")).alias("lists")).where("weight IS NOT NULL")
    products = customers.select("customer_id", "weight", F.inline("lists")).select(
        "customer_id", "weight", "trust", "has", F.inline(F.arrays_zip("found.place", "found.followed", "found.sold")))
    total = popular.agg(F.sum("buyers")).first()[0] or 1
    scored = products.groupBy("customer_id", "weight", "place").agg(
        F.coalesce(F.sum(F.col("followed") / F.col("trust")), F.lit(0.0)).alias("hint"), F.max("has").alias("has"),
        F.max(F.when(~F.col("has"), F.col("sold"))).alias("sold")).where("NOT has").select(
        "customer_id", "place", F.round(F.col("hint") + F.col("weight") * (F.col("sold") / total), 12).alias("score"))
    likeliest = scored.withColumn("_rank", F.rank().over(Window.partitionBy("customer_id").orderBy(F.desc("score")))).where(F.col("_rank") <= k)
    named = likeliest.join(popular.select("place", "product_number"), "place")
    best = _first(named, "customer_id", [F.desc("score"), "product_number"], k)
    return best.select("customer_id", F.col("_place").alias("rank"), "product_number")


def recommend_products(store: TableStore, silver_sales: DataFrame, cutoff: dt.date, k: int = 5) -> DataFrame:
    """Recommendations from purchases before ``cutoff``, and whether the three months from then on brought each.

    The model is kept in the store; a later run with the same ``cutoff``
    recommends with it. ``cutoff`` is the first day of a month.
    """
    lines = purchases(silver_sales)
    owned = stored(lines.where(F.col("day") < F.lit(cutoff)).groupBy("customer_id", "product_number").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    tables = f"product_popularity_{cutoff}", f"product_successors_{cutoff}"
    if not all(map(store.exists, tables)):
        change = Transaction(store, stage="model")
        for table, rows in zip(tables, learn_products(owned), strict=True):
            change.replace(rows, table)
        change.commit()
    later = lines.where((F.col("day") >= F.lit(cutoff)) & (F.col("day") < F.lit(months_after(cutoff, 3))))
    bought = later.select("customer_id", "product_number").distinct().withColumn("bought", F.lit(True))
    chosen = recommend(owned, *map(store.read, tables), k)
    return chosen.join(bought, ["customer_id", "product_number"], "left").select(
        "customer_id", "rank", "product_number", F.coalesce("bought", F.lit(False)).alias("bought"))
