"""Forgetting customers: who has been inactive long enough, and tables without their personal data.

Two small tables of a store list what was erased: customer ids and customer
numbers (the keys of CRM and ERP records, in normal form). Every load into the
store leaves out or blanks what they name, so an erased customer doesn't
come back with a later delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import key, strip_id_prefix, strip_id_separators
from ledgerline.plans.storage import TableStore
from ledgerline.sources import feeds

SALES = "crm_sls_details"
REJECTS = "bronze_rejects"
ERASED_IDS = "_erased_customer_ids"
ERASED_NUMBERS = "_erased_customer_numbers"
ID_SCHEMA = T.StructType([T.StructField("cst_id", T.LongType())])
NUMBER_SCHEMA = T.StructType([T.StructField("customer_no", T.StringType())])


def customer_number(table: str, value: Column | str | None = None) -> Column:
    """The normal form of the key by which CRM and ERP records of one customer meet."""
    if table == "crm_cust_info":
        return key("cst_key" if value is None else value)
    cid = "cid" if value is None else value
    return key(strip_id_prefix(cid) if table == "erp_cust_info" else strip_id_separators(cid))


def inactive_customers(customers: DataFrame, silver_sales: DataFrame, since: dt.date) -> DataFrame:
    """``cst_id`` of customers without an order and without a record created on or after ``since``."""
    ordered = silver_sales.where(F.col("sls_order_dt") >= F.lit(since)).select(F.col("sls_cust_id").alias("cst_id"))
    active = ordered.union(customers.where(F.col("cst_create_date") >= F.lit(since)).select("cst_id")).distinct()
    return customers.select("cst_id").where("cst_id IS NOT NULL").distinct().join(active, "cst_id", "left_anti")


def numbers_of(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """``customer_no`` of the customers in ``ids``, without those that a customer who stays has too."""
    held = customers.where("cst_id IS NOT NULL").select("cst_id", customer_number("crm_cust_info").alias("customer_no"))
    gone = held.join(ids, "cst_id", "left_semi").where("customer_no IS NOT NULL").select("customer_no").distinct()
    return gone.join(held.join(ids, "cst_id", "left_anti"), "customer_no", "left_anti")


def without_customers(rows: DataFrame, table: str, ids: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` of a bronze table or of the quarantine without the personal data of the customers named.

    Sales lines stay and lose their customer id. Customer records go, those
    without an id by their number. Rejected lines that name such a customer
    go. Other tables hold no personal data and stay as they are.
    """
    if table == SALES:
        erased = ids.distinct().select(F.col("cst_id").alias("_erased"))
        found = rows.join(erased, F.col("sls_cust_id") == F.col("_erased"), "left")
        return found.withColumn("sls_cust_id", F.when(F.col("_erased").isNull(), F.col("sls_cust_id"))).select(rows.columns)
    if table == "crm_cust_info":
        id_, number = F.col("cst_id"), F.when(F.col("cst_id").isNull(), customer_number(table))
    elif table in ("erp_cust_info", "erp_cust_loc"):
        id_, number = F.lit(None).cast("bigint"), customer_number(table)
    elif table == REJECTS:
        id_, number = _named_in_line()
    else:
        return rows
    marked = rows.select("*", id_.alias("_id"), number.alias("_number"))
    left = marked.join(numbers, F.col("_number") == F.col("customer_no"), "left_anti")
    if table in ("crm_cust_info", REJECTS):
        left = left.join(ids.select(F.col("cst_id").alias("_gone")), F.col("_id") == F.col("_gone"), "left_anti")
    return left.select(rows.columns)


def _named_in_line() -> tuple[Column, Column]:
    """Customer id and customer number in a rejected line, by the field order of its feed."""
    table, fields = feeds.bronze_table_of(feeds.feed_name("file_name")), F.split("line", ",", -1)
    first, second, third = (F.get(fields, F.lit(i)) for i in range(3))
    id_ = F.when(table == "crm_cust_info", first).when(table == SALES, third).try_cast("bigint")
    number = F.when(table == "crm_cust_info", customer_number("crm_cust_info", second))
    for erp in ("erp_cust_info", "erp_cust_loc"):
        number = number.when(table == erp, customer_number(erp, first))
    return id_, number


def without_erased(store: TableStore, rows: DataFrame, table: str) -> DataFrame:
    """``rows`` about to be loaded into ``table``, without the customers that ``store`` has erased."""
    if not store.exists(ERASED_IDS):
        return rows
    return without_customers(rows, table, store.read(ERASED_IDS, ID_SCHEMA), store.read(ERASED_NUMBERS, NUMBER_SCHEMA))
