"""Holding streamed sales lines until their customer is known.

The ingest of delivered files also sorts each sales line into one of three
tables: released (its customer is known), waiting, or without a customer id.
They change in the same commit as the rest of the batch, so that a restart
neither loses nor repeats a line. Waiting lines are rewritten only by a batch
that releases some of them; all else is appended.

Customers are joined by merging: their ids fill small files, so Spark would
otherwise send all of them through the driver with every batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.storage import Transaction
from ledgerline.streaming.feeds import ORIGINS, FeedIngestStream

KNOWN = "known_customers"
RELEASED = "released_sales"
WAITING = "waiting_sales"
NAMELESS = "sales_without_customer"
KNOWN_SCHEMA = T.StructType([T.StructField("cst_id", T.LongType()), T.StructField("known_since", T.TimestampNTZType())])
#: Since when the customers of the base table are known.
FROM_THE_START = dt.datetime(1, 1, 1)


class HoldingIngestStream(FeedIngestStream):
    """Ingest that releases a sales line once a customer record with its ``sls_cust_id`` has arrived."""

    def extend(self, change: Transaction, sales: DataFrame, customers: DataFrame) -> None:
        met = customers.where("cst_id IS NOT NULL").groupBy("cst_id").agg(F.min("received_at").alias("known_since"))
        if self.base_customers is not None and not self.store.exists(KNOWN):
            base = self.base_customers.select("cst_id").where("cst_id IS NOT NULL").distinct()
            change.append(base.withColumn("known_since", F.lit(FROM_THE_START).cast("timestamp_ntz")), KNOWN)
        change.append(met, KNOWN)
        known = _ids(change.read(KNOWN, KNOWN_SCHEMA))
        named = sales.where("sls_cust_id IS NOT NULL")
        change.append(sales.where("sls_cust_id IS NULL"), NAMELESS)
        change.append(_columns(named.join(known, "sls_cust_id", "left_semi")), RELEASED)
        still = _columns(named.join(known, "sls_cust_id", "left_anti"))
        if self.store.exists(WAITING):
            held, arrived = self.store.read(WAITING, ORIGINS), _ids(change.added(KNOWN, KNOWN_SCHEMA))
            freed = _columns(held.join(arrived, "sls_cust_id", "left_semi"))
            if not freed.isEmpty():
                change.append(freed, RELEASED)
                change.replace(_columns(held.join(arrived, "sls_cust_id", "left_anti")), WAITING)
        change.append(still, WAITING)

    # Results.

    def waiting(self) -> DataFrame:
        """Lines whose customer isn't known yet."""
        return self.store.read(WAITING, ORIGINS)

    def released(self) -> DataFrame:
        """Released lines with ``released_at``: their arrival, or that of the customer's first record if it came later.

        The time is looked up here, as files of one delivery may be
        read in any order and the first record need not be the first one read.
        """
        known = self.store.read(KNOWN, KNOWN_SCHEMA).groupBy(F.col("cst_id").alias("sls_cust_id")).agg(F.min("known_since").alias("known_since"))
        lines = self.store.read(RELEASED, ORIGINS).join(known.hint("merge"), "sls_cust_id")
        return lines.select(*ORIGINS.fieldNames(), F.greatest("received_at", "known_since").alias("released_at"))

    def all_lines(self) -> DataFrame:
        """Every delivered sales line; ``released_at`` is NULL while it waits or if it names no customer."""
        held = self.waiting().unionByName(self.store.read(NAMELESS, ORIGINS)).withColumn("released_at", F.lit(None).cast("timestamp_ntz"))
        return self.released().unionByName(held).select("file_name", "line_no", "sls_ord_num", "sls_cust_id", "received_at", "released_at")


def _ids(known: DataFrame) -> DataFrame:
    return known.select(F.col("cst_id").alias("sls_cust_id")).hint("merge")


def _columns(sales: DataFrame) -> DataFrame:
    return sales.select(*ORIGINS.fieldNames())
