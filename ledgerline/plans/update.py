"""Bringing a stored warehouse up to date, comparing two loads, and erasing customers.

Sales lines, the only table that keeps growing, are appended: a delivery's lines
are parsed, cleaned and keyed by themselves. Master records replace the
stored rows of their key. What follows from a table is rebuilt only if the
table got records, and earlier sales facts only if the surrogate keys of
their customers or products changed. All tables of an update, the register
of taken files and the quarantine become current in one commit.

Erasing customers rewrites the tables that hold personal data and what follows
from them, also in one commit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF, DEFAULT_RUN_AT
from ledgerline.functions.text import key
from ledgerline.plans import erasure, gold
from ledgerline.plans.erasure import customer_number, without_erased
from ledgerline.plans.jobs import PROVENANCE, REJECTS, TAKEN_FILES, bronze_sales_with_origin, file_register, untaken_files
from ledgerline.plans.silver import LazySilver, clean_sales
from ledgerline.plans.storage import TableStore, Transaction
from ledgerline.session import stored
from ledgerline.sources import feeds
from ledgerline.sources.schemas import BRONZE, BRONZE_TABLES, GOLD, SILVER
from ledgerline.streaming.feeds import CUSTOMER_BASE, CUSTOMERS, ORIGINS

SALES = "crm_sls_details"
CUSTOMER_SOURCES = {"crm_cust_info", "erp_cust_info", "erp_cust_loc"}
PRODUCT_SOURCES = {"crm_prd_info", "erp_prd_cat"}


def record_key(table: str) -> Column:
    """What identifies a master record: a delivered record replaces the stored rows with the same value."""
    return {"crm_cust_info": F.col("cst_id"), "crm_prd_info": F.col("prd_id"), "erp_cust_info": customer_number("erp_cust_info"),
            "erp_cust_loc": customer_number("erp_cust_loc"), "erp_prd_cat": F.col("id")}[table]


def merge_records(stored: DataFrame, delivered: DataFrame, table: str) -> DataFrame:
    """``stored`` with the latest delivered record of each key in place of its rows there.

    ``delivered`` also has ``received_at``, ``file_name`` and ``line_no``, which order the
    records. Records without a key are left out; stored rows without one stay.
    """
    columns = BRONZE[table].fieldNames()
    latest = delivered.withColumn("_key", record_key(table)).where("_key IS NOT NULL").groupBy("_key").agg(
        F.max_by(F.struct(*columns), F.struct("received_at", "file_name", "line_no")).alias("_row"))
    kept = stored.withColumn("_key", record_key(table)).join(latest.select("_key"), "_key", "left_anti")
    return kept.select(*columns).unionByName(latest.select("_row.*"))


def start_warehouse(store: TableStore, bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF, run_at=DEFAULT_RUN_AT) -> None:
    """Store ``bronze`` as the warehouse's first load, with its silver and gold tables; nothing if there is one already."""
    if store.exists("fact_sales"):
        return
    change = Transaction(store, stage="base")
    for table in BRONZE_TABLES:
        change.replace(bronze_sales_with_origin(bronze[table]) if table == SALES else bronze[table], table)
    silver = LazySilver({t: change.read(t, BRONZE[t]) for t in BRONZE_TABLES}, as_of, run_at)
    for table in BRONZE_TABLES:
        change.replace(silver[table], f"silver_{table}")
    _build_dimensions(change, set(BRONZE_TABLES))
    change.replace(_facts(change, change.read(f"silver_{SALES}", SILVER[SALES])), "fact_sales")
    change.commit()


def _build_dimensions(change: Transaction, changed: set[str]) -> None:
    def silver(table: str) -> DataFrame:
        return change.read(f"silver_{table}", SILVER[table])

    if changed & CUSTOMER_SOURCES:
        change.replace(gold.build_dim_customer(silver("crm_cust_info"), silver("erp_cust_info"), silver("erp_cust_loc")), "dim_customer")
    if changed & PRODUCT_SOURCES:
        change.replace(gold.build_dim_product(silver("crm_prd_info"), silver("erp_prd_cat")), "dim_product")


def _facts(change: Transaction, sales: DataFrame) -> DataFrame:
    return gold.build_fact_sales(sales, change.read("dim_customer", GOLD["dim_customer"]), change.read("dim_product", GOLD["dim_product"]))


def _rekeyed(change: Transaction, dimension: str, natural: Column, surrogate: str, sales: DataFrame, sold: Column) -> bool:
    """Whether an earlier sales line would get another surrogate key from the changed dimension."""
    def pairs(dim: DataFrame) -> DataFrame:
        return dim.select(natural.alias("_id"), surrogate)

    old, new = pairs(change.store.read(dimension, GOLD[dimension])), pairs(change.read(dimension, GOLD[dimension]))
    moved = old.exceptAll(new).union(new.exceptAll(old)).select("_id").distinct()
    return not sales.select(sold.alias("_id")).join(moved, "_id", "left_semi").isEmpty()


def take_deliveries(store: TableStore, feed_lines: DataFrame, as_of=DEFAULT_AS_OF, run_at=DEFAULT_RUN_AT) -> bool:
    """Bring every table of a started warehouse up to date with files not taken before; false if there are none.

    Of a file sent more than once the earliest copy counts. Files of unknown
    feeds are ignored.
    """
    known = feed_lines.where(feeds.bronze_table_of(feeds.feed_name("file_name")).isNotNull())
    fresh = untaken_files(store, known)
    if fresh.isEmpty():
        return False
    parsed = feeds.parse_feed_lines(known.join(fresh, ["file_name", "received_at"], "left_semi"), earliest_copy_only=False)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    change = Transaction(store, stage="update")
    change.append(without_erased(store, feeds.rejected_lines(parsed), REJECTS), REJECTS)
    change.append(file_register(parsed), TAKEN_FILES)

    accepted = parsed.where(F.col("is_data") & F.col("reason").isNull())
    changed = {row[0] for row in accepted.select("bronze_table").distinct().collect()}  # at most the six tables
    for table in sorted(changed - {SALES}):
        records = without_erased(store, feeds.typed_rows(parsed, table, extra=PROVENANCE), table)
        change.replace(merge_records(store.read(table, BRONZE[table]), records, table), table)
    silver = LazySilver({t: change.read(t, BRONZE[t]) for t in BRONZE_TABLES}, as_of, run_at)
    for table in sorted(changed - {SALES}):
        change.replace(silver[table], f"silver_{table}")
    _build_dimensions(change, changed)

    earlier = store.read(f"silver_{SALES}", SILVER[SALES])
    rekeyed = changed & CUSTOMER_SOURCES and _rekeyed(change, "dim_customer", F.col("customer_id"), "customer_key", earlier, F.col("sls_cust_id"))
    rekeyed = rekeyed or changed & PRODUCT_SOURCES and _rekeyed(change, "dim_product", key("product_number"), "product_key", earlier, key("sls_prd_key"))
    if SALES in changed:
        change.append(without_erased(store, feeds.typed_rows(parsed, SALES, extra=PROVENANCE), SALES), SALES)
        change.append(clean_sales(change.added(SALES, BRONZE[SALES]), run_at), f"silver_{SALES}")
    if rekeyed:
        change.replace(_facts(change, change.read(f"silver_{SALES}", SILVER[SALES])), "fact_sales")
    elif SALES in changed:
        change.append(_facts(change, change.added(f"silver_{SALES}", SILVER[SALES])), "fact_sales")
    change.commit()
    parsed.unpersist()
    return True


def update_warehouse(store: TableStore, bronze: dict[str, DataFrame], feed_lines: DataFrame, as_of=DEFAULT_AS_OF,
                     run_at=DEFAULT_RUN_AT) -> DataFrame:
    """``(table_name, rows_before, rows_after)`` of the bronze and gold tables: at the warehouse's first load, and now.

    A store without tables starts with ``bronze``. Taking the same deliveries
    again changes no table.
    """
    start_warehouse(store, bronze, as_of, run_at)
    take_deliveries(store, feed_lines, as_of, run_at)
    store.publish_views(GOLD)
    first = {e["table_name"]: e["row_count"] for e in store.log_entries() if e["stage"] == "base"}
    rows = [(table, first[table], store.row_count(table)) for table in (*BRONZE_TABLES, *GOLD)]
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# Differences between two loads.

def key_range(column: str) -> Column:
    """The range of a key: its text without the last four characters, which about 10,000 consecutive numbers share."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.left(text, F.greatest(F.length(text) - 4, F.lit(0)))


def _range_digests(rows: DataFrame, name: str) -> DataFrame:
    """Rows and an order-free digest of each key range; repeated rows count each time."""
    mark = F.xxhash64(*rows.columns, F.concat_ws("", *[F.col(c).isNull().cast("string") for c in rows.columns]))
    digest = F.struct(F.count("*"), F.sum(F.pmod(mark, F.lit(1 << 31))), F.sum(F.shiftrightunsigned(mark, 33)))
    return rows.groupBy(key_range(rows.columns[0]).alias("_range")).agg(digest.alias(name))


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of key ranges in which two loads of a table differ, with ``copies_before`` and ``copies_after``.

    Only these ranges are compared row by row. NULL equals NULL, and text is
    compared as stored. The first column is the key.
    """
    ranges = _range_digests(before, "_old").join(_range_digests(after, "_new"), "_range", "full_outer").where(
        ~F.col("_old").eqNullSafe(F.col("_new"))).select("_range")

    def held(rows: DataFrame, old: int) -> DataFrame:
        found = rows.withColumn("_range", key_range(rows.columns[0])).join(ranges, "_range", "left_semi")
        return found.select(*rows.columns, F.lit(old).alias("_old"))

    both = held(before, 1).unionByName(held(after, 0))
    return both.groupBy(*before.columns).agg(F.sum("_old").alias("copies_before"), F.sum(1 - F.col("_old")).alias("copies_after"))


def compare_tables(rows: DataFrame, table: str) -> DataFrame:
    """``(table_name, row_key, change, rows_removed, rows_added)`` per key with an added or removed row, from ``differing_rows``."""
    removed, added = F.sum(F.greatest(F.expr("copies_before - copies_after"), F.lit(0))), F.sum(F.greatest(F.expr("copies_after - copies_before"), F.lit(0)))
    keys = rows.groupBy(F.col(rows.columns[0]).cast("string").alias("row_key")).agg(
        removed.alias("rows_removed"), added.alias("rows_added"), F.sum("copies_before").alias("_before"), F.sum("copies_after").alias("_after"))
    change = F.when(F.col("_before") == 0, "added").when(F.col("_after") == 0, "removed").otherwise("changed")
    return keys.where("rows_removed + rows_added > 0").select(F.lit(table).alias("table_name"), "row_key", change.alias("change"),
                                                             "rows_removed", "rows_added")


def compare_loads(store: TableStore, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table and key, the rows that ``after`` added to and removed from ``before``.

    The differing rows themselves are written to ``difference_<table>``, with the
    number of copies in each load.
    """
    change, keys = Transaction(store, stage="compare"), []
    for table in before:
        rows = stored(differing_rows(before[table], after[table].select(before[table].columns)))
        change.replace(rows.where("copies_before <> copies_after"), f"difference_{table}")
        keys.append(compare_tables(rows, table))
    change.commit()
    return reduce(DataFrame.unionByName, keys)


# Erasing customers.

ERASURES = "_erasures"


def erase_customers(store: TableStore, since: dt.date, as_of=DEFAULT_AS_OF, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """``(table_name, rows_before, rows_removed, rows_blanked)``: what erasing customers has taken from each bronze table so far.

    Customers without an order and without a record since ``since`` lose
    their records in every layer, and their sales lines the customer id; sales
    figures stay. Later loads keep them out, so a second run finds nobody and
    changes nothing. Older versions written through ``store`` are deleted;
    ``store.older_versions()`` lists those of earlier runs, for the
    operator to delete.
    """
    customers = store.read("crm_cust_info", BRONZE["crm_cust_info"])
    change = Transaction(store, stage="erase")
    change.append(erasure.inactive_customers(customers, store.read(f"silver_{SALES}", SILVER[SALES]), since), erasure.ERASED_IDS)
    ids = change.added(erasure.ERASED_IDS, erasure.ID_SCHEMA)
    if not ids.isEmpty() or not store.exists(ERASURES):
        change.append(erasure.numbers_of(customers, ids), erasure.ERASED_NUMBERS)
        _erase(change, ids, change.added(erasure.ERASED_NUMBERS, erasure.NUMBER_SCHEMA), as_of, run_at)
        change.commit()
        store.publish_views(GOLD)
    store.remove_own_older_versions()
    return store.read(ERASURES).groupBy("table_name").agg(
        F.min_by("rows_before", "erased_at").alias("rows_before"), F.sum("rows_removed").alias("rows_removed"), F.sum("rows_blanked").alias("rows_blanked"))


def _rows_and_named(rows: DataFrame) -> tuple[int, int]:
    """Number of rows, and of sales lines that name a customer (0 for other tables)."""
    named = F.count("sls_cust_id") if "sls_cust_id" in rows.columns else F.lit(0)
    return tuple(rows.agg(F.count("*"), named).head())


def _erase(change: Transaction, ids: DataFrame, numbers: DataFrame, as_of, run_at) -> None:
    """Rewrite all tables that name the customers, and count what each bronze table lost."""
    store, counts = change.store, []
    for table in (*sorted(CUSTOMER_SOURCES), SALES):
        schema = ORIGINS if table == SALES else BRONZE[table]
        rows = store.read(table, schema)
        change.replace(erasure.without_customers(rows, table, ids, numbers), table)
        (before, named), (after, still_named) = _rows_and_named(rows), _rows_and_named(change.read(table, schema))
        counts.append((table, before, before - after, named - still_named))
    copies = {REJECTS: REJECTS, "crm_cust_info_merged": "crm_cust_info", CUSTOMERS: "crm_cust_info", CUSTOMER_BASE: "crm_cust_info"}
    for name, table in copies.items():
        if store.exists(name):
            change.replace(erasure.without_customers(store.read(name), table, ids, numbers), name)
    silver = LazySilver({t: change.read(t, BRONZE[t]) for t in BRONZE_TABLES}, as_of, run_at)
    for table in (*sorted(CUSTOMER_SOURCES), SALES):
        change.replace(silver[table], f"silver_{table}")
    _build_dimensions(change, CUSTOMER_SOURCES)
    change.replace(_facts(change, change.read(f"silver_{SALES}", SILVER[SALES])), "fact_sales")
    report = store.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_blanked bigint")
    change.append(report.withColumn("erased_at", F.current_timestamp()), ERASURES)
