"""Warehouse jobs that write tables: bronze, silver, gold, checks and incremental loads.

Every job writes through a ``TableStore``: new folders first, then one commit
that makes a stage's tables current together. A failed job therefore leaves
the previous tables readable; the error is recorded in the audit table and
re-raised. Row counts come from observations taken while writing, so no
table is scanned twice to report its size.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import DEFAULT_AS_OF, DEFAULT_RUN_AT
from ledgerline.plans import checks, gold
from ledgerline.plans.erasure import REJECTS, without_erased
from ledgerline.plans.reports import latest_records
from ledgerline.plans.silver import silver_tables
from ledgerline.plans.storage import TableStore, Transaction
from ledgerline.sources import feeds
from ledgerline.sources.csv_files import read_csv_lines
from ledgerline.sources.schemas import BRONZE, BRONZE_TABLES, FEED_FILES, SILVER

AUDIT = "_audit"
#: Delivered files already in the bronze tables, whichever job took them.
TAKEN_FILES = "_taken_files"
#: Where a loaded line came from; kept beside the declared columns of bronze sales.
PROVENANCE = ("file_name", "line_no", "received_at")
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("error", T.StringType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def record_audit(store: TableStore, rows: list[tuple]) -> None:
    """Append audit rows (run, stage, table, rows, status, start, seconds, error).

    A row without a table is the stage total (or the stage's failure).
    """
    if rows:
        store.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{store.root}/{AUDIT}")


def run_stage(store: TableStore, run_id: str, stage: str,
              build: Callable[[], dict[str, DataFrame]], notes: dict[str, str] | None = None) -> dict[str, int]:
    """Write every table of a stage, then commit them together; audit success or failure.

    ``build`` returns ``{table: DataFrame}``; the tables become current only
    if all of them were written.
    """
    started, clock = _now(), time.perf_counter()
    try:
        written, loads, entries = {}, [], []
        for table, df in build().items():
            table_started, table_clock = _now(), time.perf_counter()
            path, rows = store.stage(df, table)
            loads.append((run_id, stage, table, rows, "OK", table_started, time.perf_counter() - table_clock, None))
            written[table] = rows
            entries.append({"table_name": table, "path": path, "run_id": run_id, "stage": stage,
                            "row_count": rows, "note": (notes or {}).get(table)})
        store.commit(entries)
    except Exception as exc:
        record_audit(store, [(run_id, stage, None, None, "FAILED", started,
                              time.perf_counter() - clock, f"{type(exc).__name__}: {exc}")])
        raise
    total = (run_id, stage, None, sum(written.values()), "OK", started, time.perf_counter() - clock, None)
    record_audit(store, [*loads, total])
    return written


def _rows(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Bronze from delivered files.

@contextmanager
def _parsed(feed_lines: DataFrame) -> Iterator[DataFrame]:
    """The parsed lines, kept while seven writes and the counts read them; what a lost executor held is parsed again."""
    parsed = feeds.parse_feed_lines(feed_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield parsed
    finally:
        parsed.unpersist()


def _write_bronze(store: TableStore, parsed: DataFrame, run_id: str) -> None:
    """Replace the six bronze tables and the quarantine in one commit, without customers erased from the store."""
    tables = {**{t: feeds.typed_rows(parsed, t) for t in BRONZE_TABLES}, REJECTS: feeds.rejected_lines(parsed)}
    run_stage(store, run_id, "bronze", lambda: {t: without_erased(store, df, t) for t, df in tables.items()}, notes={REJECTS: "quarantine"})


def load_bronze_feeds(store: TableStore, feed_lines: DataFrame, run_id: str = "bronze") -> DataFrame:
    """Load the six bronze tables and the quarantine from delivered files in one commit."""
    with _parsed(feed_lines) as parsed:
        _write_bronze(store, parsed, run_id)
        counts = {row.bronze_table: row for row in feeds.load_counts(parsed).collect()}
    names = ("files", "rows_loaded", "rows_rejected")
    rows = [(t, *[counts[t][c] if t in counts else 0 for c in names]) for t in BRONZE_TABLES]
    return _rows(store.spark, "bronze_table string, files bigint, rows_loaded bigint, rows_rejected bigint", rows)


# Silver.

def load_silver(store: TableStore, bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                run_at=DEFAULT_RUN_AT, run_id: str = "silver") -> DataFrame:
    """Rebuild the six silver tables with one load timestamp and report rows in and out."""
    rows_in = {t: bronze[t].count() for t in BRONZE_TABLES}
    written = run_stage(store, run_id, "silver", lambda: {
        f"silver_{t}": df for t, df in silver_tables(bronze, as_of, run_at).items()})
    rows = [(t, rows_in[t], written[f"silver_{t}"], "OK") for t in BRONZE_TABLES]
    return _rows(store.spark, "silver_table string, rows_in bigint, rows_out bigint, status string", rows)


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read(f"silver_{t}", SILVER[t]) for t in BRONZE_TABLES}


def read_bronze(store: TableStore) -> dict[str, DataFrame]:
    return {t: store.read(t, BRONZE[t]) for t in BRONZE_TABLES}


# Gold.

GOLD_TABLES = ("dim_customer", "dim_product", "fact_sales")


def publish_gold(store: TableStore, silver: dict[str, DataFrame], run_id: str = "gold") -> DataFrame:
    """Write both dimensions and the fact from one silver snapshot, commit together, publish views."""
    def build():
        dim_c = gold.build_dim_customer(silver["crm_cust_info"], silver["erp_cust_info"], silver["erp_cust_loc"])
        dim_p = gold.build_dim_product(silver["crm_prd_info"], silver["erp_prd_cat"])
        fact = gold.build_fact_sales(silver["crm_sls_details"], dim_c, dim_p)
        return {"dim_customer": dim_c, "dim_product": dim_p, "fact_sales": fact}
    written = run_stage(store, run_id, "gold", build)
    store.publish_views(GOLD_TABLES)
    return _rows(store.spark, "gold_table string, row_count bigint", [(t, written[t]) for t in GOLD_TABLES])


# Quality checks.

def run_quality_checks(store: TableStore, bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                       as_of=DEFAULT_AS_OF, run_id: str = "checks") -> DataFrame:
    """Run the 22 checks with one ``as_of``, store each result, report the rows each returned."""
    builders = checks.quality_checks(bronze, silver, as_of)
    written = run_stage(store, run_id, "checks", lambda: {
        f"check_{name}": build() for name, build in builders.items()})
    return _rows(store.spark, "check_name string, result_rows bigint",
                 [(name, written[f"check_{name}"]) for name in checks.QUALITY_CHECKS])


# The whole refresh, resumable.

STAGES = ("bronze", "silver", "gold", "checks")


def delivery_fingerprint(feed_lines: DataFrame) -> str:
    """Number and combined hash of the delivered copies (file name and arrival), whatever their order."""
    copies = feed_lines.select("file_name", "received_at").distinct()
    count, combined = copies.agg(F.count("*"), F.bit_xor(F.xxhash64("file_name", "received_at"))).head()
    return f"{count}-{combined or 0:x}"


def refresh_warehouse(store: TableStore, feed_lines: DataFrame, as_of=DEFAULT_AS_OF,
                      run_at=DEFAULT_RUN_AT) -> DataFrame:
    """Delivered files -> bronze -> silver -> gold -> checks, resuming after a stop.

    The run id is derived from the parameters and the delivered files, so a
    restart over the same deliveries skips every stage already committed for
    it and redoes only the first incomplete one onwards, while new deliveries
    start a new run; a stage either committed all its tables or none.
    """
    run_id = f"refresh:{as_of}:{run_at}:{delivery_fingerprint(feed_lines)}"
    done = store.committed_stages(run_id)
    if "bronze" not in done:
        with _parsed(feed_lines) as parsed:
            _write_bronze(store, parsed, run_id)
    if "silver" not in done:
        bronze = read_bronze(store)
        run_stage(store, run_id, "silver", lambda: {
            f"silver_{t}": df for t, df in silver_tables(bronze, as_of, run_at).items()})
    if "gold" not in done:
        silver = read_silver(store)
        publish_gold(store, silver, run_id)
    if "checks" not in done:
        run_quality_checks(store, read_bronze(store), read_silver(store), as_of, run_id)
    store.publish_views(GOLD_TABLES)
    return refresh_report(store, run_id)


def refresh_report(store: TableStore, run_id: str) -> DataFrame:
    """One row per stage and table of a run, from the commit log."""
    log = store.commits().where((F.col("run_id") == run_id) & F.col("note").isNull())
    name = (F.when(F.col("stage") == "silver", F.regexp_replace("table_name", "^silver_", ""))
             .when(F.col("stage") == "checks", F.regexp_replace("table_name", "^check_", ""))
             .otherwise(F.col("table_name")))
    rows = log.select("stage", name.alias("table_name"), "row_count", F.lit("OK").alias("status")).collect()
    return store.spark.createDataFrame(rows, "stage string, table_name string, row_count bigint, status string")


# Incremental sales files.

def untaken_files(store: TableStore, feed_lines: DataFrame, register: str = TAKEN_FILES) -> DataFrame:
    """``(file_name, received_at)`` of the earliest copy of each file that is not in the register yet."""
    firsts = feed_lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    if store.exists(register):
        firsts = firsts.join(store.read(register).select("file_name"), "file_name", "left_anti")
    return firsts


def file_register(parsed: DataFrame) -> DataFrame:
    """One row per file of ``parsed`` with its accepted and rejected data lines, as the register of taken files keeps it."""
    return parsed.groupBy("file_name", "feed").agg(
        F.min("received_at").alias("received_at"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).cast("bigint").alias("rows_loaded"),
        F.count_if(F.col("is_data") & F.col("reason").isNotNull()).cast("bigint").alias("rows_rejected")).select(
        "file_name", "received_at", "feed", "rows_loaded", "rows_rejected")


def bronze_sales_with_origin(sales: DataFrame) -> DataFrame:
    """Earlier sales rows with the columns that tell a delivered line's origin, here unknown."""
    kinds = {f.name: f.dataType for f in FEED_FILES.fields}
    return sales.select(*[F.lit(None).cast(kinds[c]).alias(c) for c in PROVENANCE], *BRONZE["crm_sls_details"].fieldNames())


def incremental_feed_load(store: TableStore, feed_lines: DataFrame, base_sales: DataFrame | None = None,
                          max_files_per_batch: int | None = None) -> DataFrame:
    """Append newly delivered sales files to bronze sales once each, in arrival order.

    The register of taken files is committed together with the appended rows
    and the quarantined lines, so a restart skips exactly the files whose
    rows are already visible. Re-sent copies of a taken file are ignored, also
    if the stream of the same store took it.
    """
    if base_sales is not None and not store.exists("crm_sls_details"):
        store.replace(bronze_sales_with_origin(base_sales), "crm_sls_details", stage="base")
    sales = feed_lines.where(F.col("file_name").contains("sales_details_") & (feeds.feed_name("file_name") == "sales_details"))
    while True:
        batch = untaken_files(store, sales)
        if max_files_per_batch:
            batch = batch.orderBy("received_at", "file_name").limit(max_files_per_batch)
        if batch.isEmpty():
            break
        parsed = feeds.parse_feed_lines(sales.join(batch.select("file_name"), "file_name", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
        change = Transaction(store, stage="incremental")
        change.append(without_erased(store, feeds.typed_rows(parsed, "crm_sls_details", extra=PROVENANCE), "crm_sls_details"), "crm_sls_details")
        change.append(without_erased(store, feeds.rejected_lines(parsed), REJECTS), REJECTS)
        change.append(file_register(parsed), TAKEN_FILES)
        change.commit()
        parsed.unpersist()
        if not max_files_per_batch:
            break
    return store.read(TAKEN_FILES).where(F.col("feed") == "sales_details").groupBy("file_name").agg(
        F.min("received_at").alias("received_at"), F.sum("rows_loaded").alias("rows_loaded"), F.sum("rows_rejected").alias("rows_rejected"))


# Customer upserts from weekly files.

CUSTOMER_ORDER = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gendr"]
CUSTOMER_COLUMNS = BRONZE["crm_cust_info"].fieldNames()


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    return latest_records(customers.select(*CUSTOMER_COLUMNS), ["cst_id"], CUSTOMER_ORDER)


def merge_customers(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Newest delta row per id wins over the base row; ``source`` says which.

    ``delta`` has the customer columns plus ``received_at`` and ``line_no``,
    which order the delivered records.
    """
    newest = delta.where(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in CUSTOMER_COLUMNS[1:]]),
                 F.struct("received_at", "line_no")).alias("_row"))
    delta_rows = newest.select("cst_id", *[F.col(f"_row.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]],
                               F.lit("feed").alias("source"))
    base_rows = latest_customer_rows(base).join(delta_rows.select("cst_id"), "cst_id", "left_anti").withColumn(
        "source", F.lit("base"))
    return delta_rows.unionByName(base_rows)


def customer_delta(feed_lines: DataFrame) -> DataFrame:
    """Accepted cust_info lines (earliest copy of each file) with their arrival order."""
    cust = feed_lines.where(feeds.feed_name("file_name") == "cust_info")
    parsed = feeds.parse_feed_lines(cust)
    return feeds.typed_rows(parsed, "crm_cust_info", extra=("received_at", "line_no"))


def upsert_customers_from_feed(store: TableStore, customers: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Replace the merged customer table atomically; a rerun with the same files changes nothing."""
    merged = without_erased(store, merge_customers(customers, customer_delta(feed_lines)), "crm_cust_info")
    store.replace(merged, "crm_cust_info_merged", stage="upsert")
    return store.read("crm_cust_info_merged")


# Bronze from a folder of source CSV files.

def load_bronze_csv(store: TableStore, source_dir: str, run_id: str = "bronze-csv") -> DataFrame:
    """Load the CSV files below ``source_dir`` into the six bronze tables and the quarantine in one commit.

    A file's name tells its table; files with other names are ignored. Every
    line after a header is loaded or rejected, and counted per table.
    """
    counts = load_bronze_feeds(store, read_csv_lines(store.spark, source_dir), run_id)
    return counts.select("bronze_table", "files", (F.col("rows_loaded") + F.col("rows_rejected")).alias("data_lines"),
                         "rows_loaded", "rows_rejected")
