"""Loading a folder of source CSV files agrees with the delivered-line rules."""

import os
import tempfile

from ledgerline.plans import jobs
from ledgerline.plans.storage import TableStore
from ledgerline.sources import feeds
from ledgerline.sources.csv_files import ingest_csv, read_csv_lines
from ledgerline.sources.schemas import BRONZE


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")


def test_csv_ingest_matches_line_rules(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Rows made up for the test, one per rule.
    lines = ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
             "SO1,P1,7,20250101,20250102,20250103,10,1,10",
             "SO2,P1,7,20250101,20250102,20250103,10, 1,10",
             "SO3,P1,7,20250101,20250102,20250103,10,1",
             "SO4,\"P,1\",7,20250101,20250102,20250103,10,1,10",
             "SO5,P1,,,,,,,",
             "SO6" + "X" * 60 + ",P1,7,20250101,20250102,20250103,10,1,10"]
    _write(f"{folder}/sales.csv", lines)
    rows, rejects = ingest_csv(spark, f"{folder}/sales.csv", "crm_sls_details")
    assert sorted(r.sls_ord_num for r in rows.collect()) == ["SO1", "SO5"]
    assert len(rejects.collect()) == 4

    feed = spark.createDataFrame(
        [("x/sales_details_20250101.csv", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string").selectExpr(
        "file_name", "timestamp_ntz'2025-01-01 00:00:00' as received_at", "line_no", "line")
    parsed = feeds.parse_feed_lines(feed)
    assert sorted(tuple(r) for r in rows.collect()) == sorted(
        tuple(r) for r in feeds.typed_rows(parsed, "crm_sls_details").collect())


def test_load_bronze_csv_writes_every_table(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="src-")
    files = {"crm_cust_info": "source_crm/cust_info.csv", "crm_prd_info": "source_crm/prd_info.csv",
             "crm_sls_details": "source_crm/sales_details.csv", "erp_cust_info": "source_erp/CUST_AZ12.csv",
             "erp_cust_loc": "source_erp/LOC_A101.csv", "erp_prd_cat": "source_erp/PX_CAT_G1V2.csv"}
    for table, rel in files.items():
        header = ",".join(BRONZE[table].fieldNames())
        _write(f"{folder}/{rel}", [header])
    _write(f"{folder}/source_erp/PX_CAT_G1V2.csv", ["ID,CAT,SUBCAT,MAINTENANCE", "BK-RD,Bikes,Road Bikes,Yes",
                                                    "AC-HE,Accessories,Helmets"])
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    counts = {r.bronze_table: (r.rows_loaded, r.rows_rejected) for r in jobs.load_bronze_csv(store, folder).collect()}
    assert counts["erp_prd_cat"] == (1, 1)
    assert counts["crm_sls_details"] == (0, 0)


def test_blank_lines_are_rejected_with_their_numbers(spark):
    folder = tempfile.mkdtemp(prefix="blank-")
    _write(f"{folder}/source_erp/PX_CAT_G1V2.csv", ["ID,CAT,SUBCAT,MAINTENANCE", "", "BK-RD,Bikes,Road Bikes,Yes", " ", ""])
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    counts = {r.bronze_table: tuple(r)[1:] for r in jobs.load_bronze_csv(store, folder).collect()}
    assert counts["erp_prd_cat"] == (1, 4, 1, 3)
    assert len(counts) == 6 and counts["crm_cust_info"] == (0, 0, 0, 0)
    assert sorted((r.line_no, r.reason) for r in store.read(jobs.REJECTS).collect()) == [
        (2, "empty line"), (4, "expected 4 fields, found 1"), (5, "empty line")]


def test_lines_keep_their_numbers_when_files_are_read_in_blocks(spark):
    folder = tempfile.mkdtemp(prefix="blocks-")
    for name in "ab":
        _write(f"{folder}/{name}.csv", [f"{name}{n}" for n in range(1, 400)])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = read_csv_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(lines) == 2 * 399
    assert all(r.line.strip() == f"{r.file_name[-5]}{r.line_no}" for r in lines)
