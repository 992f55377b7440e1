"""Keeping a warehouse up to date: equality with a full rebuild, reruns, and comparing loads."""

import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.plans import jobs, update
from ledgerline.plans.storage import TableStore
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources import feeds
from ledgerline.sources.schemas import BRONZE, FEED_FILES, GOLD
from ledgerline.sources.tables import read_bronze_tables, read_feed_files
from tests.feed_rules import feed_of, parse_line


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="update-"))


def _cleaned(table, row):
    """The key by which a delivered record replaces stored ones, in plain Python."""
    if table == "erp_cust_info" and row[0].upper().startswith("NAS"):
        return row[0][3:].rstrip(" ").upper()
    if table == "erp_cust_loc":
        return row[0].replace("-", "").rstrip(" ").upper()
    return row[0].rstrip(" ").upper() if table.startswith("erp_cust") else row[0]


def _expected_bronze(bronze, lines):
    """Every bronze table after all deliveries."""
    tables = {t: [tuple(r) for r in df.collect()] for t, df in bronze.items()}
    first = {}
    for name, at, _, _ in lines:
        first[name] = min(first.get(name, at), at)
    latest = {t: {} for t in tables}
    names = {"cust_info": "crm_cust_info", "prd_info": "crm_prd_info", "sales_details": "crm_sls_details", "CUST_AZ12": "erp_cust_info",
             "LOC_A101": "erp_cust_loc", "PX_CAT_G1V2": "erp_prd_cat"}
    for name, at, line_no, line in sorted(lines, key=lambda r: (r[1], r[0], r[2])):
        table = names.get(feed_of(name))
        if table is None or at != first[name] or line_no == 1:
            continue
        values, reason = parse_line(table, line)
        if reason is None and table == "crm_sls_details":
            tables[table].append(values)
        elif reason is None and values[0] is not None:
            latest[table][_cleaned(table, values)] = values
    for table, records in latest.items():
        kept = [r for r in tables[table] if r[0] is None or _cleaned(table, r) not in records]
        tables[table] = kept + list(records.values())
    return tables


def test_update_equals_a_full_rebuild_and_a_rerun_changes_nothing(spark, odd_dir):
    bronze, feed = read_bronze_tables(spark, odd_dir), read_feed_files(spark, odd_dir)
    lines = [tuple(r.values()) for r in pq.read_table(f"{odd_dir}/feed_files.parquet", columns=FEED_FILES.fieldNames()).to_pylist()]
    expected = _expected_bronze(bronze, lines)
    rebuilt = Warehouse(spark, "", bronze={t: spark.createDataFrame(rows, BRONZE[t]) for t, rows in expected.items()})
    star = {"dim_customer": rebuilt.dim_customer, "dim_product": rebuilt.dim_product, "fact_sales": rebuilt.fact_sales}

    store = _store(spark)
    update.start_warehouse(store, bronze)
    middle = sorted({at for _, at, _, _ in lines})[len({at for _, at, _, _ in lines}) // 2]
    assert update.take_deliveries(store, feed.where(F.col("received_at") <= F.lit(middle)))
    report = {r.table_name: (r.rows_before, r.rows_after) for r in update.update_warehouse(store, bronze, feed).collect()}
    for table, rows in expected.items():
        assert _rows(store.read(table, BRONZE[table])) == Counter(rows), table
        assert report[table] == (bronze[table].count(), len(rows))
    for table, df in star.items():
        assert _rows(store.read(table, GOLD[table]).select(df.columns)) == _rows(df), table
        assert report[table][1] == df.count()
    rejects = {(r.file_name, r.line_no) for r in feeds.rejected_lines(feeds.parse_feed_lines(feed)).collect()}
    assert {(r.file_name, r.line_no) for r in store.read(jobs.REJECTS).collect()} == rejects
    commits = len(store.log_entries())
    assert not update.take_deliveries(store, feed) and len(store.log_entries()) == commits


def test_new_sales_are_appended_while_the_dimensions_stay(spark, odd_dir):
    """One made-up line, delivered alone."""
    store = _store(spark)
    update.start_warehouse(store, read_bronze_tables(spark, odd_dir))
    rows = [("a/sales_details_20250901.csv", None, 1, "header"), ("a/sales_details_20250901.csv", None, 2, "SO1,P1,11000,20250901,20250902,20250903,10,1,10")]
    feed = spark.createDataFrame(rows, FEED_FILES).withColumn("received_at", F.lit("2025-09-01 08:00:00").cast("timestamp_ntz"))
    before = {t: store.current_paths(t) for t in GOLD}
    assert update.take_deliveries(store, feed)
    assert store.current_paths("fact_sales")[:-1] == before["fact_sales"]
    assert [store.current_paths(t) for t in ("dim_customer", "dim_product")] == [before["dim_customer"], before["dim_product"]]


def test_comparing_loads_equals_brute_force(spark):
    rng = random.Random(4)
    columns = "id string, a int, b string"
    old = [(rng.choice([None, "SO10001", "SO10002", "SO20001", f"SO{k}"]), rng.choice([None, 1, 2]), rng.choice([None, "x", "X", "x "])) for k in range(30_000, 30_150)]
    new = rng.sample(old, 120) + [("SO10001", None, "x"), ("SO99999", 1, None), ("SO99999", 1, None)]
    frames = {"old": spark.createDataFrame(old, columns), "new": spark.createDataFrame(new, columns)}

    def expected(a, b):
        a, b, out = Counter(a), Counter(b), {}
        for key in {r[0] for r in a | b}:
            gone = sum(n for r, n in (a - b).items() if r[0] == key)
            come = sum(n for r, n in (b - a).items() if r[0] == key)
            if gone + come:
                kind = "added" if not any(r[0] == key for r in a) else "removed" if not any(r[0] == key for r in b) else "changed"
                out["t", key] = (kind, gone, come)
        return out

    for a, b in (("old", "new"), ("new", "old"), ("old", "old")):
        store = _store(spark)
        got = {(r.table_name, r.row_key): tuple(r)[2:] for r in update.compare_loads(store, {"t": frames[a]}, {"t": frames[b]}).collect()}
        rows = {"old": old, "new": new}
        assert got == expected(rows[a], rows[b])
        differing = {tuple(r)[:3]: (r.copies_before, r.copies_after) for r in store.read("difference_t").collect()}
        assert differing == {r: (Counter(rows[a])[r], Counter(rows[b])[r]) for r in (Counter(rows[a]) - Counter(rows[b])) | (Counter(rows[b]) - Counter(rows[a]))}


def test_a_second_csv_load_replaces_the_first(spark, tmp_path):
    """Two made-up source folders loaded into one store."""
    store, header = _store(spark), "id,cat,subcat,maintenance\n"
    for turn, lines in enumerate((["AA-AA,Bikes,Road,Yes", "BB-BB,Bikes,City,No"], ["CC-CC,Parts,,No"])):
        folder = tmp_path / str(turn) / "source_erp"
        folder.mkdir(parents=True)
        (folder / "PX_CAT_G1V2.csv").write_text(header + "\n".join(lines) + "\n")
        jobs.load_bronze_csv(store, str(tmp_path / str(turn)))
        assert sorted(r.id for r in store.read("erp_prd_cat").collect()) == [line[:5] for line in lines]
