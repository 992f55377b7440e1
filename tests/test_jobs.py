"""Jobs that write tables: atomic replacement, resume, exactly-once appends, upserts."""

import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.plans.storage import TableStore
from ledgerline.sources.tables import read_bronze_tables, read_feed_files
from tests.feed_rules import feed_of, parse_feed


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_write_keeps_previous_version(spark):
    store = _store(spark)
    store.replace(spark.range(3).toDF("x"), "t")
    broken = spark.range(5).toDF("x").withColumn("x", F.when(F.col("x") == 4, F.raise_error(F.lit("boom")))
                                                   .otherwise(F.col("x")))
    with pytest.raises(Exception):
        jobs.run_stage(store, "r1", "s", lambda: {"t": broken})
    assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2]
    audit = spark.read.parquet(f"{store.root}/_audit").collect()
    assert [a.status for a in audit] == ["FAILED"]


def test_bronze_load_counts_and_rerun(spark, sf_small):
    store = _store(spark)
    feed = read_feed_files(spark, sf_small)
    first = {r.bronze_table: r for r in jobs.load_bronze_feeds(store, feed).collect()}
    data_lines = {t: 0 for t in first}
    from ledgerline.sources.schemas import FEED_TABLES
    rows = pq.read_table(f"{sf_small}/feed_files.parquet").to_pylist()
    earliest = {}
    for r in rows:
        earliest[r["file_name"]] = min(earliest.get(r["file_name"], r["received_at"]), r["received_at"])
    for r in rows:
        if r["line_no"] > 1 and r["received_at"] == earliest[r["file_name"]]:
            data_lines[FEED_TABLES[feed_of(r["file_name"])]] += 1
    for t, r in first.items():
        assert r.rows_loaded + r.rows_rejected == data_lines[t]
    before = {t: _rows(store.read(t)) for t in first}
    audit = spark.read.parquet(f"{store.root}/_audit").collect()
    totals = [a for a in audit if a.table_name is None]
    assert len(totals) == 1 and totals[0].status == "OK"
    loads = [a for a in audit if a.table_name is not None]
    assert totals[0].row_count == sum(a.row_count for a in loads)
    assert len({a.started_at for a in loads}) == len(loads) and sum(a.seconds for a in loads) <= totals[0].seconds
    jobs.load_bronze_feeds(store, feed)
    assert {t: _rows(store.read(t)) for t in first} == before


def test_refresh_resumes_after_a_stop(spark, sf_small, monkeypatch):
    feed = read_feed_files(spark, sf_small)
    whole = _store(spark)
    expected = _rows(jobs.refresh_warehouse(whole, feed))

    stopped = _store(spark)
    real = jobs.run_quality_checks

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")
    monkeypatch.setattr(jobs, "run_quality_checks", stop)
    with pytest.raises(RuntimeError):
        jobs.refresh_warehouse(stopped, feed)
    assert stopped.committed_stages(stopped.commits().where("stage = 'gold'").head()["run_id"]) == {"bronze", "silver", "gold"}
    monkeypatch.setattr(jobs, "run_quality_checks", real)
    assert _rows(jobs.refresh_warehouse(stopped, feed)) == expected
    for table in ("fact_sales", "dim_customer", "check_dq_issue_summary"):
        assert _rows(stopped.read(table)) == _rows(whole.read(table))
    assert len([r for r in expected if r[0] == "checks"]) == 22


def test_incremental_batches_equal_one_pass_and_rerun_adds_nothing(spark, sf_small):
    feed = read_feed_files(spark, sf_small)
    base = read_bronze_tables(spark, sf_small)["crm_sls_details"]
    one = _store(spark)
    once = _rows(jobs.incremental_feed_load(one, feed, base_sales=base))
    batched = _store(spark)
    in_batches = _rows(jobs.incremental_feed_load(batched, feed, base_sales=base, max_files_per_batch=25))
    assert once == in_batches
    assert _rows(one.read("crm_sls_details")) == _rows(batched.read("crm_sls_details"))
    jobs.incremental_feed_load(one, feed, base_sales=base)
    sales = _rows(one.read("crm_sls_details"))
    assert sales == _rows(batched.read("crm_sls_details"))
    accepted, _ = parse_feed([(r["file_name"], r["received_at"], r["line_no"], r["line"])
                              for r in pq.read_table(f"{sf_small}/feed_files.parquet").to_pylist()])
    assert sum(sales.values()) == base.count() + len(accepted["crm_sls_details"])


def test_upsert_matches_brute_force(spark, odd_dir):
    store = _store(spark)
    customers = read_bronze_tables(spark, odd_dir)["crm_cust_info"]
    merged = {r.cst_id: tuple(r) for r in
              jobs.upsert_customers_from_feed(store, customers, read_feed_files(spark, odd_dir)).collect()}
    rows = [(r["file_name"], r["received_at"], r["line_no"], r["line"])
            for r in pq.read_table(f"{odd_dir}/feed_files.parquet").to_pylist()]
    # brute force: newest feed line per id, else the newest base row
    expected = {}
    base = [tuple(r) for r in customers.collect() if r.cst_id is not None]

    def rank(r):
        return ((r[6] is not None, r[6]),) + tuple((v is not None, v or "") for v in r[1:6])
    for r in sorted(base, key=rank):
        expected[r[0]] = r + ("base",)
    first = {}
    for f, at, _, _ in rows:
        first[f] = min(first.get(f, at), at)
    from tests.feed_rules import parse_line
    lines = sorted((at, n, line) for f, at, n, line in rows
                   if feed_of(f) == "cust_info" and at == first[f] and n > 1)
    for _, _, line in lines:
        values, reason = parse_line("crm_cust_info", line)
        if reason is None and values[0] is not None:
            expected[values[0]] = values + ("feed",)
    assert merged == expected


def test_changed_source_files_change_the_next_result(spark, odd_dir):
    """No result of an earlier state of the files is kept."""
    import shutil
    import tempfile
    from pathlib import Path

    from ledgerline import catalog
    folder = Path(tempfile.mkdtemp(prefix="changing-"))
    for file in Path(odd_dir).glob("*.parquet"):
        if file.name.startswith(("crm_", "erp_")):
            shutil.copyfile(file, folder / file.name)
    before = catalog.dim_customer(spark, str(folder)).count()
    few = spark.read.parquet(f"{odd_dir}/crm_cust_info.parquet").limit(7).toPandas()
    few.to_parquet(folder / "crm_cust_info.parquet")
    assert before > 7 == catalog.dim_customer(spark, str(folder)).count()
