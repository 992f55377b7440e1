"""Sales lines that wait for their customer: equality with plain Python, restarts and repeated deliveries."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.storage import TableStore
from ledgerline.sources import feeds
from ledgerline.sources.schemas import BRONZE, FEED_FILES
from ledgerline.sources.tables import read_bronze, read_feed_files
from ledgerline.streaming.waiting import HoldingIngestStream


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _expected(base, feed):
    parsed = feeds.parse_feed_lines(feed)
    known = {}
    for r in feeds.typed_rows(parsed, "crm_cust_info", extra=("received_at",)).collect():
        known[r.cst_id] = min(known.get(r.cst_id, r.received_at), r.received_at)
    start, out = {r.cst_id for r in base.select("cst_id").collect()}, Counter()
    for r in feeds.typed_rows(parsed, "crm_sls_details", extra=("file_name", "line_no", "received_at")).collect():
        since = r.received_at if r.sls_cust_id in start else known.get(r.sls_cust_id)
        released = None if r.sls_cust_id is None or since is None else max(since, r.received_at)
        out[r.file_name, r.line_no, r.sls_ord_num, r.sls_cust_id, r.received_at, released] += 1
    return out


@pytest.mark.parametrize("known_at_start", [True, False])
def test_lines_are_released_with_their_customer(spark, odd_dir, known_at_start):
    """Deliveries come in two parts with a restart between; the second part lands twice."""
    feed, base = read_feed_files(spark, odd_dir), read_bronze(spark, odd_dir, "crm_cust_info")
    base = base if known_at_start else base.where("cst_id % 2 = 0")
    landing, store = tempfile.mkdtemp(prefix="landing-") + "/in", tempfile.mkdtemp(prefix="waiting-")
    middle = feed.agg(F.expr("percentile_approx(CAST(received_at AS timestamp), 0.5)")).first()[0]
    early = F.col("received_at") <= F.lit(middle).cast("timestamp_ntz")
    for part in (feed.where(early), feed.where(~early), feed.where(~early)):
        part.repartition(3, "file_name").write.mode("append").parquet(landing)
        job = HoldingIngestStream(spark, landing, TableStore(spark, store), base, max_files_per_trigger=4)
        job.run_available()
    assert _rows(job.all_lines()) == _expected(base, feed)


def test_a_customer_releases_lines_that_wait(spark):
    """Made-up deliveries: two lines wait, one customer arrives a week later, out of order with a newer record."""
    rows = [("a/sales_details_20250106.csv", "2025-01-06", 2, "SO1,P,7,20250101,20250102,20250103,10,1,10"),
            ("a/sales_details_20250106.csv", "2025-01-06", 3, "SO2,P,8,20250101,20250102,20250103,10,1,10"),
            ("a/sales_details_20250106.csv", "2025-01-06", 4, "SO3,P,,20250101,20250102,20250103,10,1,10"),
            ("a/cust_info_20250120.csv", "2025-01-20", 2, "7,AW7,Ann,Example,M,F,2025-01-01"),
            ("a/cust_info_20250113.csv", "2025-01-13", 2, "7,AW7,Ann,Example,M,F,2025-01-01")]
    landing = tempfile.mkdtemp(prefix="landing-") + "/in"
    job = HoldingIngestStream(spark, landing, TableStore(spark, tempfile.mkdtemp(prefix="waiting-")), spark.createDataFrame([], BRONZE["crm_cust_info"]))
    waiting = []
    for file in dict.fromkeys(r[0] for r in rows):
        lines = spark.createDataFrame([(f, None, n, line) for f, _, n, line in rows if f == file], FEED_FILES)
        day = next(r[1] for r in rows if r[0] == file)
        lines.withColumn("received_at", F.lit(day).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(landing)
        job.run_available()
        waiting.append({r.sls_ord_num for r in job.waiting().collect()})
    assert waiting == [{"SO1", "SO2"}, {"SO2"}, {"SO2"}]
    assert {r.sls_ord_num: r.released_at and str(r.released_at)[:10] for r in job.all_lines().collect()} == {"SO1": "2025-01-13", "SO2": None, "SO3": None}


def test_customers_are_never_broadcast(spark):
    """Files of customer ids are small, but hold more ids than the driver can send to every task."""
    line = ("a/sales_details_20250106.csv", None, 2, "SO1,P,7,20250101,20250102,20250103,10,1,10")
    landing = tempfile.mkdtemp(prefix="landing-") + "/in"
    base = spark.createDataFrame([(7,)], "cst_id bigint").select("cst_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE["crm_cust_info"].fields[1:]])
    spark.createDataFrame([line], FEED_FILES).withColumn("received_at", F.lit("2025-01-06").cast("timestamp_ntz")).write.parquet(landing)
    job = HoldingIngestStream(spark, landing, TableStore(spark, tempfile.mkdtemp(prefix="waiting-")), base)
    job.run_available()
    plan = job.released()._jdf.queryExecution().executedPlan().toString()
    assert job.released().count() == 1
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
