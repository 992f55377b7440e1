"""Invariants of the warehouse that hold for any input."""

import tempfile

from pyspark.sql import functions as F

from ledgerline.functions.text import key
from ledgerline.plans import gold, jobs
from ledgerline.plans.silver import silver_tables
from ledgerline.plans.storage import TableStore
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import read_bronze_tables


def test_silver_keeps_every_row(spark, odd_dir):
    bronze = read_bronze_tables(spark, odd_dir)
    silver = silver_tables(bronze)
    for name in bronze:
        assert silver[name].count() == bronze[name].count(), name


def test_one_open_version_per_key_with_known_starts(spark, odd_dir):
    bronze = read_bronze_tables(spark, odd_dir)
    raw = bronze["crm_prd_info"].select("prd_id", key("prd_key").alias("k"), "prd_start_dt")
    known = raw.groupBy("k").agg(F.count_if(F.col("prd_start_dt").isNull()).alias("nulls")).where("nulls = 0")
    silver = silver_tables(bronze)["crm_prd_info"].select("prd_id", "prd_end_dt")
    opened = raw.join(silver, "prd_id").join(known, "k", "left_semi").groupBy("k").agg(
        F.count_if(F.col("prd_end_dt").isNull()).alias("open"))
    assert {r.open for r in opened.collect()} == {1}


def test_surrogate_keys_do_not_depend_on_partitioning(spark, odd_dir):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            wh = Warehouse(spark, odd_dir)
            results.append(sorted(tuple(r) for r in wh.dim_product.select("product_key", "product_id").collect()))
            keys = [r.customer_key for r in wh.dim_customer.collect()]
            assert sorted(keys) == list(range(1, len(keys) + 1))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    assert [k for k, _ in results[0]] == list(range(1, len(results[0]) + 1))


def test_fact_rows_follow_the_dimension_keys(spark, odd_dir):
    """Each sale yields max(1, matching customer rows) x max(1, matching product rows) fact rows."""
    wh = Warehouse(spark, odd_dir)
    customers = wh.dim_customer.groupBy(F.col("customer_id").alias("c")).agg(F.count(F.lit(1)).alias("nc"))
    products = wh.dim_product.groupBy(key("product_number").alias("p")).agg(F.count(F.lit(1)).alias("np"))
    sales = wh.bronze["crm_sls_details"].select(F.col("sls_cust_id").alias("c"), key("sls_prd_key").alias("p"))
    expected = (sales.join(customers, "c", "left").join(products, "p", "left")
                .agg(F.sum(F.coalesce("nc", F.lit(1)) * F.coalesce("np", F.lit(1)))).first()[0])
    assert wh.fact_sales.count() == expected
    assert wh.sales_flat.count() == expected


def test_rerun_changes_only_the_load_time(spark, odd_dir):
    bronze = read_bronze_tables(spark, odd_dir)
    first = silver_tables(bronze, run_at="2026-01-01 00:00:00")
    second = silver_tables(bronze, run_at="2026-02-01 12:00:00")
    for name in first:
        a = first[name].drop("loaded_at")
        b = second[name].drop("loaded_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        assert second[name].select("loaded_at").distinct().count() == 1


def test_published_gold_answers_sql(spark, sf_small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="gold-"))
    wh = Warehouse(spark, sf_small)
    counts = {r.gold_table: r.row_count for r in jobs.publish_gold(store, wh.silver).collect()}
    joined = spark.sql("""SELECT count(*) AS n FROM fact_sales f
                          LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
                          LEFT JOIN dim_product p ON f.product_key = p.product_key""").first().n
    assert joined == counts["fact_sales"]
    orphan_keys = spark.sql("""SELECT count(*) AS n FROM fact_sales f
                               WHERE f.customer_key IS NOT NULL
                                 AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer)""").first().n
    assert orphan_keys == 0
    flat = gold.flat_from_star(store.read("fact_sales"), store.read("dim_customer"), store.read("dim_product"))
    direct = wh.sales_flat
    assert flat.exceptAll(direct).count() == 0 and direct.exceptAll(flat).count() == 0


def test_star_views_answer_sql_without_storing(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    names = wh.publish_views(prefix="lazy_")
    assert names == ["lazy_dim_customer", "lazy_dim_product", "lazy_fact_sales", "lazy_sales_flat"]
    by_sql = spark.sql("""SELECT c.country, p.category, count(*) AS lines FROM lazy_fact_sales f
                          LEFT JOIN lazy_dim_customer c ON f.customer_key = c.customer_key
                          LEFT JOIN lazy_dim_product p ON f.product_key = p.product_key
                          GROUP BY c.country, p.category""")
    direct = gold.sales_summary(wh.sales_flat, ["country", "category"]).select("country", "category", "lines")
    assert by_sql.exceptAll(direct).count() == 0 and direct.exceptAll(by_sql).count() == 0
