"""Public helpers: small rows made up for the test, checked against hand-worked answers."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.functions.text import trim_spaces
from ledgerline.operators.sequence import assign_surrogate_key
from ledgerline.plans.checks import dq_duplicate_keys, dq_orphan_facts
from ledgerline.plans.gold import enrich
from ledgerline.plans.silver import stamp_load_time
from ledgerline.plans.storage import TableStore, full_refresh
from ledgerline.sources.schemas import BRONZE
from ledgerline.sources.tables import conform


def test_keys_duplicates_orphans_and_enrichment(spark):
    df = spark.createDataFrame([(3, "b"), (1, "a"), (None, "z"), (1, "a"), (2, "c")], "id int, v string")
    numbered = sorted((r.id, r.k) for r in assign_surrogate_key(df, ["id", "v"], "k").collect()
                      if r.id is not None)
    assert numbered == [(1, 2), (1, 3), (2, 4), (3, 5)]
    dups = {r.id: (r.row_count, r.distinct_rows) for r in dq_duplicate_keys(df, ["id"]).collect()}
    assert dups == {1: (2, 1), None: (1, 1)}
    dim = spark.createDataFrame([(" A ", 10), ("b", 20)], "code string, x int")
    facts = spark.createDataFrame([(" a", 1), ("B  ", 2), ("c", 3), (None, 4)], "code string, n int")
    assert sorted(r.n for r in dq_orphan_facts(facts, dim, "code", normalise=True).collect()) == [3, 4]
    enriched = {r.n: r.x for r in enrich(facts, dim, "code", "code", ["x"]).collect()}
    assert enriched == {1: 10, 2: 20, 3: None, 4: None}


def test_load_time_trim_and_conform(spark):
    df = spark.createDataFrame([(" \\tx ", "7")], "s string, n string")
    row = stamp_load_time(df, "2026-03-04 05:06:07").select(trim_spaces("s").alias("t"), "loaded_at", "n").first()
    assert row.t == "\\tx" and row.loaded_at == dt.datetime(2026, 3, 4, 5, 6, 7)
    typed = conform(df.withColumnRenamed("s", "cid").withColumn("cntry", F.lit("DE")), BRONZE["erp_cust_loc"])
    assert typed.columns == ["cid", "cntry"]


def test_full_refresh_replaces_atomically(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert full_refresh(store, spark.createDataFrame([("1", "DE", 5)], "cid string, cntry string, extra int"), "t",
                        schema=BRONZE["erp_cust_loc"]) == 1
    assert store.read("t").columns == ["cid", "cntry"]
    full_refresh(store, spark.createDataFrame([("2",), ("3",)], "cid string"), "t")
    assert sorted(r.cid for r in store.read("t").collect()) == ["2", "3"]


def test_forget_warehouses_drops_shared_state(spark, sf_small):
    catalog.silver_categories(spark, sf_small)
    assert catalog._WAREHOUSES
    catalog.forget_warehouses()
    assert not catalog._WAREHOUSES
