"""The warehouse's layers as SQL databases: ``bronze``, ``silver`` and ``gold``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.storage import TableStore, Transaction
from ledgerline.sources.schemas import BRONZE, GOLD, SILVER

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}


def store_layers(store: TableStore, bronze_paths: dict[str, str], silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> None:
    """Make the tables of all layers current together; bronze tables stay where they are, the others are written."""
    change = Transaction(store, stage="layers")
    for table, path in bronze_paths.items():
        change.adopt(path, f"bronze.{table}", store.spark.read.schema(BRONZE[table]).parquet(path).count())
    for layer, tables in (("silver", silver), ("gold", gold)):
        for table in LAYERS[layer]:
            change.replace(tables[table], f"{layer}.{table}")
    change.commit()


def open_layers(store: TableStore) -> None:
    """Name the stored tables in this session's catalog, so that SQL finds them as ``layer.table``.

    Sessions of one application share the catalog. Without a metastore it ends
    with the application, so a new one calls this first. Tables named
    before are pointed at the current contents; no data is copied or deleted.
    """
    spark = store.spark
    for layer, tables in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{store.root}/{layer}.db'")
        for table, schema in tables.items():
            spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
            path, = store.current_paths(f"{layer}.{table}")
            spark.catalog.createTable(f"{layer}.{table}", path=path, source="parquet", schema=schema)


def describe_layers(spark: SparkSession) -> DataFrame:
    """Every column of every layer with its place, type, rows and NULLs; all counts of a table come from one scan."""
    described = []
    for layer, tables in LAYERS.items():
        for table in tables:
            df = spark.table(f"{layer}.{table}")
            counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
            columns = [F.struct(F.lit(place).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                                F.col("_rows").alias("row_count"), F.col(name).alias("null_count")) for place, (name, kind) in enumerate(df.dtypes, 1)]
            described.append(counts.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, described)
