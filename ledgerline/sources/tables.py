"""Reading the stored bronze tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import BRONZE, BRONZE_TABLES, FEED_FILES


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_states(spark: SparkSession, source_dir: str) -> tuple:
    """Name, size and modification time of what lies in ``source_dir``, one entry per table; no table's files are listed.

    A table kept as a folder counts as changed when files are added to or
    removed from it.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found))


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One bronze table read with its declared schema (no footer inference).

    Filters and projections still reach the Parquet scan.
    """
    schema = BRONZE[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


class BronzeTables(dict):
    """The bronze tables of a folder, each opened on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self._spark, self._dir = spark, source_dir

    def __missing__(self, name: str) -> DataFrame:
        if name not in BRONZE:
            raise KeyError(name)
        df = read_bronze(self._spark, self._dir, name)
        self[name] = df
        return df

    def keys(self):
        return BRONZE.keys()

    def __iter__(self):
        return iter(BRONZE_TABLES)

    def items(self):
        return [(name, self[name]) for name in BRONZE_TABLES]

    def values(self):
        return [self[name] for name in BRONZE_TABLES]


def read_bronze_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return BronzeTables(spark, source_dir)


def read_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered CSV files, one row per line."""
    return spark.read.schema(FEED_FILES).parquet(table_path(source_dir, "feed_files"))
