"""Spark session settings and the reliable checkpoint folder.

The settings matter at scale: adaptive execution re-plans joins with the
sizes measured at run time (a dimension becomes a broadcast only when its
shuffle output is proven small), splits skewed join partitions and coalesces
small shuffle partitions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only in local mode.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared
    file system); a machine-local folder would be lost with its executor, so
    a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-checkpoint-"))
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must be evaluated exactly once (sampled range bounds,
    iterative algorithms); the result survives the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, so that Spark knows its real size.

    Joins then broadcast it exactly when its files are small enough
    (``spark.sql.autoBroadcastJoinThreshold``).
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    if _PASSING:
        _PASSING[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a row key that hold the row's place in its file.
_PLACE_BITS = 40


def _placed(df: DataFrame) -> DataFrame | None:
    """``df`` with each row's file and place in it, or None unless it reads Parquet files and does nothing else."""
    if not df._jdf.queryExecution().analyzed().children().isEmpty():  # a join, for one, may repeat places
        return None
    try:
        return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        return None


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` of numbers that tell its rows apart and stay the same however often it is read.

    Rows read straight from Parquet files are numbered by file and place in
    the file, without a copy. Others are written once with their numbers.
    """
    placed = _placed(df)
    if placed is None:
        return stored(df.withColumn(name, F.monotonically_increasing_id()))
    number = F.row_number().over(Window.orderBy("_file")).cast("long")
    files = stored(placed.select("_file").distinct().withColumn("_number", number))
    key = F.shiftleft("_number", _PLACE_BITS) + F.col("_place")
    return placed.join(F.broadcast(files), "_file").select(*df.columns, key.alias(name))


#: Folders written by ``stored`` inside each open ``passing_tables`` block.
_PASSING: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, what ``stored`` wrote inside it; results must have been written by then."""
    _PASSING.append([])
    try:
        yield
    finally:
        for path in _PASSING.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs that later sessions with the same settings find again.

    It lies in ``ledgerline.warehouse.dir`` or, without that setting, in
    ``spark.checkpoint.dir``, beside the folder that each session has there
    for its own checkpoints.
    """
    root = spark.conf.get("ledgerline.warehouse.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/ledgerline-warehouse"
    return root.rstrip("/") + "/" + name
