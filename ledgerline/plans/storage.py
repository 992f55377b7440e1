"""Versioned Parquet tables with an append-only commit log.

Plain Parquet overwrites are not safe: a failed ``INSERT OVERWRITE`` can leave
a table empty. Here every write goes to a new folder, and a table only
changes when a row naming that folder is appended to the commit log (itself a
Parquet table written by one Spark job, so a commit of several tables is
all-or-nothing). Readers take, per table, the newest committed folder, plus
every later committed append. Folders of failed attempts are never read.

The store lives under a root folder that must be on a shared file system
(see ``session.work_dir``). Old versions are kept, except where a job must not
leave them: it then removes those that it wrote itself, and
``older_versions`` names the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("mode", T.StringType()),          # 'replace' or 'append'
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("note", T.StringType()),
])


class TableStore:
    """Tables under ``root``: ``root/<table>/<attempt>/`` plus the commit log ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[dict] | None = None
        self._written: set[str] = set()

    # Writing.

    def new_path(self, table: str) -> str:
        """A folder for ``table`` that no other write uses."""
        return f"{self.root}/{table}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, table: str, partition_by: Iterable[str] = ()) -> tuple[str, int]:
        """Write ``df`` to a new folder of ``table``; returns (path, rows written). Not yet visible."""
        path = self.new_path(table)
        self._written.add(path)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        return path, int(obs.get.get("rows", 0))

    def commit(self, entries: list[dict]) -> None:
        """Publish staged folders in one append to the commit log (all or nothing)."""
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        seq = int(now.timestamp() * 1_000_000)
        rows = [(e["table_name"], e["path"], e.get("mode", "replace"), e.get("run_id"), e.get("stage"),
                 int(e.get("row_count", 0)), now, seq, e.get("note")) for e in entries]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/{COMMITS}")
        if self._entries is not None:
            self._entries.extend(dict(zip(COMMIT_SCHEMA.fieldNames(), r)) for r in rows)

    def replace(self, df: DataFrame, table: str, run_id: str | None = None, stage: str | None = None) -> int:
        """Write a new version of ``table`` and make it current; returns rows written."""
        path, rows = self.stage(df, table)
        self.commit([{"table_name": table, "path": path, "run_id": run_id, "stage": stage, "row_count": rows}])
        return rows

    # Older versions.

    def older_versions(self) -> list[tuple[str, str]]:
        """``(table, folder)`` of committed versions that are no longer part of their table and still exist."""
        current = self._current()
        old = {(e["table_name"], e["path"]) for e in self.log_entries() if e["path"] not in current}
        return sorted(version for version in old if self.path_exists(version[1]))

    def _current(self) -> set[str]:
        """The folders of all tables as they are now."""
        return {path for table in {e["table_name"] for e in self.log_entries()} for path in self.current_paths(table)}

    def remove_own_older_versions(self) -> None:
        """Delete the folders that this object wrote and that no table reads any more; those of earlier runs stay."""
        sc = self.spark.sparkContext
        for path in sorted(self._written - self._current()):
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.discard(path)

    # Reading.

    def path_exists(self, path: str) -> bool:
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path)

    def commits(self) -> DataFrame | None:
        """The commit log, or None before the first commit."""
        path = f"{self.root}/{COMMITS}"
        if not self.path_exists(path):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def log_entries(self) -> list[dict]:
        """The commit log as dictionaries, read once and then extended by this store's own commits.

        The log holds one small row per committed folder, like a table
        format's transaction log; jobs writing through one store keep it in
        memory instead of re-reading it for every lookup.
        """
        if self._entries is None:
            log = self.commits()
            self._entries = [] if log is None else [r.asDict() for r in log.collect()]
        return self._entries

    def current_paths(self, table: str) -> list[str]:
        """Folders that make up the current ``table``: the newest replace plus later appends."""
        entries = sorted((e for e in self.log_entries() if e["table_name"] == table),
                         key=lambda e: e["sequence"])
        paths: list[str] = []
        for e in entries:
            if e["mode"] == "replace":
                paths = [e["path"]]
            else:
                paths.append(e["path"])
        return paths

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.current_paths(table)
        if not paths:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def row_count(self, table: str) -> int:
        """Rows of the current ``table`` by the commit log."""
        paths = set(self.current_paths(table))
        return sum(e["row_count"] for e in self.log_entries() if e["table_name"] == table and e["path"] in paths)

    def exists(self, table: str) -> bool:
        return bool(self.current_paths(table))

    def publish_views(self, tables: Iterable[str], prefix: str = "") -> list[str]:
        """Register the current version of each table as a temporary view for SQL."""
        names = []
        for table in tables:
            self.read(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def committed_stages(self, run_id: str) -> set[str]:
        return {e["stage"] for e in self.log_entries() if e["run_id"] == run_id and e["stage"] is not None}

    def has_run(self, run_id: str) -> bool:
        return any(e["run_id"] == run_id for e in self.log_entries())


class Transaction:
    """Writes to several tables that become current together.

    ``read`` shows the tables as they will be; other readers see none of the
    writes before ``commit``.
    """

    def __init__(self, store: TableStore, run_id: str | None = None, stage: str | None = None):
        self.store, self._run_id, self._stage = store, run_id, stage
        self._entries: list[dict] = []

    def _put(self, df: DataFrame, table: str, mode: str) -> None:
        path, rows = self.store.stage(df, table)
        self._entries.append({"table_name": table, "path": path, "mode": mode, "run_id": self._run_id, "stage": self._stage,
                              "row_count": rows})

    def replace(self, df: DataFrame, table: str) -> None:
        self._put(df, table, "replace")

    def append(self, df: DataFrame, table: str) -> None:
        self._put(df, table, "append")

    def adopt(self, path: str, table: str, row_count: int) -> None:
        """Make files written elsewhere the contents of ``table``, without copying them."""
        self._entries.append({"table_name": table, "path": path, "run_id": self._run_id, "stage": self._stage, "row_count": row_count})

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        own = [e for e in self._entries if e["table_name"] == table]
        replaced = any(e.get("mode", "replace") == "replace" for e in own)
        paths = [*([] if replaced else self.store.current_paths(table)), *(e["path"] for e in own)]
        return self.store.spark.read.schema(schema).parquet(*paths)

    def added(self, table: str, schema: T.StructType) -> DataFrame:
        """Only what this transaction wrote to ``table``."""
        return self.store.spark.read.schema(schema).parquet(*[e["path"] for e in self._entries if e["table_name"] == table])

    def commit(self) -> None:
        if self._entries:
            self.store.commit(self._entries)


def full_refresh(store: TableStore, df: DataFrame, table: str, schema: T.StructType | None = None) -> int:
    """Replace ``table`` with ``df`` (cast to ``schema`` when given); the old rows stay until success."""
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return store.replace(df, table)
