"""Versioned table storage, the session catalog and load audits.

Every table write goes to a new version folder ``<root>/<layer>/<table>/v=<run>``.
Spark writes ``_SUCCESS`` only when a write job completes, so the newest
version folder holding ``_SUCCESS`` is the table's committed state: readers
never see a half-written table, and a failed load leaves the previous version
readable. The catalog name ``<layer>.<table>`` is then moved to the new
version in one metadata step, so views defined over it by SQL text see the new
rows without being republished. Nothing is deleted: old versions stay until an
operator's retention job removes them.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, rows bigint, rejected bigint, "
    "status string, seconds double, error string, finished_at timestamp_ntz"
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a
    machine-local folder is chosen only for local-mode sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """Sortable, unique id for one job run."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/strata/{purpose}-{new_run_id()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder within one file system."""
    fs, p = _fs(spark, path)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"could not rename {path} to {to}")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


class TableStore:
    """Versioned Parquet tables under one root, published in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def current_path(self, layer: str, table: str) -> str | None:
        """Newest committed version folder, or None if the table was never written."""
        loc = self.location(layer, table)
        for name in reversed(list_subdirs(self.spark, loc)):
            if name.startswith("v=") and path_exists(self.spark, f"{loc}/{name}/_SUCCESS"):
                return f"{loc}/{name}"
        return None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"{layer}.{table} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, layer: str, table: str, df: DataFrame, run_id: str,
              publish: bool = True) -> tuple[str, int]:
        """Write a new version and, by default, publish it; returns (path, rows written)."""
        path = f"{self.location(layer, table)}/v={run_id}"
        obs = Observation(f"rows_{layer}_{table}_{run_id}".replace("-", "_"))
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            path, compression="zstd")
        rows = int(obs.get["rows"])
        if self.register and publish:
            self.publish(layer, table, path)
        return path, rows

    def publish(self, layer: str, table: str, path: str) -> None:
        """Point catalog name ``layer.table`` at ``path`` (creating it if needed)."""
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        name = f"`{layer}`.`{table}`"
        if spark.catalog.tableExists(f"{layer}.{table}"):
            new_schema = spark.read.parquet(path).schema
            if spark.table(f"{layer}.{table}").schema == new_schema:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                spark.sql(f"REFRESH TABLE {name}")
                return
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def append_audit(self, rows: Iterable[dict]) -> None:
        """Append audit rows (one per table and one per run) to the audit table."""
        rows = list(rows)
        if not rows:
            return
        df = self.spark.createDataFrame(
            [tuple(r.get(k) for k in _AUDIT_FIELDS) for r in rows], AUDIT_SCHEMA
        )
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/audit/loads")

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.root}/audit/loads")


_AUDIT_FIELDS = [
    "run_id", "layer", "table_name", "rows", "rejected", "status", "seconds", "error",
    "finished_at",
]


def audit_row(run_id: str, layer: str, table: str, rows: int | None, status: str,
              started: float, rejected: int | None = None, error: str | None = None) -> dict:
    return {
        "run_id": run_id, "layer": layer, "table_name": table, "rows": rows,
        "rejected": rejected, "status": status, "seconds": round(time.time() - started, 3),
        "error": error, "finished_at": datetime.now(timezone.utc).replace(tzinfo=None),
    }
