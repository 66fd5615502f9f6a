"""Continuous loading of delivery files into the raw tables.

New files under the landing folder are picked up by a file stream; for each
micro-batch the files' lines are read with exact line numbers, parsed as in
the batch load, and accepted lines appended to the raw tables. A file with
more than the allowed number of rejected lines loads nothing.

Exactly once per file: the stream's checkpoint records which files were
offered, and a ledger (written last in each batch) records which batch
attempt committed, and to which full load of a table it adds. Appended data and
quarantined lines are read only through the ledger, so a batch replayed after a
crash never shows twice. ``raw_table`` gives a table's rows as loads and streams
have left them: one layout for both.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.history import replace_by_key
from strata.sources.delivery import (
    MAX_REJECTS_PER_FILE, REPLACED_BY_KEY, SplitDelivery, empty_raw_table, raw_schema_ddl, read_delivery_lines,
)
from strata.sources.store import TableStore, path_exists, shared_work_dir

LEDGER_SCHEMA = ("epoch bigint, attempt string, table_name string, file string, "
                 "rows_appended bigint, rows_rejected bigint, status string, base string")


def _literal(uri: str) -> str:
    """The path of a file URI, with characters that a reader would take for a pattern escaped."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(uri))


class DeliveryBatchLoader:
    """``foreachBatch`` handler appending one micro-batch of delivery files."""

    def __init__(self, root: str, max_rejects: int = MAX_REJECTS_PER_FILE):
        self.root = root.rstrip("/")
        self.max_rejects = max_rejects

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # One row per new file (a distinct with map-side combine over file names).
        files = sorted(r[0] for r in batch.select("file").distinct().collect())
        if not files:
            return
        attempt = f"batch-{epoch_id:012d}-{uuid.uuid4().hex[:8]}"
        lines = read_delivery_lines(spark, [_literal(f) for f in files])
        delivery = SplitDelivery(lines, shared_work_dir(spark, "delivery"))
        # One row per file, so the collect is bounded by the batch's file count.
        found = delivery.files().filter("table_name is not null").collect()
        ledger = []
        for table in sorted({r["table_name"] for r in found}):
            base = full_load(spark, self.root, table)
            own = [r for r in found if r["table_name"] == table]
            failed = [r["file"] for r in own if r["rejected"] > self.max_rejects]
            failed_df = spark.createDataFrame([(f,) for f in failed], "file string")
            delivery.accepted(table, failed_df).write.parquet(f"{self.root}/bronze/{table}/{attempt}")
            for r in own:
                status = "failed" if r["file"] in failed else "ok"
                ledger.append((epoch_id, attempt, table, r["file"], 0 if status == "failed" else r["accepted"],
                               r["rejected"], status, base))
        if ledger:
            delivery.rejected().write.parquet(f"{self.root}/quarantine/{attempt}")
        # Written last: the batch counts only once its ledger entry exists.
        spark.createDataFrame(ledger, LEDGER_SCHEMA).coalesce(1).write.parquet(
            f"{self.root}/ledger/{attempt}")


def delivery_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of files under ``landing_dir`` (any depth), by path."""
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(F.col("_metadata.file_path").alias("file"))


def stream_delivery(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Start loading files that appear under ``landing_dir`` (any depth)."""
    files = delivery_files(spark, landing_dir, max_files_per_trigger)
    writer = (files.writeStream.foreachBatch(DeliveryBatchLoader(root))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def committed_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of committed attempts, one attempt per epoch (the first)."""
    path = f"{root.rstrip('/')}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    led = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    first = led.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    return led.join(first, ["epoch", "attempt"])


def full_load(spark: SparkSession, root: str, table: str) -> str | None:
    """The name of the raw table's last full load, None if it was never loaded."""
    path = TableStore(spark, root, register=False).current_path("bronze", table)
    return path and path.rsplit("/", 1)[-1]


def appended_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows that committed batches added to ``table`` since its last full load."""
    since = F.col("base").eqNullSafe(F.lit(full_load(spark, root, table)))
    attempts = [r["attempt"] for r in committed_ledger(spark, root)
                .filter((F.col("table_name") == table) & since).select("attempt").distinct().collect()]
    paths = [f"{root.rstrip('/')}/bronze/{table}/{a}" for a in attempts]
    if not paths:
        return spark.createDataFrame([], raw_schema_ddl(table))
    return spark.read.schema(raw_schema_ddl(table)).parquet(*paths)


def with_arrivals(given: DataFrame, arrived: DataFrame, table: str) -> DataFrame:
    """A raw table after a delivery: ERP rows replace those with their key, all others join them."""
    if table in REPLACED_BY_KEY:
        return replace_by_key(given, arrived, REPLACED_BY_KEY[table])
    return given.unionByName(arrived)


def raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The raw table's last full load with what streams have added since; empty if neither exists."""
    base = full_load(spark, root, table)
    given = spark.read.parquet(f"{root.rstrip('/')}/bronze/{table}/{base}") if base else empty_raw_table(spark, table)
    return with_arrivals(given, appended_rows(spark, root, table), table)


def delivery_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table that received files: lines appended and rejected."""
    return (committed_ledger(spark, root).groupBy("table_name")
            .agg(F.sum("rows_appended").cast("bigint").alias("rows_appended"),
                 F.sum("rows_rejected").cast("bigint").alias("rows_rejected")))
