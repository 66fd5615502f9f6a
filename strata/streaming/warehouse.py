"""Keep a warehouse current while delivery files arrive.

Each micro-batch adds its files' accepted lines to the raw tables, cleans the
tables that got rows anew and publishes the star schema built from them. A batch
that a stop or an error cut short is repeated after the restart: its rows were
added once or not at all, and the published names keep the previous run until
the new one is whole.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import REPORT_DATE
from strata.plans.loads import load_silver, raw_tables_from_store, recorded
from strata.plans.silver import SILVER_BUILDERS
from strata.sources.delivery import MAX_REJECTS_PER_FILE
from strata.sources.store import TableStore, audit_row, new_run_id
from strata.streaming.delivery import DeliveryBatchLoader, committed_ledger, delivery_files


class WarehouseBatchLoader:
    """``foreachBatch`` handler that takes one micro-batch of files through all layers of ``store``."""

    def __init__(self, store: TableStore, as_of: datetime = REPORT_DATE, max_rejects: int = MAX_REJECTS_PER_FILE):
        self.store, self.as_of = store, as_of
        self.load = DeliveryBatchLoader(store.root, max_rejects)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store, run_id, started = self.store, new_run_id(), time.time()
        with recorded(store, run_id, "stream"):
            if not self._ledger(epoch_id):
                with recorded(store, run_id, "bronze"):
                    self.load(batch, epoch_id)
            files = self._ledger(epoch_id)  # a row for each file and table of the batch
            tables = sorted({f["table_name"] for f in files})
            audits = []
            for t in tables:
                own = [f for f in files if f["table_name"] == t]
                refused = [f["file"] for f in own if f["status"] == "failed"]
                audits.append(audit_row(
                    run_id, "bronze", t, sum(f["rows_appended"] for f in own), "failed" if refused else "ok", started,
                    sum(f["rows_rejected"] for f in own), f"refused files: {refused}" if refused else None))
            store.append_audit(audits)
            stale = [t for t in SILVER_BUILDERS if t in tables or store.current_path("silver", t) is None]
            load_silver(store.spark, raw_tables_from_store(store.spark, store), store, run_id, self.as_of, tables=stale)
        store.append_audit([audit_row(run_id, "stream", "*", sum(f["rows_appended"] for f in files), "ok", started)])

    def _ledger(self, epoch_id: int) -> list:
        return committed_ledger(self.store.spark, self.store.root).filter(F.col("epoch") == epoch_id).collect()


def stream_warehouse(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                     as_of: datetime = REPORT_DATE, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start keeping ``store`` current with the delivery files under ``landing_dir``.

    A store takes one such stream. ERP rows replace those of the last full load
    with the same key; all other rows join it.
    """
    writer = (delivery_files(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(WarehouseBatchLoader(store, as_of)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
