"""Warehouse load jobs: raw (bronze) from a file delivery, cleaned (silver)
from the raw tables, the star schema (gold), plus merge, export and view
publishing.

Every table write is a new committed version in a ``TableStore`` (see
``sources.store``): a failed or interrupted run leaves the previous tables
readable, and rerunning ends in the same state. Each job appends one audit
row per table and per run, with its duration.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import REPORT_DATE
from strata.operators.cleaning import conform_schema
from strata.operators.history import keep_latest
from strata.plans import gold
from strata.plans.silver import CLEANED_SCHEMAS, SILVER_BUILDERS, silver_customers
from strata.sources.delivery import (
    MAX_REJECTS_PER_FILE, RAW_SCHEMAS, SplitDelivery, accepted_rows, delivery_lines_for, parse_lines,
)
from strata.sources.store import (
    TableStore, audit_row, list_subdirs, move, new_run_id, path_exists, shared_work_dir,
)
from strata.streaming.delivery import raw_table

GOLD_COLUMNS = {"dim_customer": gold.DIM_CUSTOMER_COLUMNS, "dim_product": gold.DIM_PRODUCT_COLUMNS,
                "fact_sales": gold.FACT_SALES_COLUMNS}
GOLD_TABLES = list(GOLD_COLUMNS)


def _rows_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


@contextmanager
def recorded(store: TableStore, run_id: str, layer: str, table: str = "*") -> Iterator[None]:
    """Leave a ``failed`` audit row for any error inside, then raise it."""
    started = time.time()
    try:
        yield
    except Exception as exc:
        store.append_audit([audit_row(run_id, layer, table, None, "failed", started, error=repr(exc)[:1000])])
        raise


def load_bronze(spark: SparkSession, lines: DataFrame, store: TableStore,
                run_id: str | None = None, max_rejects: int = MAX_REJECTS_PER_FILE) -> DataFrame:
    """Load a delivery's lines, read and parsed once, into the six raw tables.

    Rejected lines go to the quarantine table with file, line number, text
    and reason. A table whose files include one with more than
    ``max_rejects`` rejected lines fails: it loads nothing and keeps its
    previous version. Files whose path names no raw table are left out and
    audited as ignored. Returns one row per table: table_name, rows_loaded,
    rows_rejected, status.
    """
    run_id = run_id or new_run_id()
    with recorded(store, run_id, "bronze"):
        return _load_bronze(spark, lines, store, run_id, max_rejects)


def _load_bronze(spark: SparkSession, lines: DataFrame, store: TableStore, run_id: str,
                 max_rejects: int) -> DataFrame:
    run_started = time.time()
    delivery = SplitDelivery(lines, shared_work_dir(spark, "delivery"))
    store.write("quarantine", "rejected_lines", delivery.rejected(), run_id)
    rejected = {t: 0 for t in RAW_SCHEMAS}
    failed_files: dict[str, list[str]] = {t: [] for t in RAW_SCHEMAS}
    audits = []
    # One row per delivered file.
    for r in delivery.files().collect():
        if r["table_name"] is None:
            audits.append(audit_row(run_id, "bronze", "?", 0, "ignored", run_started, error=f"names no raw table: {r['file']}"))
            continue
        rejected[r["table_name"]] += r["rejected"]
        if r["rejected"] > max_rejects:
            failed_files[r["table_name"]].append(r["file"])
    result = []
    for t in RAW_SCHEMAS:
        started = time.time()
        if failed_files[t]:
            audits.append(audit_row(run_id, "bronze", t, 0, "failed", started, rejected[t],
                                    f"files over {max_rejects} rejected lines: {failed_files[t]}"))
            result.append((t, 0, rejected[t], "failed"))
            continue
        _, rows = store.write("bronze", t, delivery.accepted(t), run_id)
        audits.append(audit_row(run_id, "bronze", t, rows, "ok", started, rejected[t]))
        result.append((t, rows, rejected[t], "ok"))
    audits.append(audit_row(run_id, "bronze", "*", sum(r[1] for r in result),
                            "failed" if any(r[3] == "failed" for r in result) else "ok",
                            run_started, sum(rejected.values())))
    store.append_audit(audits)
    return _rows_df(spark, result, "table_name string, rows_loaded bigint, rows_rejected bigint, status string")


def raw_tables_from_store(spark: SparkSession, store: TableStore) -> dict[str, DataFrame]:
    """The raw tables as loads and streams have left them; a table never loaded reads as empty."""
    return {t: raw_table(spark, store.root, t) for t in RAW_SCHEMAS}


def load_silver(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore,
                run_id: str | None = None, as_of: datetime = REPORT_DATE,
                refresh_star: bool = True, tables: Iterable[str] = tuple(SILVER_BUILDERS)) -> DataFrame:
    """Rebuild the cleaned ``tables``, all six by default (then, by default, the star schema).

    One as-of time for every date rule and every ``dwh_create_date``. Each
    table's audit row is written when the table is done. On a failure the table
    and the run are recorded as failed and the error raised; tables written
    before it stay readable. Returns table_name, rows_written, status.
    """
    run_id = run_id or new_run_id()
    run_started, result = time.time(), []
    with recorded(store, run_id, "silver"):
        for t in tables:
            started = time.time()
            with recorded(store, run_id, "silver", t):
                _, rows = store.write(
                    "silver", t, conform_schema(SILVER_BUILDERS[t](raw[t], as_of), CLEANED_SCHEMAS[t], max_length=0), run_id)
            store.append_audit([audit_row(run_id, "silver", t, rows, "ok", started)])
            result.append((t, rows, "ok"))
        store.append_audit([audit_row(run_id, "silver", "*", sum(r[1] for r in result), "ok", run_started)])
    if refresh_star:
        refresh_gold(spark, store, run_id)
    return _rows_df(spark, result, "table_name string, rows_written bigint, status string")


def refresh_gold(spark: SparkSession, store: TableStore, run_id: str | None = None) -> list[tuple]:
    """Write both dimensions and the fact from the committed cleaned tables,
    then point the published names at them. If any step fails, the table and the
    run are recorded as failed and the names keep the previous run."""
    run_id = run_id or new_run_id()
    silver = {t: store.read("silver", t) for t in SILVER_BUILDERS}
    builds = {
        "dim_customer": lambda _: gold.dim_customer(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_product": lambda _: gold.dim_product(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        # The fact reads the dimensions just written, so its keys are theirs.
        "fact_sales": lambda done: gold.fact_sales(gold.sales_star(
            silver["crm_sales_details"], done["dim_customer"], done["dim_product"])),
    }
    result, done = [], {}
    with recorded(store, run_id, "gold"):
        for name in GOLD_TABLES:
            started = time.time()
            with recorded(store, run_id, "gold", name):
                path, rows = store.write("gold", name, builds[name](done), run_id, publish=False)
            done[name] = spark.read.parquet(path)
            store.append_audit([audit_row(run_id, "gold", name, rows, "ok", started)])
            result.append(("gold", name, rows))
        publish_gold_views(spark, store)
    return result


def _complete_gold_run(spark: SparkSession, store: TableStore) -> str:
    """The newest version that all three star-schema tables have."""
    versions = set.intersection(*[
        {v for v in list_subdirs(spark, store.location("gold", name))
         if path_exists(spark, f"{store.location('gold', name)}/{v}/_SUCCESS")} for name in GOLD_TABLES])
    if not versions:
        raise FileNotFoundError(f"no complete star schema under {store.root}")
    return max(versions)


def publish_gold_views(spark: SparkSession, store: TableStore) -> DataFrame:
    """Expose ``dim_customer``, ``dim_product`` and ``fact_sales`` by name.

    The names are views that read the run named last in the table
    ``gold/published`` of ``store``. Publishing adds the newest run that wrote
    all three tables to it: one write, which moves all names at once or, if it
    fails, none. Returns each name with the row count a full read gives now
    (lazily).
    """
    published = store.location("gold", "published")
    version = _complete_gold_run(spark, store).removeprefix("v=")
    _rows_df(spark, [(version,)], "run string").coalesce(1).write.mode("append").parquet(published)
    for name, columns in GOLD_COLUMNS.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS SELECT {', '.join(columns)} "
                  f"FROM parquet.`{store.location('gold', name)}` WHERE v = (SELECT max(run) FROM parquet.`{published}`)")
    out = None
    for name in GOLD_TABLES:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def refresh_warehouse(spark: SparkSession, lines: DataFrame, store: TableStore,
                      as_of: datetime = REPORT_DATE) -> DataFrame:
    """Delivery lines to a queryable star schema: bronze, silver, then gold.

    Returns layer, table_name, rows for the six raw, six cleaned and three
    star-schema tables.
    """
    run_id = new_run_id()
    started = time.time()
    with recorded(store, run_id, "warehouse"):
        bronze = load_bronze(spark, lines, store, run_id).collect()
        silver = load_silver(spark, raw_tables_from_store(spark, store), store, run_id, as_of,
                             refresh_star=False).collect()
        golds = refresh_gold(spark, store, run_id)
    rows = ([("bronze", r["table_name"], r["rows_loaded"]) for r in bronze]
            + [("silver", r["table_name"], r["rows_written"]) for r in silver] + golds)
    status = "failed" if any(r["status"] == "failed" for r in bronze) else "ok"
    store.append_audit([audit_row(run_id, "warehouse", "*", sum(r[2] for r in rows), status, started)])
    return _rows_df(spark, rows, "layer string, table_name string, rows bigint")


def merge_customer_delivery(spark: SparkSession, existing_raw: DataFrame, lines: DataFrame,
                            store: TableStore, as_of: datetime = REPORT_DATE,
                            max_rejects: int = MAX_REJECTS_PER_FILE) -> DataFrame:
    """Upsert a delivery's customer records into the cleaned customer table.

    The cleaned table (built from ``existing_raw`` on first use) and the
    cleaned accepted delivery rows are combined and the newest record per
    customer id kept, then written as the table's next version. Keeping the
    newest row is idempotent, so merging the same delivery again changes
    nothing. If any customer file has more than ``max_rejects`` rejected lines,
    the delivery is refused as in ``load_bronze``: the table stays as it is and
    the audit says ``failed``. The star schema follows where it exists.
    """
    started = time.time()
    if store.current_path("silver", "crm_cust_info") is None:
        store.write("silver", "crm_cust_info", silver_customers(existing_raw, as_of), new_run_id())
    run_id = new_run_id()
    current = store.read("silver", "crm_cust_info")
    parsed = parse_lines(delivery_lines_for(lines, "crm_cust_info"), "crm_cust_info")
    # One row per file with rejects.
    rejects = {r["file"]: r["count"] for r in
               parsed.filter(F.col("reason").isNotNull()).groupBy("file").count().collect()}
    rejected, over = sum(rejects.values()), sorted(f for f, n in rejects.items() if n > max_rejects)
    if over:
        store.append_audit([audit_row(run_id, "silver", "crm_cust_info", 0, "failed", started, rejected,
                                      f"files over {max_rejects} rejected lines: {over}")])
        return current
    with recorded(store, run_id, "silver", "crm_cust_info"):
        delivered = silver_customers(accepted_rows(parsed, "crm_cust_info"), as_of)
        merged = keep_latest(current.unionByName(delivered), ["cst_id"], "cst_create_date")
        _, rows = store.write("silver", "crm_cust_info", merged, run_id)
    store.append_audit([audit_row(run_id, "silver", "crm_cust_info", rows, "ok", started, rejected)])
    if all(store.current_path("silver", t) for t in SILVER_BUILDERS):
        refresh_gold(spark, store, run_id)
    return store.read("silver", "crm_cust_info")


def export_by_year(spark: SparkSession, fact: DataFrame, out_root: str,
                   date_col: str = "order_date") -> tuple[str, DataFrame]:
    """Write ``fact`` to ``out_root`` as Parquet, one folder per year of ``date_col``.

    The export is written beside ``out_root`` and takes its place when it is
    complete; an earlier export moves to ``<out_root>.before-<run>``, so reading
    the folder gives this export alone. Returns the folder and the rows per
    year read back from it.
    """
    root, run_id = out_root.rstrip("/"), new_run_id()
    written = f"{root}.new-{run_id}"
    (fact.withColumn("order_year", F.year(date_col)).hint("rebalance", "order_year")
     .write.partitionBy("order_year").parquet(written))
    if path_exists(spark, root):
        move(spark, root, f"{root}.before-{run_id}")
    move(spark, written, root)
    counts = spark.read.parquet(root).groupBy(F.col("order_year").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("rows"))
    return root, counts
