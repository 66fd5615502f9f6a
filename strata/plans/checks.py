"""The warehouse's sixteen quality queries and the fused quality report.

Each check takes the cleaned tables (``silver``) and, for the two that look
at loaded data, the raw tables (``raw``). ``quality_suite`` evaluates all
sixteen as one lazy plan: per table, every row-predicate check is one
``count_if`` in a single aggregation (one scan), and grouped or distinct
checks contribute one count each.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import REPORT_DATE
from strata.operators import quality as q
from strata.sources.store import TableStore, new_run_id

BIRTHDATE_MIN = date(1924, 1, 1)
SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def check_customer_ids(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_primary_key(silver["crm_cust_info"], ["cst_id"])


def check_customer_key_spaces(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_whitespace(silver["crm_cust_info"], ["cst_key"]).select("cst_key")


def list_marital_status(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.profile_domain(silver["crm_cust_info"], "cst_marital_status")


def check_product_ids(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_primary_key(raw["crm_prd_info"], ["prd_id"])


def check_product_name_spaces(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_whitespace(silver["crm_prd_info"], ["prd_nm"]).select("prd_id", "prd_nm")


def check_product_cost(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_non_negative(silver["crm_prd_info"], "prd_cost").select("prd_id", "prd_cost")


def list_product_lines(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.profile_domain(silver["crm_prd_info"], "prd_line")


def check_product_date_order(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_date_order(silver["crm_prd_info"], [("prd_start_dt", "prd_end_dt")])


def check_raw_due_dates(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_int_dates(raw["crm_sales_details"], "sls_due_dt")


def check_sales_date_order(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_date_order(
        silver["crm_sales_details"], [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])


def check_sales_measures(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_measures(silver["crm_sales_details"], "sls_sales", "sls_quantity", "sls_price")


def check_birthdates(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_date_range(silver["erp_cust_az12"], "bdate", BIRTHDATE_MIN, as_of)


def list_erp_genders(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.profile_domain(silver["erp_cust_az12"], "gen")


def list_countries(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.profile_domain(silver["erp_loc_a101"], "cntry", ordered=True)


def check_category_spaces(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.check_whitespace(silver["erp_px_cat_g1v2"], ["cat", "subcat", "maintenance"])


def list_maintenance(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    return q.profile_domain(silver["erp_px_cat_g1v2"], "maintenance")


def check_sales_date_chain(raw, silver, as_of=REPORT_DATE) -> DataFrame:
    """Full order <= ship <= due chain, naming the first broken rule."""
    return q.check_date_chain(
        silver["crm_sales_details"], SALES_DATES, ["sls_ord_num", "sls_prd_key"])


# (name, layer, table, kind, row predicate or None, check function).
# A row predicate lets the suite count violations inside one aggregation per
# table; checks without one are counted from their own result.
def _suite_spec(as_of: datetime):
    return [
        ("check_customer_ids", "silver", "crm_cust_info", "violation", None, check_customer_ids),
        ("check_customer_key_spaces", "silver", "crm_cust_info", "violation",
         q.whitespace_violation(["cst_key"]), None),
        ("list_marital_status", "silver", "crm_cust_info", "listing", None, list_marital_status),
        ("check_product_ids", "raw", "crm_prd_info", "violation", None, check_product_ids),
        ("check_product_name_spaces", "silver", "crm_prd_info", "violation",
         q.whitespace_violation(["prd_nm"]), None),
        ("check_product_cost", "silver", "crm_prd_info", "violation",
         q.negative_or_null("prd_cost"), None),
        ("list_product_lines", "silver", "crm_prd_info", "listing", None, list_product_lines),
        ("check_product_date_order", "silver", "crm_prd_info", "violation",
         q.date_order_violation([("prd_start_dt", "prd_end_dt")]), None),
        ("check_raw_due_dates", "raw", "crm_sales_details", "violation",
         q.int_date_violation("sls_due_dt"), None),
        ("check_sales_date_order", "silver", "crm_sales_details", "violation",
         q.date_order_violation([("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]),
         None),
        ("check_sales_measures", "silver", "crm_sales_details", "violation", None,
         check_sales_measures),
        ("check_birthdates", "silver", "erp_cust_az12", "violation", None, check_birthdates),
        ("list_erp_genders", "silver", "erp_cust_az12", "listing", None, list_erp_genders),
        ("list_countries", "silver", "erp_loc_a101", "listing", None, list_countries),
        ("check_category_spaces", "silver", "erp_px_cat_g1v2", "violation",
         q.whitespace_violation(["cat", "subcat", "maintenance"]), None),
        ("list_maintenance", "silver", "erp_px_cat_g1v2", "listing", None, list_maintenance),
    ]


CHECK_NAMES = [
    "check_customer_ids", "check_customer_key_spaces", "list_marital_status",
    "check_product_ids", "check_product_name_spaces", "check_product_cost",
    "list_product_lines", "check_product_date_order", "check_raw_due_dates",
    "check_sales_date_order", "check_sales_measures", "check_birthdates",
    "list_erp_genders", "list_countries", "check_category_spaces", "list_maintenance",
]


def quality_suite(raw: dict[str, DataFrame], silver: dict[str, DataFrame],
                  as_of: datetime = REPORT_DATE) -> DataFrame:
    """One row per check: check_name, table_name, kind, result_rows, passed.

    Lazy: the whole report is one Spark plan, evaluated when it is read.
    """
    spec = _suite_spec(as_of)
    parts: list[DataFrame] = []
    fused: dict[tuple[str, str], list[tuple[str, Column]]] = {}
    for name, layer, table, kind, pred, fn in spec:
        if pred is not None:
            fused.setdefault((layer, table), []).append((name, pred))
        else:
            src = fn(raw, silver, as_of)
            parts.append(src.agg(F.count(F.lit(1)).alias("result_rows"))
                         .select(F.lit(name).alias("check_name"), "result_rows"))
    for (layer, table), preds in fused.items():
        df = (raw if layer == "raw" else silver)[table]
        agg = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in preds])
        stack = ", ".join(f"'{n}', `{n}`" for n, _ in preds)
        parts.append(agg.selectExpr(f"stack({len(preds)}, {stack}) as (check_name, result_rows)"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    meta = [(n, t, k) for n, _, t, k, _, _ in spec]
    meta_df = counts.sparkSession.createDataFrame(meta, "check_name string, table_name string, kind string")
    out = F.broadcast(meta_df).join(counts, "check_name")
    return out.select(
        "check_name", "table_name", "kind",
        F.col("result_rows").cast("bigint").alias("result_rows"),
        F.when(F.col("kind") == "violation", F.col("result_rows") == 0).alias("passed"),
    )


def record_quality_report(report: DataFrame, store: TableStore) -> DataFrame:
    """Append ``report`` with its run time to the store's quality reports and return it as stored."""
    run_id = new_run_id()
    path = f"{store.root}/quality/reports"
    (report.withColumn("run_id", F.lit(run_id)).withColumn("run_at", F.current_timestamp())
     .write.mode("append").parquet(path))
    return store.spark.read.parquet(path).filter(F.col("run_id") == run_id).select(*report.columns)


def quality_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two quality reports side by side: check_name, kind, rows_before, rows_after, change, worse.

    ``worse`` tells whether a violation check found more rows after than before;
    it is NULL for listings.
    """
    later = after.select("check_name", F.col("result_rows").alias("rows_after"))
    change = F.col("rows_after") - F.col("rows_before")
    return before.withColumnRenamed("result_rows", "rows_before").join(later, "check_name").select(
        "check_name", "kind", "rows_before", "rows_after", change.alias("change"),
        F.when(F.col("kind") == "violation", change > 0).alias("worse"))
