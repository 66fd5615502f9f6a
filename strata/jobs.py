"""Query entry points: one function per warehouse query.

Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame. The as-of time of every date rule
is ``strata.REPORT_DATE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import REPORT_DATE
from strata.plans import gold
from strata.plans.silver import SILVER_BUILDERS

RAW_TABLES = list(SILVER_BUILDERS)
#: Customer ids under which stores buy.
STORE_ACCOUNTS = range(11000, 11005)

def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cleaned(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return SILVER_BUILDERS[name](raw_table(spark, tables_dir, name), REPORT_DATE)


class CleanedTables(dict):
    """The cleaned tables by raw name, each built when it is first asked for."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.source = spark, tables_dir

    def __missing__(self, name: str) -> DataFrame:
        self[name] = cleaned(*self.source, name)
        return self[name]


def cleaned_all(spark: SparkSession, tables_dir: str) -> CleanedTables:
    return CleanedTables(spark, tables_dir)


def star_schema(spark: SparkSession, tables_dir: str) -> gold.StarSchema:
    return gold.build_star(cleaned_all(spark, tables_dir))


# -- cleaned layer -----------------------------------------------------------

def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir, "crm_cust_info")


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir, "erp_px_cat_g1v2")


# -- star schema -------------------------------------------------------------

def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = cleaned_all(spark, tables_dir)
    return gold.dim_customer(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = cleaned_all(spark, tables_dir)
    return gold.dim_product(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_schema(spark, tables_dir).fact_sales


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_date(silver_sales(spark, tables_dir))


def fact_sales_as_of_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.fact_sales_as_of_version(
        silver_sales(spark, tables_dir), silver_products(spark, tables_dir))


def derive_category_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.operators.cleaning import derive_category_id

    raw = raw_table(spark, tables_dir, "crm_prd_info").select("prd_id", "prd_key")
    return derive_category_id(raw, "prd_key", "cat_id", "product_number")


# -- quality checks ----------------------------------------------------------

def _check(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        from strata.plans import checks

        raw = {n: raw_table(spark, tables_dir, n) for n in RAW_TABLES}
        return getattr(checks, name)(raw, cleaned_all(spark, tables_dir), REPORT_DATE)
    run.__name__ = name
    run.__doc__ = f"Quality query ``{name}`` over the tables in ``tables_dir``."
    return run


check_customer_ids = _check("check_customer_ids")
check_customer_key_spaces = _check("check_customer_key_spaces")
list_marital_status = _check("list_marital_status")
check_product_ids = _check("check_product_ids")
check_product_name_spaces = _check("check_product_name_spaces")
check_product_cost = _check("check_product_cost")
list_product_lines = _check("list_product_lines")
check_product_date_order = _check("check_product_date_order")
check_raw_due_dates = _check("check_raw_due_dates")
check_sales_date_order = _check("check_sales_date_order")
check_sales_measures = _check("check_sales_measures")
check_birthdates = _check("check_birthdates")
list_erp_genders = _check("list_erp_genders")
list_countries = _check("list_countries")
check_category_spaces = _check("check_category_spaces")
list_maintenance = _check("list_maintenance")
check_sales_date_chain = _check("check_sales_date_chain")


def check_open_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product keys whose cleaned history does not end in exactly one open version."""
    from pyspark.sql import functions as F

    p = silver_products(spark, tables_dir)
    return (p.groupBy("cat_id", "prd_key")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_if(F.col("prd_end_dt").isNull()).alias("open_versions"))
            .filter(F.col("open_versions") != 1))


def check_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both dimension keys are unique and run 1..N without gaps."""
    from pyspark.sql import functions as F

    s = cleaned_all(spark, tables_dir)
    dims = [
        ("dim_customer", "customer_key",
         gold.dim_customer(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])),
        ("dim_product", "product_key", gold.dim_product(s["crm_prd_info"], s["erp_px_cat_g1v2"])),
    ]
    parts = []
    for name, key, df in dims:
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys"),
            F.min(key).alias("min_key"), F.max(key).alias("max_key"),
        ).select(F.lit(name).alias("dimension"), "*"))
    out = parts[0].unionByName(parts[1])
    gap_free = (F.col("rows") == 0) | (
        (F.col("min_key") == 1) & (F.col("max_key") == F.col("rows"))
        & (F.col("distinct_keys") == F.col("rows")))
    return out.withColumn("gap_free", gap_free)


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import checks

    raw = {n: raw_table(spark, tables_dir, n) for n in RAW_TABLES}
    report = checks.quality_suite(raw, cleaned_all(spark, tables_dir), REPORT_DATE)
    return checks.record_quality_report(report, _store(spark, "quality"))


def quality_change_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quality query over the raw tables without and with the delivery in ``tables_dir``."""
    from strata.plans import checks
    from strata.sources.delivery import accepted_delivery
    from strata.streaming.delivery import with_arrivals

    store = _store(spark, "quality")
    before = {n: raw_table(spark, tables_dir, n) for n in RAW_TABLES}
    arrived = accepted_delivery(_delivery(spark, tables_dir))
    after = {n: with_arrivals(before[n], arrived[n], n) for n in RAW_TABLES}
    reports = [checks.record_quality_report(checks.quality_suite(
        raw, {n: build(raw[n], REPORT_DATE) for n, build in SILVER_BUILDERS.items()}, REPORT_DATE), store)
        for raw in (before, after)]
    return checks.quality_change(*reports)


# -- reports -----------------------------------------------------------------

def _star_report(name: str, *keys: str, dimension: str | None = None):
    """A report over the star, built with the ``keys`` that it needs, and over one ``dimension`` if named."""
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        from strata.plans import reports

        st = gold.build_star(cleaned_all(spark, tables_dir), keys)
        return getattr(reports, name)(st.star, *([getattr(st, dimension)] if dimension else []))
    run.__name__ = name
    run.__doc__ = f"Report ``{name}`` over the star schema built from ``tables_dir``."
    return run


sales_by_country_category = _star_report("sales_by_country_category")
sales_by_month = _star_report("sales_by_month", "customer_key")
revenue_rollup_category = _star_report("revenue_rollup_category")
sales_pivot_country_year = _star_report("sales_pivot_country_year")
top_products_by_category = _star_report("top_products_by_category", "product_key")
top_customers_by_country = _star_report("top_customers_by_country")
average_order_value_by_country = _star_report("average_order_value_by_country")
product_line_mix_by_year = _star_report("product_line_mix_by_year")
maintenance_revenue_share = _star_report("maintenance_revenue_share")
running_revenue_by_country = _star_report("running_revenue_by_country")
category_growth_month_over_month = _star_report("category_growth_month_over_month")
shipping_lead_times = _star_report("shipping_lead_times")
cohort_revenue = _star_report("cohort_revenue")
repeat_purchase_rate = _star_report("repeat_purchase_rate")
orphan_sales_report = _star_report("orphan_sales_report")
sales_by_customer_profile = _star_report("sales_by_customer_profile")
customer_summary = _star_report("customer_summary", "customer_key", dimension="dim_customer")
products_without_sales = _star_report("products_without_sales", "product_key", dimension="dim_product")


def _customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = cleaned_all(spark, tables_dir)
    return gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.new_customers_by_month(_customer_rows(spark, tables_dir))


def customers_by_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.customers_by_demographics(_customer_rows(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.order_totals(silver_sales(spark, tables_dir))


def late_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.late_shipments(silver_sales(spark, tables_dir))


def customers_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.customers_without_sales(silver_sales(spark, tables_dir), _customer_rows(spark, tables_dir))


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.referential_integrity_report(cleaned_all(spark, tables_dir))


def duplicate_erp_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.duplicate_erp_customers(
        silver_demographics(spark, tables_dir), silver_locations(spark, tables_dir))


def fact_fanout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    s = cleaned_all(spark, tables_dir)
    st = gold.build_star(s, keys=())
    return reports.fact_fanout_check(s["crm_sales_details"], st.star)


def first_order_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.first_order_lag(silver_customers(spark, tables_dir), silver_sales(spark, tables_dir))


def gross_margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.gross_margin_by_category(fact_sales_as_of_version(spark, tables_dir))


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.price_change_history(silver_products(spark, tables_dir))


def product_category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.product_category_coverage(
        silver_products(spark, tables_dir), silver_categories(spark, tables_dir))


def duplicate_crm_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.duplicate_crm_customers(raw_table(spark, tables_dir, "crm_cust_info"))


# -- profiles ----------------------------------------------------------------

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import profiling

    return profiling.column_profile({n: raw_table(spark, tables_dir, n) for n in RAW_TABLES})


def raw_date_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import profiling

    return profiling.raw_date_defects(raw_table(spark, tables_dir, "crm_sales_details"))


def repaired_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import profiling

    return profiling.repaired_sales_summary(raw_table(spark, tables_dir, "crm_sales_details"))


def late_line_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import profiling

    return profiling.late_line_arrivals(_delivery(spark, tables_dir))


def cleaned_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import profiling
    from strata.plans.silver import CLEANED_SCHEMAS

    return profiling.cleaned_schema_check(cleaned_all(spark, tables_dir), CLEANED_SCHEMAS)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import profiling

    return profiling.revenue_reconciliation(
        raw_table(spark, tables_dir, "crm_sales_details"), gold.build_star(cleaned_all(spark, tables_dir), keys=()).star)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import silver

    return silver.customer_history(raw_table(spark, tables_dir, "crm_cust_info"))


def sales_by_store_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import reports

    return reports.sales_by_store_account(silver_sales(spark, tables_dir), STORE_ACCOUNTS)


# -- statistics and models ---------------------------------------------------

def approx_distinct_customers_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import insights

    return insights.approx_distinct_customers_by_product(silver_sales(spark, tables_dir))


def sales_amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import insights

    return insights.sales_amount_quantiles_by_category(gold.build_star(cleaned_all(spark, tables_dir), keys=()).star)


def product_pairs_in_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import insights

    return insights.product_pairs_in_orders(silver_sales(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import insights

    return insights.rfm_segments(silver_sales(spark, tables_dir), REPORT_DATE)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import insights

    return insights.customer_segments(
        silver_sales(spark, tables_dir), silver_customers(spark, tables_dir), as_of=REPORT_DATE)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import insights

    return insights.recommend_products(silver_sales(spark, tables_dir), silver_products(spark, tables_dir))


def sales_forecast_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import insights

    s = cleaned_all(spark, tables_dir)
    dp = gold.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return insights.sales_forecast_by_category(s["crm_sales_details"], dp, as_of=REPORT_DATE)


# -- loads, merges, exports and published views --------------------------------

def _store(spark: SparkSession, purpose: str):
    from strata.sources.store import TableStore, shared_work_dir

    return TableStore(spark, shared_work_dir(spark, purpose))


def _delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "extract_lines")


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivery in ``tables_dir`` into a fresh warehouse folder."""
    from strata.plans import loads

    return loads.load_bronze(spark, _delivery(spark, tables_dir), _store(spark, "warehouse"))


def bronze_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.sources.delivery import bronze_quarantine_report as report

    return report(_delivery(spark, tables_dir))


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw tables in ``tables_dir`` into a fresh warehouse folder."""
    from strata.plans import loads

    raw = {n: raw_table(spark, tables_dir, n) for n in RAW_TABLES}
    return loads.load_silver(spark, raw, _store(spark, "warehouse"), as_of=REPORT_DATE)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import loads

    return loads.refresh_warehouse(spark, _delivery(spark, tables_dir), _store(spark, "warehouse"),
                                   REPORT_DATE)


def publish_gold_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import loads

    store = _store(spark, "warehouse")
    raw = {n: raw_table(spark, tables_dir, n) for n in RAW_TABLES}
    loads.load_silver(spark, raw, store, as_of=REPORT_DATE)
    return loads.publish_gold_views(spark, store)


def merge_customer_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import loads

    return loads.merge_customer_delivery(
        spark, raw_table(spark, tables_dir, "crm_cust_info"), _delivery(spark, tables_dir),
        _store(spark, "warehouse"), REPORT_DATE)


def export_fact_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans import loads
    from strata.sources.store import shared_work_dir

    _, counts = loads.export_by_year(spark, fact_sales(spark, tables_dir),
                                     shared_work_dir(spark, "fact-sales-by-year"))
    return counts


def archive_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw tables as delimited files, and report what loads again from them."""
    from strata.plans import archive
    from strata.sources.store import shared_work_dir

    root = shared_work_dir(spark, "archive")
    archive.archive_tables(spark, {n: raw_table(spark, tables_dir, n) for n in RAW_TABLES}, root)
    return archive.archive_report(spark, root)


# -- streams -------------------------------------------------------------------

def _sales_files(spark: SparkSession, tables_dir: str) -> tuple[str, str | None]:
    """Folder and file name filter that give a stream every row of the raw sales table."""
    from strata.sources.store import is_folder

    table = f"{tables_dir.rstrip('/')}/crm_sales_details.parquet"
    return (table, None) if is_folder(spark, table) else (tables_dir, "crm_sales_details.parquet")


def stream_sales_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning stream over the raw sales table until it is caught up."""
    from strata.sources.store import shared_work_dir
    from strata.streaming.sales import clean_sales_stream

    work = shared_work_dir(spark, "stream-sales-silver")
    folder, names = _sales_files(spark, tables_dir)
    q = clean_sales_stream(spark, folder, f"{work}/silver_sales", f"{work}/checkpoint",
                           REPORT_DATE, file_glob=names)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/silver_sales")


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily revenue stream over the raw sales table until it is caught up."""
    from strata.sources.store import shared_work_dir
    from strata.streaming.sales import daily_revenue_stream, latest_snapshot

    work = shared_work_dir(spark, "stream-daily-revenue")
    folder, names = _sales_files(spark, tables_dir)
    q = daily_revenue_stream(spark, folder, f"{work}/daily_revenue", f"{work}/checkpoint",
                             REPORT_DATE, file_glob=names)
    q.awaitTermination()
    return latest_snapshot(spark, f"{work}/daily_revenue")


def load_audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivery and clean the raw tables into a fresh warehouse, then
    return every audit row those runs appended: one per table and one per run,
    with rows, rejected lines, status, seconds and any error."""
    from strata.plans import loads

    store = _store(spark, "warehouse")
    loads.refresh_warehouse(spark, _delivery(spark, tables_dir), store, REPORT_DATE)
    return store.audit()
