"""Revenue reconciliation, customer history, store accounts and declared columns on rows made up here."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from strata import jobs
from strata.plans import profiling, reports, silver
from strata.plans.reference_sql import ORACLE_SQL
from tests.conftest import assert_same_rows

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
         "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def _line(order, customer, day, amount, quantity=1, price=10):
    return (order, "P", customer, day, day, day, amount, quantity, price)


def test_reconciliation_names_repairs_repeats_and_fanout(spark):
    raw = spark.createDataFrame(
        [_line("a", 1, 20240105, 10), _line("a", 1, 20240105, 10), _line("b", 1, 20240106, None), _line("c", 2, 0, 10)],
        SALES)
    cleaned = silver.silver_sales(raw).select(F.col("sls_order_dt").alias("order_date"),
                                              F.col("sls_sales").alias("sales_amount"))
    fact = cleaned.union(cleaned.filter("order_date = '2024-01-06'"))  # one line matched twice
    got = {tuple(r) for r in profiling.revenue_reconciliation(raw, fact).collect()}
    assert got == {(2024, 20, 10, 10, 40, 1, 10), (None, 10, 0, 0, 10, 0, 0)}
    assert profiling.revenue_reconciliation(raw.limit(0), fact.limit(0)).count() == 0


def test_customer_history_keeps_states_of_one_date_side_by_side(spark):
    first, later = date(2024, 1, 1), date(2024, 3, 1)
    raw = spark.createDataFrame(
        [(1, "k", " Ann", "Lee", "S", "F", None), (1, "k", "Ann", "Lee", "S", "F", first),
         (1, "k", "Ann", "Lee", "s ", "F", first), (1, "k", "Ann", "Fox", "M", "F", first),
         (1, "k", "Ann", "Fox", "M", "F", later), (None, "k", "No", "Id", "M", "F", later)],
        "cst_id int, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date")
    got = sorted((r.version_no, r.cst_lastname, str(r.valid_from), str(r.valid_to), r.is_current)
                 for r in silver.customer_history(raw).collect())
    assert got == [(1, "Lee", "None", "2023-12-31", False), (2, "Fox", "2024-01-01", "2024-02-29", False),
                   (2, "Lee", "2024-01-01", "2024-02-29", False), (3, "Fox", "2024-03-01", "None", True)]


def test_store_accounts_and_others_share_each_month(spark):
    raw = spark.createDataFrame([_line("a", 7, 20240105, 10), _line("b", 8, 20240106, 30, 3), _line("c", None, 0, 10)], SALES)
    got = {tuple(r) for r in reports.sales_by_store_account(silver.silver_sales(raw), [7]).collect()}
    assert got == {(2024, 1, "7", 1, 1, 10, 0.25), (2024, 1, "other", 1, 1, 30, 0.75), (None, None, "other", 1, 1, 10, 1.0)}


def test_schema_check_counts_long_values_and_lists_empty_tables(spark):
    schema = {"t": (("id", "bigint"), ("name", "string")), "none": (("name", "string"),)}
    rows = spark.createDataFrame([(1, "é" * 50), (2, "x" * 51), (3, None)], "id bigint, name string")
    got = [tuple(r) for r in profiling.cleaned_schema_check({"t": rows, "none": rows.limit(0)}, schema).collect()]
    assert got == [("t", "id", 1, "bigint", None, 0), ("t", "name", 2, "string", 50, 1), ("none", "name", 1, "string", 50, 0)]


def test_cleaned_tables_have_their_declared_columns(spark, sf0001):
    for name, schema in silver.CLEANED_SCHEMAS.items():
        assert jobs.cleaned(spark, sf0001, name).dtypes == list(schema)


def test_reports_match_reference_sql_on_nulls_and_repeats(spark, odd_dir):
    for name in ("customer_history", "sales_by_store_account", "revenue_reconciliation"):
        assert_same_rows(getattr(jobs, name)(spark, odd_dir), ORACLE_SQL[name], odd_dir)
