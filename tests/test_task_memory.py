"""How reports over many sales lines are spread over tasks, and that they stay right, on rows made up here."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.operators import history, joins
from strata.plans import gold, profiling, reports
from strata.sources.store import TableStore

LINES = [("SO1", "a", 1, date(2024, 1, 5), 10, 1), ("SO1", "a", 2, date(2024, 1, 7), None, 2), ("SO1", "b", None, None, 5, None),
         (None, "a", 1, date(2024, 2, 1), 7, 1), (None, None, 3, date(2024, 3, 1), 8, 1), ("SO2", "b", None, None, None, None)]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(
        LINES, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales int, sls_quantity int")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_lines_are_dealt_out_before_they_are_added_up(sales):
    totals = reports.order_totals(sales)
    assert plan(totals).count("REPARTITION_BY_NUM") == 2
    assert {tuple(r) for r in totals.collect()} == {
        ("SO1", 3, 3, 15, date(2024, 1, 5), date(2024, 1, 7), 2), (None, 2, 2, 15, date(2024, 2, 1), date(2024, 3, 1), 2),
        ("SO2", 1, None, None, None, None, 0)}


def test_orders_are_dealt_out_before_buyers_are_counted(spark):
    star = spark.createDataFrame(
        [("US", 1, "SO1"), ("US", 1, "SO1"), ("US", 1, "SO2"), ("US", 2, "SO3"), (None, 3, None), ("US", None, "SO4")],
        "country string, customer_id bigint, order_number string")
    rates = reports.repeat_purchase_rate(star)
    assert "REPARTITION_BY_NUM" in plan(rates)
    assert {tuple(r) for r in rates.collect()} == {("US", 2, 1, 0.5), (None, 0, 0, None)}


def test_raw_lines_are_dealt_out_before_repeats_are_counted(spark):
    raw = spark.createDataFrame(
        [("SO1", "a", 1, 20240105, 20240106, 20240107, 10, 1, 10)] * 3 + [("SO2", None, None, 0, None, None, 5, 1, 4)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
        "sls_sales int, sls_quantity int, sls_price int")
    fact = spark.createDataFrame([(date(2024, 1, 5), 10)] * 4, "order_date date, sales_amount int")
    found = profiling.revenue_reconciliation(raw, fact)
    assert "REPARTITION_BY_NUM" in plan(found)
    assert {tuple(r) for r in found.collect()} == {(2024, 30, 0, 10, 40, 2, 20), (None, 5, -1, -4, 0, 0, 0)}


def test_large_lookups_are_hashed_and_facts_not_sorted(spark, sales, monkeypatch):
    monkeypatch.setattr(history, "broadcast_if_bounded", lambda df: joins.broadcast_if_bounded(df, 0))
    versions = spark.createDataFrame([("a", date(2024, 1, 1), date(2024, 1, 6), 1), ("a", date(2024, 1, 7), None, 2)],
                                     "key string, since date, until date, n int")
    found = history.attach_valid_version(sales, versions, "sls_prd_key", "sls_order_dt", "key", "since", "until", ["n"])
    assert "ShuffledHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)
    assert sorted((r["sls_order_dt"] or date.max, r["n"] or 0) for r in found.collect()) == [
        (date(2024, 1, 5), 1), (date(2024, 1, 7), 2), (date(2024, 2, 1), 2), (date(2024, 3, 1), 0), (date.max, 0), (date.max, 0)]


def test_margins_do_not_sort_the_sales(spark, monkeypatch):
    monkeypatch.setattr(history, "broadcast_if_bounded", lambda df: joins.broadcast_if_bounded(df, 0))
    sales = spark.createDataFrame(
        LINES, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame([("a", date(2024, 1, 6), None, 1, "AC", 3, "R")],
                                     "prd_key string, prd_start_dt date, prd_end_dt date, prd_id bigint, cat_id string, prd_cost bigint, prd_line string")
    margins = reports.gross_margin_by_category(gold.fact_sales_as_of_version(sales, products))
    assert "SortMergeJoin" not in plan(margins)
    assert [tuple(r)[:5] for r in margins.collect()] == [("AC", 2, 7, 9, -2)]


def test_lines_find_their_product_before_they_are_shuffled_to_customers(spark, monkeypatch):
    monkeypatch.setattr(gold, "broadcast_if_bounded", lambda df: joins.broadcast_if_bounded(df, 0 if "customer_id" in df.columns else 10))
    sales = spark.createDataFrame([("SO1", "a", 1, 10), ("SO2", "b", 1, 20), ("SO3", None, None, 30)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_sales int").selectExpr(
        "*", *[f"date'2024-01-05' sls_{c}_dt" for c in ("order", "ship", "due")], "1 sls_quantity", "sls_sales sls_price")
    customers = spark.createDataFrame([(7, 1)], "customer_key bigint, customer_id bigint")
    products = spark.createDataFrame([(5, "A"), (6, "a ")], "product_key bigint, product_number string")
    fact = gold.fact_sales(gold.sales_star(sales, customers, products))
    assert plan(fact).index("ShuffledHashJoin") < plan(fact).index("BroadcastHashJoin")  # the later step comes first
    assert sorted(tuple(r)[:3] for r in fact.select("order_number", F.coalesce("product_key", F.lit(0)), "customer_key").collect()) == [
        ("SO1", 5, 7), ("SO1", 6, 7), ("SO2", 0, 7), ("SO3", 0, None)]


def test_stored_tables_are_compressed_with_zstd(spark, scratch):
    path, rows = TableStore(spark, scratch, register=False).write("silver", "numbers", spark.range(5), "1")
    assert rows == 5
    assert all(name.endswith((".zstd.parquet", ".crc", "_SUCCESS")) for name in os.listdir(path))
