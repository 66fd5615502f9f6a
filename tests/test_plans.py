"""Plan shape: filters and columns reach the scan, no Python in the hot path,
no single-partition exchange over a full table, top-1 limits before shuffles."""

from __future__ import annotations

import pytest

from strata import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan(df, mode: str = "formatted") -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode)


def single_partition_inputs(df) -> list[str]:
    """The operator feeding each single-partition exchange in the physical plan."""
    lines = [ln for ln in plan(df, "simple").splitlines() if ln.strip()]
    return [lines[i + 1] for i, ln in enumerate(lines) if "Exchange SinglePartition" in ln]


def test_customer_clean_pushes_filter_and_limits_before_shuffle(spark, sf001):
    p = plan(jobs.silver_customers(spark, sf001))
    assert "PushedFilters: [IsNotNull(cst_id)]" in p
    first_limit = p.index("WindowGroupLimit")
    assert p.count("WindowGroupLimit") >= 2 and first_limit < p.index("Exchange")


def test_projection_prunes_scan_columns(spark, sf001):
    p = plan(jobs.silver_sales(spark, sf001).select("sls_ord_num", "sls_order_dt"))
    assert "ReadSchema: struct<sls_ord_num:string,sls_order_dt:int>" in p


@pytest.mark.parametrize("name", [
    "silver_customers", "silver_products", "silver_sales", "dim_customer", "dim_product",
    "fact_sales", "sales_by_country_category", "quality_suite", "order_totals",
    "fact_sales_as_of_version", "column_profile",
])
def test_no_python_and_no_single_partition(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    p = plan(df)
    assert not any(node in p for node in PYTHON_NODES)
    # A global total may gather one partial row per task, never whole rows.
    assert all("partial_" in ln for ln in single_partition_inputs(df))
