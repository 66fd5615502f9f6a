"""Sketches, basket mining, scoring and forecasting against exact answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from strata import jobs


def test_distinct_estimates_within_ten_percent(spark, sf001):
    est = {r["sls_prd_key"]: (r["lines"], r["customers_estimate"])
           for r in jobs.approx_distinct_customers_by_product(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in jobs.silver_sales(spark, sf001)
             .filter(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key")
             .agg(F.count(F.lit(1)), F.countDistinct("sls_cust_id")).collect()}
    assert est.keys() == exact.keys()
    for k, (lines, n) in exact.items():
        assert est[k][0] == lines
        assert (n == 0 and est[k][1] == 0) or abs(est[k][1] - n) <= 0.1 * n


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["category"]: r for r in jobs.sales_amount_quantiles_by_category(spark, sf001).collect()}
    star = jobs.star_schema(spark, sf001).star.filter(F.col("sales_amount").isNotNull())
    groups = {}
    for r in star.select("category", "sales_amount").collect():
        groups.setdefault(r[0], []).append(r[1])
    for cat, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[cat][col]]
            assert any(abs(p - q * n) <= tol for p in positions), (cat, col)


def test_segments_cover_every_known_buyer(spark, sf001):
    seg = jobs.customer_segments(spark, sf001)
    rows = seg.collect()
    assert {r["segment"] for r in rows} <= {1, 2, 3, 4}
    buyers = (jobs.silver_sales(spark, sf001).filter("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
              .join(jobs.silver_customers(spark, sf001).select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "left_semi")
              .select("sls_cust_id").distinct().count())
    assert len(rows) == buyers
    means = {}
    for r in rows:
        means.setdefault(r["segment"], []).append(r["monetary"])
    avg = [np.mean(means[s]) for s in sorted(means)]
    assert avg == sorted(avg, reverse=True)
