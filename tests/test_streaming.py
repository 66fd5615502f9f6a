"""Streams resume after a stop with no loss and no repeats."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from strata import jobs
from strata.plans import loads
from strata.plans.silver import silver_sales
from strata.streaming.delivery import appended_rows, delivery_load_summary, stream_delivery


def _split_sales(spark, sf_dir, folder, parts=4):
    raw = spark.read.parquet(f"{sf_dir}/crm_sales_details.parquet")
    raw.repartition(parts).write.parquet(folder)
    return raw


def _move_half(src, dst):
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    os.makedirs(dst, exist_ok=True)
    for f in files[: len(files) // 2]:
        os.rename(f"{src}/{f}", f"{dst}/{f}")
    return files[len(files) // 2:]


def test_file_delivery_stream_loads_each_file_once(spark, scratch):
    # Made-up delivery files; the second arrives after a restart.
    land = f"{scratch}/landing/source_erp/LOC_A101"
    os.makedirs(land)
    with open(f"{land}/a.csv", "w") as fh:
        fh.write("cid,cntry\nAW-1,DE\nAW-2,FR,extra\n")
    stream_delivery(spark, f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/ck").awaitTermination()
    with open(f"{land}/b.csv", "w") as fh:
        fh.write("cid,cntry\r\nAW-3,US\r\n" + "bad\n" * 11)
    stream_delivery(spark, f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/ck").awaitTermination()
    stream_delivery(spark, f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/ck").awaitTermination()
    summary = {r["table_name"]: (r["rows_appended"], r["rows_rejected"])
               for r in delivery_load_summary(spark, f"{scratch}/wh").collect()}
    assert summary == {"erp_loc_a101": (1, 12)}
    assert [tuple(r) for r in appended_rows(spark, f"{scratch}/wh", "erp_loc_a101").collect()] == [("AW-1", "DE")]


def test_streams_read_folder_tables(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/crm_sales_details.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/crm_sales_details.parquet")
    assert jobs.stream_sales_silver(spark, scratch).count() == raw.count()
    assert jobs.stream_daily_revenue(spark, scratch).agg({"lines": "sum"}).first()[0] == raw.count()


def _rows(spark, names=tuple(loads.GOLD_TABLES)):
    return {n: Counter(map(tuple, spark.table(n).collect())) for n in names}
