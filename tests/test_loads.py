"""File-delivery loads, versioned tables, merges, exports and published views."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from strata import REPORT_DATE
from strata.plans import loads
from strata.plans.silver import silver_customers
from strata.sources.store import TableStore

LINES_DDL = "file string, line_no bigint, line string"


def _delivery(spark, rows):
    return spark.createDataFrame(rows, LINES_DDL)


def _cust_file(name, body):
    lines = ["id,key,first,last,ms,g,created\r"] + body
    return [(name, i + 1, line) for i, line in enumerate(lines)]


def test_parse_rules_and_reasons(spark, scratch):
    # Made-up delivery lines covering the parser's odd cases.
    body = [
        "1,AW1, Ada ,Lee,S,F,2024-01-02\r",     # CR stripped, spaces kept
        "2,AW2,,Lee,M,M,",                      # empty fields are NULL
        "3,AW3,Bo,\"Lee\",M,M,2024-01-02",      # quotes are ordinary characters
        "x,AW4,Bo,Lee,M,M,2024-01-02",          # non-numeric id
        "5,AW5,Bo,Lee,M,M",                     # a field missing
        "6,AW6,Bo, Jr,Lee,M,M,2024-01-02",      # an extra field
        "7,AW7," + "N" * 51 + ",Lee,M,M,2024-01-02",  # too long
        "8,AW8,Bo,Lee,M,M,\"2024-01-02\"",      # quoted date does not convert
    ]
    store = TableStore(spark, scratch)
    lines = _delivery(spark, _cust_file("d/source_crm/cust_info/a.csv", body)
                      + [("d/source_crm/cust_info/empty.csv", 1, "h")])
    audit = {r["table_name"]: r for r in loads.load_bronze(spark, lines, store).collect()}
    assert len(audit) == 6
    assert (audit["crm_cust_info"]["rows_loaded"], audit["crm_cust_info"]["rows_rejected"]) == (3, 5)
    assert audit["crm_prd_info"]["rows_loaded"] == 0 and audit["crm_prd_info"]["status"] == "ok"
    got = {r["cst_id"]: r for r in store.read("bronze", "crm_cust_info").collect()}
    assert got[1]["cst_firstname"] == " Ada " and str(got[1]["cst_create_date"]) == "2024-01-02"
    assert got[2]["cst_firstname"] is None and got[2]["cst_create_date"] is None
    assert got[3]["cst_lastname"] == '"Lee"'
    reasons = {r["line_no"]: r["reason"] for r in store.read("quarantine", "rejected_lines").collect()}
    assert reasons == {5: "conversion", 6: "field_count", 7: "field_count", 8: "too_long", 9: "conversion"}


def test_failed_table_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    good = _cust_file("source_crm/cust_info/a.csv", ["1,AW1,A,B,S,F,2024-01-02"])
    loads.load_bronze(spark, _delivery(spark, good), store)
    bad = _cust_file("source_crm/cust_info/b.csv", ["9,AW9,A,B,S,F,2024-01-02"] + ["x"] * 11)
    audit = {r["table_name"]: r for r in loads.load_bronze(spark, _delivery(spark, bad), store).collect()}
    assert audit["crm_cust_info"]["status"] == "failed" and audit["crm_cust_info"]["rows_loaded"] == 0
    assert [r["cst_id"] for r in store.read("bronze", "crm_cust_info").collect()] == [1]
    failed = store.audit().filter((F.col("table_name") == "crm_cust_info") & (F.col("status") == "failed"))
    assert failed.count() == 1


def test_refresh_twice_gives_same_tables(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    store = TableStore(spark, scratch)
    first = sorted(tuple(r) for r in loads.refresh_warehouse(spark, lines, store).collect())
    snap = {n: Counter(tuple(r) for r in store.read("gold", n).collect()) for n in loads.GOLD_TABLES}
    second = sorted(tuple(r) for r in loads.refresh_warehouse(spark, lines, store).collect())
    assert first == second and len(first) == 15
    for n in loads.GOLD_TABLES:
        assert Counter(tuple(r) for r in store.read("gold", n).collect()) == snap[n]


def test_views_follow_new_loads(spark, sf0001, sf001, scratch):
    store = TableStore(spark, scratch)
    raw_small = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in loads.SILVER_BUILDERS}
    loads.load_silver(spark, raw_small, store)
    small = spark.table("fact_sales").count()
    raw_big = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in loads.SILVER_BUILDERS}
    loads.load_silver(spark, raw_big, store)
    assert spark.table("fact_sales").count() > small
    assert spark.sql("SELECT count(*) FROM dim_product").first()[0] == \
        store.read("gold", "dim_product").count()


def test_merge_is_idempotent_and_matches_clean_of_union(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/crm_cust_info.parquet")
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    store = TableStore(spark, scratch)
    once = loads.merge_customer_delivery(spark, raw, lines, store).collect()
    twice = loads.merge_customer_delivery(spark, raw, lines, store).collect()
    assert Counter(map(tuple, once)) == Counter(map(tuple, twice))
    bronze = TableStore(spark, scratch + "/b")
    loads.load_bronze(spark, lines, bronze)
    union = raw.unionByName(bronze.read("bronze", "crm_cust_info"))
    expected = {r["cst_id"]: r["cst_create_date"] for r in silver_customers(union, REPORT_DATE).collect()}
    assert {r["cst_id"]: r["cst_create_date"] for r in once} == expected


def test_export_round_trip(spark, sf0001, scratch):
    from strata import jobs

    fact = jobs.fact_sales(spark, sf0001)
    fact = fact.checkpoint()
    loads.export_by_year(spark, fact.limit(10), scratch + "/export")
    path, counts = loads.export_by_year(spark, fact, scratch + "/export")  # takes the first one's place
    back = spark.read.parquet(path).drop("order_year")
    assert Counter(tuple(r) for r in back.select(*fact.columns).collect()) == \
        Counter(tuple(r) for r in fact.collect())
    assert sum(r["rows"] for r in counts.collect()) == fact.count()


def test_audit_rows_cover_every_table_and_run(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    store = TableStore(spark, scratch)
    loads.refresh_warehouse(spark, lines, store)
    audit = store.audit().collect()
    tables = {(r["layer"], r["table_name"]) for r in audit}
    assert {("bronze", "*"), ("silver", "*"), ("warehouse", "*")} <= tables
    assert {("gold", "dim_customer"), ("gold", "dim_product"), ("gold", "fact_sales")} <= tables
    assert all(r["seconds"] >= 0 and r["status"] in ("ok", "failed") for r in audit)
    assert len({r["run_id"] for r in audit}) == 1


def _store_with(spark, tables, root):
    store = TableStore(spark, root)
    loads.load_silver(spark, {n: spark.read.parquet(f"{tables}/{n}.parquet") for n in loads.SILVER_BUILDERS}, store)
    return store


def test_a_failed_fact_leaves_the_published_run(spark, sf0001, scratch, monkeypatch):
    import pytest

    store = _store_with(spark, sf0001, scratch)
    before = {n: Counter(map(tuple, spark.table(n).collect())) for n in loads.GOLD_TABLES}
    monkeypatch.setattr(loads.gold, "fact_sales", lambda star: star.select(F.raise_error(F.lit("made up"))))
    with pytest.raises(Exception, match="made up"):
        loads.refresh_gold(spark, store)
    loads.publish_gold_views(spark, store)
    assert before == {n: Counter(map(tuple, spark.table(n).collect())) for n in loads.GOLD_TABLES}
    assert store.audit().filter("table_name = 'fact_sales' and status = 'failed'").count() == 1


def test_merges_show_and_stores_do_not_mix(spark, sf0001, scratch):
    full, other = _store_with(spark, sf0001, scratch + "/a"), scratch + "/b"
    customers = spark.table("dim_customer").count()
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    raw = spark.read.parquet(f"{sf0001}/crm_cust_info.parquet")
    # Made up: one customer file with eleven lines that cannot be read.
    bad = spark.createDataFrame([("source_crm/cust_info/bad.csv", i, "x" if i > 1 else "h") for i in range(1, 13)],
                                "file string, line_no bigint, line string")
    loads.merge_customer_delivery(spark, raw, lines.select("file", "line_no", "line").union(bad), full)
    assert spark.table("dim_customer").count() == customers
    assert full.audit().filter("status = 'failed' and rejected >= 11").count() == 1
    loads.merge_customer_delivery(spark, raw, lines, full)
    merged = spark.table("dim_customer").count()
    assert merged > customers
    _store_with(spark, sf0001, other)
    assert spark.table("dim_customer").count() == customers
    loads.publish_gold_views(spark, full)
    assert spark.table("dim_customer").count() == merged


def test_files_load_by_their_own_name_and_unknown_files_are_audited(spark, scratch):
    lines = spark.createDataFrame(
        [("in/source_erp/LOC_A101.csv", 1, "CID,CNTRY"), ("in/source_erp/LOC_A101.csv", 2, "A-1,DE\r"),
         ("in/source_erp/notes.csv", 1, "a"), ("in/source_erp/notes.csv", 2, "b")],
        "file string, line_no bigint, line string")
    store = TableStore(spark, scratch, register=False)
    loaded = {r.table_name: r.rows_loaded for r in loads.load_bronze(spark, lines, store).collect()}
    assert loaded["erp_loc_a101"] == 1 and sum(loaded.values()) == 1
    ignored = store.audit().filter("status = 'ignored'").collect()
    assert len(ignored) == 1 and "notes.csv" in ignored[0]["error"]
