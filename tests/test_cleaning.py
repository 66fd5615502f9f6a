"""Row-level cleaning rules on small made-up rows, including odd ones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from strata import REPORT_DATE
from strata.operators.cleaning import derive_category_id
from strata.operators.history import keep_latest
from strata.plans import silver
from strata.plans.checks import quality_suite


def test_sales_repair_truth_table(spark):
    # (amount, quantity, price) -> (amount out, price out)
    cases = [
        ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)), ((20, 2, None), (20, 10)), ((20, 2, -10), (20, 10)),
        ((25, 2, None), (25, 12)), ((50, 2, -10), (20, 25)), ((20, 2, 0), (0, 10)),
        ((None, 2, -10), (20, None)), ((None, 2, None), (None, None)),
        ((-25, 2, None), (None, -12)), ((20, 0, None), (20, None)), ((20, 0, 10), (0, 10)),
        ((20, None, 10), (20, 10)),
    ]
    rows = [("SO1", "P", 1, 20240101, 20240102, 20240103, a, q, p) for (a, q, p), _ in cases]
    raw = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                                "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, "
                                "sls_quantity int, sls_price int")
    out = silver.silver_sales(raw).select("sls_sales", "sls_quantity", "sls_price").collect()
    got = [(r[0], r[1], r[2]) for r in out]
    want = [(o[0], c[1], o[1]) for c, o in cases]
    assert got == want


def test_integer_dates(spark):
    vals = [(20240229, date(2024, 2, 29)), (0, None), (None, None), (4711, None),
            (202402290, None), (20500101, date(2050, 1, 1)), (20500102, date(2050, 1, 2)),
            (20241301, None), (-2024010, None)]
    raw = spark.createDataFrame([("SO", "P", 1, v, v, v, 1, 1, 1) for v, _ in vals],
                                "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                                "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, "
                                "sls_quantity int, sls_price int")
    got = [r[0] for r in silver.silver_sales(raw).select("sls_order_dt").collect()]
    assert got == [d for _, d in vals]


def test_customer_text_and_latest_record(spark):
    rows = [
        (1, "AW1", "  Ada ", "\tAda", " s ", "f", date(2024, 1, 1)),
        (1, "AW1", "Bea", "X", "M", "Female", date(2024, 3, 1)),
        (1, "AW1", "Cy", "X", "M", "M", None),
        (2, "AW2", None, None, "D", None, None),
        (None, "AW9", "No", "Id", "S", "F", date(2024, 1, 1)),
    ]
    raw = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, "
                                "cst_lastname string, cst_marital_status string, cst_gndr string, "
                                "cst_create_date date")
    out = {r["cst_id"]: r for r in silver.silver_customers(raw).collect()}
    assert set(out) == {1, 2}
    assert out[1]["cst_create_date"] == date(2024, 3, 1)
    assert out[1]["cst_firstname"] == "Bea" and out[1]["cst_gndr"] == "Unknown"
    assert out[1]["cst_marital_status"] == "Married"
    assert out[2]["cst_marital_status"] == "Unknown" and out[2]["cst_create_date"] is None
    assert out[1]["dwh_create_date"] == datetime(2025, 1, 1)
    one = spark.createDataFrame([(1, " Ada ", "\tAda", " s ", "f")],
                                "cst_id bigint, cst_firstname string, cst_lastname string, "
                                "cst_marital_status string, cst_gndr string")
    r = one.select(F.trim("cst_firstname"), F.trim("cst_lastname")).first()
    assert r[0] == "Ada" and r[1] == "\tAda"


def test_tied_latest_records_keep_one_row_every_run(spark):
    rows = [(3, "AW3", "Zed", "A", "S", "F", date(2024, 1, 1)),
            (3, "AW3", "Amy", "B", "M", "M", date(2024, 1, 1))]
    raw = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, "
                                "cst_lastname string, cst_marital_status string, cst_gndr string, "
                                "cst_create_date date")
    first = [tuple(r) for r in keep_latest(raw, ["cst_id"], "cst_create_date").collect()]
    again = [tuple(r) for r in keep_latest(raw.repartition(3), ["cst_id"], "cst_create_date").collect()]
    assert len(first) == 1 and first == again


def test_demographics_and_locations(spark):
    dem = spark.createDataFrame(
        [("NASAW7", date(2025, 1, 2), "female\r"), ("nasAW7", date(2025, 1, 1), "M \r"),
         ("AW7", date(1910, 5, 5), " F"), ("XNAS7", None, " "), (None, None, None),
         ("NAS AW1", None, "\t F")],
        "cid string, bdate date, gen string")
    out = silver.silver_demographics(dem).collect()
    assert [r["cid"] for r in out] == ["AW7", "AW7", "AW7", "XNAS7", None, " AW1"]
    assert [r["bdate"] for r in out] == [None, date(2025, 1, 1), date(1910, 5, 5), None, None, None]
    assert [r["gen"] for r in out] == ["Female", "Male", "Female", "Unknown", "Unknown", "Unknown"]
    loc = spark.createDataFrame(
        [("AW-00-7", "de"), ("A", "Germany"), ("B", "USA\r"), ("C", "gb"), ("D", "FRA"),
         ("E", "canada"), ("F", "Australia"), ("G", "Spain"), ("H", "United States"),
         ("I", " \r"), (None, None)], "cid string, cntry string")
    out = silver.silver_locations(loc).collect()
    assert out[0]["cid"] == "AW007" and out[-1]["cid"] is None
    assert [r["cntry"] for r in out] == [
        "Germany", "Germany", "United States", "United Kingdom", "France", "Canada", "Australia ",
        "SPAIN", "UNITEDSTATES", "Unknown", "Unknown"]


def test_product_history_and_key_split(spark):
    ts = datetime.fromisoformat
    rows = [
        (1, "AA-BB-P1", "n", None, "R ", ts("2022-03-01"), ts("2019-01-01")),
        (2, "AA-BB-P1", "n", 5, "m", ts("2024-03-01"), None),
        (3, "AA-BB-P2", "n", -3, None, ts("2022-03-01"), ts("2022-12-31")),
        (4, "CC-DD-P1", "n", 7, "x", ts("2023-01-01"), None),
        (5, "AA-BB", "n", 1, "T", ts("2023-01-01"), None),
    ]
    raw = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, "
                                "prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    out = {r["prd_id"]: r for r in silver.silver_products(raw).collect()}
    assert out[1]["prd_end_dt"] == date(2024, 2, 29) and out[2]["prd_end_dt"] is None
    assert out[3]["prd_end_dt"] is None and out[4]["prd_end_dt"] is None
    assert (out[1]["cat_id"], out[1]["prd_key"]) == ("AA_BB", "P1")
    assert (out[5]["cat_id"], out[5]["prd_key"]) == ("AA_BB", "")
    assert out[1]["prd_cost"] == 0 and out[3]["prd_cost"] == -3
    assert [out[i]["prd_line"] for i in (1, 2, 3, 4, 5)] == ["Road", "Mountain", "Unknown", "Unknown", "Touring"]


def test_derive_category_ids_any_width(spark):
    df = spark.createDataFrame([(1, "AAA-B-XY-100"), (2, "AA-BB"), (3, "AA"), (4, None), (5, " a-b-c ")],
                               "prd_id bigint, prd_key string")
    out = {r["prd_id"]: (r["cat_id"], r["product_number"])
           for r in derive_category_id(df, "prd_key").collect()}
    assert out == {1: ("AAA_B", "XY-100"), 2: ("AA_BB", ""), 3: ("AA", ""), 4: (None, None),
                   5: (" a_b", "c ")}


def test_quality_suite_passes_clean_and_flags_planted(spark):
    cust = spark.createDataFrame([(1, " AW1", "A", "B", "S", "F", date(2024, 1, 1))],
                                 "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                 "cst_marital_status string, cst_gndr string, cst_create_date date")
    prd = spark.createDataFrame([(1, "AA-BB-P1", "N", 1, "R", datetime(2024, 1, 1), None)],
                                "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, "
                                "prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    sales = spark.createDataFrame([("SO", "P1", 1, 20240102, 20240101, 0, 10, 1, 10)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                                  "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, "
                                  "sls_quantity int, sls_price int")
    dem = spark.createDataFrame([("AW1", date(1900, 1, 1), "F")], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("AW-1", "DE")], "cid string, cntry string")
    cat = spark.createDataFrame([("AA_BB", "Bikes ", "Road", "Yes")],
                                "id string, cat string, subcat string, maintenance string")
    raw = {"crm_cust_info": cust, "crm_prd_info": prd, "crm_sales_details": sales,
           "erp_cust_az12": dem, "erp_loc_a101": loc, "erp_px_cat_g1v2": cat}
    cleaned = {n: silver.SILVER_BUILDERS[n](df, REPORT_DATE) for n, df in raw.items()}
    report = {r["check_name"]: r for r in quality_suite(raw, cleaned).collect()}
    assert len(report) == 16
    assert report["check_customer_key_spaces"]["passed"] is False
    assert report["check_raw_due_dates"]["result_rows"] == 1
    assert report["check_sales_date_order"]["result_rows"] == 1
    assert report["check_birthdates"]["result_rows"] == 1
    assert report["check_category_spaces"]["result_rows"] == 1
    assert report["check_customer_ids"]["passed"] is True
    assert report["list_countries"]["passed"] is None and report["list_countries"]["result_rows"] == 1
