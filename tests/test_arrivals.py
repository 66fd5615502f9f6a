"""Late lines of a delivery and its effect on data quality, against plain loops."""

from __future__ import annotations

from datetime import date, timedelta

from strata import jobs
from strata.operators.history import max_before, replace_by_key
from strata.plans import profiling
from strata.plans.checks import CHECK_NAMES

LINES = "file string, line_no bigint, line string"


def test_largest_earlier_value_over_many_blocks(spark):
    rows = [(key, at, (at * 37 + len(key)) % 101 if at % 4 else None) for key in ("a", "bb") for at in range(1, 60)]
    df = spark.createDataFrame(rows, "key string, at long, value long").repartition(5)
    found = {(r["key"], r["at"]): r["most"] for r in max_before(df, "key", "at", "value", "most", block_rows=7).collect()}
    for key in ("a", "bb"):
        most = None
        for _, at, value in sorted(r for r in rows if r[0] == key):
            assert found[key, at] == most
            most = max(x for x in (most, value) if x is not None) if value is not None or most is not None else None


def test_late_lines_per_order_date(spark):
    def line(day, amount="10", quantity="1"):
        return f"SO1,P,1,{day},,,{amount},{quantity},10"

    # Made-up sales files: what follows a newer order date by over 90 days is late.
    first = ["header", line(20240601), line(20240303), line(20240302), line(20240302, ""), line(20300101), line(0),
             line(20240601), line(20240302, "", ""), "broken"]
    other = ["header", line(20200101), line(20190101)]
    rows = [(f"source_crm/sales_details/{name}.csv", i, text) for name, lines in (("a", first), ("b", other))
            for i, text in enumerate(lines, 1)]
    found = profiling.late_line_arrivals(spark.createDataFrame(rows, LINES).repartition(3)).collect()
    assert {tuple(r) for r in found} == {(date(2024, 3, 2), 3, 20, 91), (date(2019, 1, 1), 1, 10, 365)}
    assert profiling.late_line_arrivals(spark.createDataFrame([], LINES)).count() == 0


def test_late_lines_of_the_delivery_match_a_loop(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet").filter("file like '%sales_details%'").collect()
    late, newest = {}, {}
    for file, _, text in sorted((r["file"], r["line_no"], r["line"]) for r in lines if r["line_no"] > 1):
        fields = text.removesuffix("\r").split(",")
        try:
            numbers = [int(x) if x else None for x in fields[2:]]
        except ValueError:
            continue
        if len(fields) != 9 or any(len(x) > 50 for x in fields[:2]):
            continue
        try:
            day = date.fromisoformat(str(numbers[1]))
        except ValueError:
            continue
        if newest.get(file) and newest[file] - day > timedelta(90):
            late.setdefault(day, []).append((newest[file] - day).days)
        if day <= date(2025, 1, 1):
            newest[file] = max(newest.get(file, day), day)
    found = {r["order_date"]: (r["late_lines"], r["max_days_late"]) for r in jobs.late_line_arrivals(spark, sf0001).collect()}
    assert late and found == {day: (len(days), max(days)) for day, days in late.items()}


def test_newer_rows_replace_by_key(spark):
    old = spark.createDataFrame([("a", 1), ("A", 2), (None, 3), ("b", 4), ("b", 5)], "id string, n int")
    new = spark.createDataFrame([("b", 6), ("b", 7), (None, 8)], "id string, n int")
    assert sorted(r["n"] for r in replace_by_key(old, new, "id").collect()) == [1, 2, 3, 6, 7, 8]


def test_quality_before_and_after_a_delivery(spark, sf0001):
    rows = {r["check_name"]: r for r in jobs.quality_change_by_delivery(spark, sf0001).collect()}
    given = {r["check_name"]: r["result_rows"] for r in jobs.quality_suite(spark, sf0001).collect()}
    assert set(rows) == set(CHECK_NAMES) and {n: r["rows_before"] for n, r in rows.items()} == given
    assert all(r["change"] == r["rows_after"] - r["rows_before"] for r in rows.values())
    assert all(r["worse"] == (r["change"] > 0 if r["kind"] == "violation" else None) for r in rows.values())
