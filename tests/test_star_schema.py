"""Surrogate keys, dimensions and the fact: keys are gap-free and ordered,
rows agree with the reference SQL apart from the open key choice among a
customer's repeated rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from strata import jobs
from strata.operators.keys import assign_surrogate_key, rows_below
from strata.plans import gold
from strata.plans.reference_sql import DIM_CUSTOMER_SQL_BODY, STAR_CTE, _with_silver
from tests.conftest import canonical_rows, duck_rows


def test_surrogate_key_matches_a_global_sort_with_a_hot_key(spark):
    # Made-up skewed input: a third of the rows share one ordering value.
    rows = [(i % 7 if i % 3 else 3, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    out = assign_surrogate_key(df, "sk", ["k"], partitions=6).collect()
    keys = sorted(r["sk"] for r in out)
    assert keys == list(range(1, 3001))
    by_key = sorted(out, key=lambda r: r["sk"])
    assert [r["k"] for r in by_key] == sorted(r[0] for r in rows)


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert assign_surrogate_key(df, "sk", ["k"]).count() == 0


def test_rows_below_matches_brute_force(spark):
    vals = [None, 5, 5, 1, 9, 9, 9, 2, 0, 5] + [7] * 40
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r["id"]: (r["lo"], r["hi"]) for r in
           rows_below(rows_below(df, "v", "lo", partitions=3), "v", "hi", descending=True, partitions=3).collect()}
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] == (None, None)
        else:
            present = [x for x in vals if x is not None]
            assert got[i] == (sum(x < v for x in present), sum(x > v for x in present))


def test_dim_customer_rows_and_key_order(spark, sf001):
    dim = jobs.dim_customer(spark, sf001)
    cols, expected = duck_rows(_with_silver(f"SELECT * FROM ({DIM_CUSTOMER_SQL_BODY}) t"), sf001)
    got = dim.collect()
    assert canonical_rows([r[1:] for r in got]) == canonical_rows([r[1:] for r in expected])
    ordered = sorted(got, key=lambda r: r["customer_key"])
    assert [r["customer_key"] for r in ordered] == list(range(1, len(got) + 1))
    ids = [r["customer_id"] for r in ordered]
    assert ids == sorted(ids)


def test_fact_keys_point_at_matching_dimension_rows(spark, sf001):
    st = jobs.star_schema(spark, sf001)
    star = st.star
    dc = {r["customer_key"]: r["customer_id"] for r in st.dim_customer.collect()}
    bad = [r for r in star.select("customer_key", "sls_cust_id").collect()
           if r[0] is not None and dc[r[0]] != r[1]]
    assert not bad
    _, expected = duck_rows(f"WITH {STAR_CTE} SELECT order_number, product_key, order_date, "
                            "ship_date, due_date, sales_amount, quantity, price, "
                            "customer_key IS NULL FROM star", sf001)
    got = st.fact_sales.select("order_number", "product_key", "order_date", "ship_date", "due_date",
                               "sales_amount", "quantity", "price",
                               F.col("customer_key").isNull()).collect()
    assert canonical_rows(got) == canonical_rows(expected)


def test_dimension_keys_are_stable_within_a_run(spark, sf0001):
    st = jobs.star_schema(spark, sf0001)
    a = Counter(tuple(r) for r in st.dim_product.collect())
    b = Counter(tuple(r) for r in st.dim_product.collect())
    assert a == b


def test_orphans_survive_and_duplicates_multiply(spark):
    cust = spark.createDataFrame([(1, "AW1", "A", "B", "Single", "Unknown", None, None)],
                                 "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                 "cst_marital_status string, cst_gndr string, cst_create_date date, "
                                 "dwh_create_date timestamp_ntz")
    dem = spark.createDataFrame([("aw1 ", None, "Female", None)],
                                "cid string, bdate date, gen string, dwh_create_date timestamp_ntz")
    loc = spark.createDataFrame([("AW1", "Germany", None), ("AW1", "France", None)],
                                "cid string, cntry string, dwh_create_date timestamp_ntz")
    dc = gold.dim_customer(cust, dem, loc).collect()
    assert sorted(r["country"] for r in dc) == ["France", "Germany"]
    assert {r["gender"] for r in dc} == {"Female"}
    assert sorted(r["customer_key"] for r in dc) == [1, 2]


def test_numbers_do_not_depend_on_row_order_or_ranges(spark):
    rows = [(i * 7919 % 100, f"r{i}") for i in range(1000)]
    given, turned = (spark.createDataFrame(r, "k int, v string") for r in (rows, rows[::-1]))
    first = {r["v"]: r["sk"] for r in assign_surrogate_key(given, "sk", ["k"]).collect()}
    second = {r["v"]: r["sk"] for r in assign_surrogate_key(turned, "sk", ["k"], partitions=4).collect()}
    assert first == second and sorted(first.values()) == list(range(1, 1001))


def test_neighbors_and_earlier_counts_with_a_hot_key(spark, monkeypatch):
    from strata.operators import history
    from strata.operators import keys as keys_module
    from strata.operators.history import close_intervals, rows_before_within_key, with_neighbors

    # Made-up versions: key "hot" holds most rows, with tied and NULL starts.
    rows = [("hot", i // 3 if i % 10 else None, i) for i in range(300)]
    rows += [("cold", 5, 1000), ("cold", 7, 1001), (None, 1, 1002), (None, 2, 1003)]
    df = spark.createDataFrame(rows, "k string, s int, id int")
    monkeypatch.setattr(history, "BLOCK_ROWS", 7)
    order = [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = {r["id"]: (r["prev_id"], r["next_id"]) for r in
           with_neighbors(df, ["k"], order, ["id"]).collect()}
    for k in ("hot", "cold", None):
        seq = sorted((r for r in rows if r[0] == k),
                     key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        for i, r in enumerate(seq):
            want_prev = seq[i - 1][2] if i else None
            want_next = seq[i + 1][2] if i + 1 < len(seq) else None
            assert got[r[2]] == (want_prev, want_next)
    numbered = keys_module.assign_surrogate_key(df, "__pos", [
        F.col("k").asc_nulls_first(), F.col("s").asc_nulls_last()])
    earlier = {r["id"]: r["e"] for r in rows_before_within_key(numbered, ["k"], "s", "e").collect()}
    for k, s, i in rows:
        want = None if s is None else sum(1 for r in rows if r[0] == k and r[1] is not None and r[1] < s)
        assert earlier[i] == want
    dated = spark.createDataFrame([("a", "2024-01-01", None), ("a", "2024-03-01", "2000-01-01")],
                                  "k string, start string, fin string").select(
        "k", F.col("start").cast("date").alias("start"), F.col("fin").cast("date").alias("fin"))
    ends = sorted((str(r["start"]), r["fin"] and str(r["fin"]))
                  for r in close_intervals(dated, ["k"], "start", "fin").collect())
    assert ends == [("2024-01-01", "2024-02-29"), ("2024-03-01", None)]


def test_product_history_does_not_depend_on_row_order(spark, sf001):
    from collections import Counter

    from strata.plans.reports import price_change_history
    from strata.plans.silver import silver_products

    raw = spark.read.parquet(f"{sf001}/crm_prd_info.parquet")
    results = []
    for rows in (raw, raw.orderBy(F.xxhash64("prd_nm", "prd_id"))):
        cleaned = silver_products(rows).drop("dwh_create_date")
        results.append((Counter(map(tuple, cleaned.collect())),
                        Counter(map(tuple, price_change_history(cleaned).collect()))))
    assert results[0] == results[1]
