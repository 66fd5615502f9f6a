"""Sales and customer reports over the star schema and the cleaned layer.

Reports read the enriched fact (``sales_star``: fact rows with every
dimension attribute), so none joins the fact back to a dimension. Grouped
sums are hash aggregates with map-side combine; distinct counts use Spark's
two-level distinct aggregation, which shuffles on (group, value) first, so a
group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import REPORT_DATE
from strata.functions.text import folded_key
from strata.operators.history import rows_before_within_key, with_neighbors
from strata.operators.joins import broadcast_if_bounded, dealt_by
from strata.operators.keys import assign_surrogate_key

PIVOT_YEARS = range(2019, 2025)
AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def _revenue(col: str = "sales_amount") -> Column:
    """Sum skipping NULLs, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def sales_by_country_category(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "category").agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def published_sales_by_country_category(spark: SparkSession) -> DataFrame:
    """``sales_by_country_category`` over the star schema as it is published."""
    customers, products = spark.table("dim_customer"), spark.table("dim_product")
    return sales_by_country_category(
        spark.table("fact_sales")
        .join(broadcast_if_bounded(customers.select("customer_key", "country")), "customer_key", "left")
        .join(broadcast_if_bounded(products.select("product_key", "category")), "product_key", "left"))


def sales_by_month(star: DataFrame) -> DataFrame:
    return star.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_rollup_category(star: DataFrame) -> DataFrame:
    """Category/subcategory revenue with category subtotals and a grand total."""
    g = star.rollup("category", "subcategory").agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2)
    return g.select(level.cast("int").alias("level"), "category", "subcategory", "revenue", "lines")


def sales_pivot_country_year(star: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """Revenue per country, one column per order year plus 'other'.

    Conditional sums in one aggregation: a single pass, no pivot value scan.
    """
    y = F.year("order_date")
    cells = [
        F.coalesce(F.sum(F.when(y == yr, F.col("sales_amount"))), F.lit(0)).cast("bigint")
        .alias(f"revenue_{yr}") for yr in years
    ]
    other = F.coalesce(
        F.sum(F.when(y.isNull() | ~y.isin(list(years)), F.col("sales_amount"))), F.lit(0)
    ).cast("bigint").alias("revenue_other")
    return star.groupBy("country").agg(*cells, other)


def top_products_by_category(star: DataFrame, n: int = 10) -> DataFrame:
    """Top-n current products by revenue per category, ties kept (rank <= n).

    Spark applies the rank filter as a partial WindowGroupLimit before the
    shuffle, so each task forwards at most n-plus-ties rows per category.
    """
    per = (star.filter(F.col("product_key").isNotNull())
           .groupBy("product_key", "category", "product_number")
           .agg(_revenue().alias("revenue")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return (per.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= n)
            .select("category", "product_key", "product_number", "revenue",
                    F.col("rank").cast("int").alias("rank")))


def top_customers_by_country(star: DataFrame, n: int = 5) -> DataFrame:
    per = (star.filter(F.col("customer_id").isNotNull())
           .groupBy("country", "customer_id")
           .agg(_revenue().alias("revenue"), F.countDistinct("order_number").alias("orders")))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc())
    return (per.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= n)
            .select("country", "customer_id", "revenue", "orders",
                    F.col("rank").cast("int").alias("rank")))


def order_totals(sales: DataFrame) -> DataFrame:
    """Lines, quantity, amount, dates and customers per order.

    Orders have few lines, so rows are dealt out before they are added up: first
    by order and customer, which also spreads lines without an order number.
    """
    of_customer = dealt_by(sales, "sls_ord_num", "sls_cust_id").groupBy("sls_ord_num", "sls_cust_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("amount"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"))
    return dealt_by(of_customer, "sls_ord_num").groupBy("sls_ord_num").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.count("sls_cust_id").alias("customers"),
    )


def average_order_value_by_country(star: DataFrame) -> DataFrame:
    g = star.groupBy("country").agg(
        F.countDistinct("order_number").alias("orders"),
        F.sum("sales_amount").cast("bigint").alias("revenue"),
    )
    return g.withColumn("avg_order_value", _ratio(F.col("revenue"), F.col("orders")))


def product_line_mix_by_year(star: DataFrame) -> DataFrame:
    """Each product line's share of its year's revenue.

    The share window runs over the aggregated rows (years x lines), not over
    sales lines.
    """
    g = (star.filter(F.col("order_date").isNotNull())
         .groupBy(F.year("order_date").alias("year"), "product_line")
         .agg(_revenue().alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("year"))
    return g.withColumn("share", _ratio(F.col("revenue"), total))


def maintenance_revenue_share(star: DataFrame) -> DataFrame:
    g = star.groupBy("maintenance").agg(
        F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue"))
    # The window spans the handful of aggregated maintenance values only.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return g.withColumn("share", _ratio(F.col("revenue"), total))


def running_revenue_by_country(star: DataFrame) -> DataFrame:
    g = (star.filter(F.col("order_date").isNotNull())
         .groupBy("country", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
         .agg(_revenue().alias("revenue")))
    w = (Window.partitionBy("country").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("bigint"))


def category_growth_month_over_month(star: DataFrame) -> DataFrame:
    """Revenue growth against the immediately preceding calendar month.

    A range frame of exactly one month back returns NULL when the category
    had no sales that month, so gaps are not bridged.
    """
    g = (star.filter(F.col("order_date").isNotNull())
         .groupBy("category", F.year("order_date").alias("year"),
                  F.month("order_date").alias("month"))
         .agg(_revenue().alias("revenue"))
         .withColumn("__m", F.col("year") * 12 + F.col("month")))
    w = Window.partitionBy("category").orderBy("__m").rangeBetween(-1, -1)
    prev = F.sum("revenue").over(w).cast("bigint")
    out = g.withColumn("previous_revenue", prev)
    return out.select(
        "category", "year", "month", "revenue", "previous_revenue",
        _ratio(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")).alias("growth"),
    )


def shipping_lead_times(star: DataFrame, slow_days: int = 7) -> DataFrame:
    lead = F.datediff("ship_date", "order_date")
    return (star.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
            .groupBy("product_line", F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(lead).alias("avg_days"),
                 F.min(lead).alias("min_days"),
                 F.max(lead).alias("max_days"),
                 F.count_if(lead > slow_days).alias("slow_lines")))


def late_shipments(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("sls_ship_dt") > F.col("sls_due_dt")).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", F.datediff("sls_ship_dt", "sls_due_dt").alias("days_late"))


def new_customers_by_month(customers_dim: DataFrame) -> DataFrame:
    return customers_dim.groupBy(
        F.year("create_date").alias("year"), F.month("create_date").alias("month")
    ).agg(F.countDistinct("customer_id").alias("customers"))


def cohort_revenue(star: DataFrame) -> DataFrame:
    return (star.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(F.year("create_date").alias("cohort_year"),
                     F.month("create_date").alias("cohort_month"),
                     F.year("order_date").alias("order_year"))
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.countDistinct("order_number").alias("orders"),
                 _revenue().alias("revenue")))


def repeat_purchase_rate(star: DataFrame) -> DataFrame:
    """Buyers and repeat buyers per country. A customer's orders are dealt out before they are counted."""
    orders = dealt_by(star.filter(F.col("customer_id").isNotNull()).select("country", "customer_id", "order_number"),
                      "customer_id", "order_number").distinct()
    per = orders.groupBy("country", "customer_id").agg(F.count("order_number").alias("__orders"))
    g = per.groupBy("country").agg(
        F.count_if(F.col("__orders") >= 1).alias("buyers"),
        F.count_if(F.col("__orders") >= 2).alias("repeat_buyers"))
    return g.withColumn("repeat_rate", _ratio(F.col("repeat_buyers"), F.col("buyers")))


def customer_summary(star: DataFrame, customers_dim: DataFrame) -> DataFrame:
    per = (star.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(F.countDistinct("order_number").alias("orders"),
                F.count(F.lit(1)).alias("lines"),
                _revenue().alias("revenue"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    out = customers_dim.select("customer_key", "customer_id", "country").join(
        per, "customer_key", "left")
    return out.select(
        "customer_key", "customer_id", "country",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        "first_order_date", "last_order_date")


def age_on(birth: Column, as_of: datetime) -> Column:
    """Whole years completed between ``birth`` and the as-of day."""
    before_birthday = (F.lit(as_of.month) < F.month(birth)) | (
        (F.lit(as_of.month) == F.month(birth)) & (F.lit(as_of.day) < F.dayofmonth(birth)))
    return F.lit(as_of.year) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column, as_of: datetime) -> Column:
    age = age_on(birth, as_of)
    out = F.when(birth.isNull(), "unknown")
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, label)
    return out.otherwise("65 and over")


def customers_by_demographics(customers_dim: DataFrame, as_of: datetime = REPORT_DATE) -> DataFrame:
    return customers_dim.groupBy(
        "country", "gender", age_band(F.col("birthdate"), as_of).alias("age_band")
    ).agg(F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rows"))


def products_without_sales(star: DataFrame, products_dim: DataFrame) -> DataFrame:
    # Distinct keys first: a product on many lines is one row of the join.
    sold = star.select("product_key").filter(F.col("product_key").isNotNull()).distinct()
    return products_dim.join(sold, "product_key", "left_anti").select(
        "product_key", "product_number", "category", "start_date")


def customers_without_sales(sales: DataFrame, customers_dim: DataFrame) -> DataFrame:
    buyers = sales.select(F.col("sls_cust_id").alias("customer_id")).filter(
        F.col("customer_id").isNotNull()).distinct()
    return (customers_dim.select("customer_id", "customer_number", "create_date").distinct()
            .join(buyers, "customer_id", "left_anti"))


def orphan_sales_report(star: DataFrame) -> DataFrame:
    case = (F.when(F.col("customer_id").isNull() & F.col("product_number").isNull(), "neither")
            .when(F.col("customer_id").isNull(), "no_customer")
            .when(F.col("product_number").isNull(), "no_product"))
    return (star.withColumn("case_name", case).filter(F.col("case_name").isNotNull())
            .groupBy("case_name").agg(F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue")))


def _match_counts(name: str, child: DataFrame, child_key: Column, parent_keys: DataFrame) -> DataFrame:
    """Child rows: total, NULL key, key with at least one parent, key with none.

    Parent keys are deduplicated first, so a repeated parent never multiplies
    a child row.
    """
    parents = broadcast_if_bounded(
        parent_keys.filter(F.col("__pk").isNotNull()).distinct().withColumn("__hit", F.lit(True)))
    c = child.select(child_key.alias("__ck"))
    j = c.join(parents, c["__ck"] == parents["__pk"], "left")
    return j.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col("__ck").isNull()).alias("null_keys"),
        F.count_if(F.col("__hit").isNotNull()).alias("matched"),
        F.count_if(F.col("__ck").isNotNull() & F.col("__hit").isNull()).alias("unmatched"),
    ).select(F.lit(name).alias("relationship"), "*")


def referential_integrity_report(silver: dict[str, DataFrame]) -> DataFrame:
    cust, prd, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    dem, loc, cat = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    parts = [
        _match_counts("sales_customer", sales, F.col("sls_cust_id"),
                      cust.select(F.col("cst_id").alias("__pk"))),
        _match_counts("sales_product", sales, folded_key("sls_prd_key"),
                      prd.filter(F.col("prd_end_dt").isNull())
                      .select(folded_key("prd_key").alias("__pk"))),
        _match_counts("product_category", prd, folded_key("cat_id"),
                      cat.select(folded_key("id").alias("__pk"))),
        _match_counts("customer_demographics", cust, folded_key("cst_key"),
                      dem.select(folded_key("cid").alias("__pk"))),
        _match_counts("customer_location", cust, folded_key("cst_key"),
                      loc.select(folded_key("cid").alias("__pk"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_erp_customers(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    def dup(df: DataFrame, source: str, cols: list[str]) -> DataFrame:
        return (df.filter(F.col("cid").isNotNull()).groupBy("cid")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct(F.struct(*cols)).alias("distinct_values"))
                .filter(F.col("rows") > 1)
                .select(F.lit(source).alias("source"), "cid", "rows", "distinct_values"))
    return dup(demographics, "demographics", ["bdate", "gen"]).unionByName(
        dup(locations, "locations", ["cntry"]))


def fact_fanout_check(sales: DataFrame, star: DataFrame) -> DataFrame:
    """Lines versus fact rows, and how many line identities were multiplied.

    Both sides are tagged and aggregated in one grouped pass on the line
    identity (NULLs group together), then reduced to one row.
    """
    keys = ["__o", "__p", "__c"]
    s = sales.select(F.col("sls_ord_num").alias("__o"), F.col("sls_prd_key").alias("__p"),
                     F.col("sls_cust_id").alias("__c"), F.lit(1).alias("__s"), F.lit(0).alias("__f"))
    f = star.select(F.col("order_number").alias("__o"), F.col("sls_prd_key").alias("__p"),
                    F.col("sls_cust_id").alias("__c"), F.lit(0).alias("__s"), F.lit(1).alias("__f"))
    g = s.unionByName(f).groupBy(*keys).agg(F.sum("__s").alias("s"), F.sum("__f").alias("f"))
    return g.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("sales_lines"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.col("f") - F.col("s")), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.count_if(F.col("f") > F.col("s")).alias("multiplied_lines"),
    )


def sales_by_customer_profile(star: DataFrame) -> DataFrame:
    return (star.filter(F.col("customer_id").isNotNull())
            .groupBy("gender", "marital_status")
            .agg(F.countDistinct("customer_id").alias("buyers"),
                 F.countDistinct("order_number").alias("orders"),
                 _revenue().alias("revenue")))


def first_order_lag(customers: DataFrame, sales: DataFrame) -> DataFrame:
    first = (sales.filter(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
             .groupBy(F.col("sls_cust_id").alias("cst_id"))
             .agg(F.min("sls_order_dt").alias("__first")))
    c = customers.filter(F.col("cst_create_date").isNotNull()).join(first, "cst_id", "left")
    lag = F.datediff("__first", "cst_create_date")
    return c.groupBy(F.year("cst_create_date").alias("create_year")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("__first").alias("buyers"),
        F.avg(lag).alias("avg_lag_days"),
        F.count_if(F.col("__first") < F.col("cst_create_date")).alias("ordered_before_created"),
    )


def gross_margin_by_category(versioned_sales: DataFrame) -> DataFrame:
    g = (versioned_sales.filter(F.col("prd_id").isNotNull()).groupBy("cat_id")
         .agg(F.count(F.lit(1)).alias("lines"),
              _revenue().alias("revenue"),
              F.sum(F.col("quantity").cast("bigint") * F.col("prd_cost")).cast("bigint").alias("cost")))
    return g.select("cat_id", "lines", "revenue", "cost",
                    (F.col("revenue") - F.col("cost")).alias("margin"),
                    _ratio(F.col("revenue") - F.col("cost"), F.col("revenue")).alias("margin_pct"))


def price_change_history(products: DataFrame) -> DataFrame:
    """Cost change between consecutive versions of a product (cat_id, prd_key).

    Skew-free: the previous version comes from ``with_neighbors`` and the version number
    from first positions per product and per start date, both joins on evenly
    spread keys rather than a window per product.
    """
    key = ["cat_id", "prd_key"]
    seq = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    prev = with_neighbors(products, key, seq, ["prd_cost"], following=False).drop("__pos")
    by_start = assign_surrogate_key(prev, "__pos", [
        *[F.col(k).asc_nulls_first() for k in key], F.col("prd_start_dt").asc_nulls_last()])
    counted = rows_before_within_key(by_start, key, "prd_start_dt", "__earlier")
    version_no = F.when(F.col("prd_start_dt").isNull(), 1).otherwise(F.col("__earlier") + 1)
    out = counted.select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_cost",
                         version_no.cast("int").alias("version_no"),
                         F.col("prev_prd_cost").alias("previous_cost"))
    return out.withColumn("change_pct", _ratio(F.col("prd_cost") - F.col("previous_cost"),
                                               F.col("previous_cost")))


def product_category_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per folded category id: product versions, current products, category row.

    Ids are grouped as values, so products without a category id and category
    rows without an id form one NULL group.
    """
    p = products.groupBy(folded_key("cat_id").alias("__k")).agg(
        F.min("cat_id").alias("__shown"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("current_products"))
    c = (categories.groupBy(folded_key("id").alias("__ck")).agg(
        F.min("id").alias("__id"), F.min("cat").alias("category"))
        .withColumn("__present", F.lit(True)))
    j = p.join(c, p["__k"].eqNullSafe(c["__ck"]), "full")
    return j.select(
        F.coalesce("__shown", "__id").alias("cat_id"),
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce("current_products", F.lit(0)).cast("bigint").alias("current_products"),
        F.coalesce("__present", F.lit(False)).alias("has_category"),
        "category")


def duplicate_crm_customers(raw_customers: DataFrame) -> DataFrame:
    """Ids the CRM sent more than once and what the clean keeps for them.

    Two aggregations, both with map-side combine, joined on the id: a hot id
    never gathers its rows in one task.
    """
    base = raw_customers.filter(F.col("cst_id").isNotNull())
    a = base.groupBy("cst_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("cst_create_date").alias("kept_create_date"),
        F.countDistinct(F.struct("cst_firstname", "cst_lastname")).alias("distinct_names"))
    b = base.groupBy("cst_id", F.col("cst_create_date").alias("__d")).agg(
        F.count(F.lit(1)).alias("tied_latest"))
    j = a.filter(F.col("records") > 1).join(
        b, (a["cst_id"] == b["cst_id"]) & a["kept_create_date"].eqNullSafe(b["__d"]))
    return j.select(a["cst_id"], "records", "kept_create_date", "tied_latest", "distinct_names")


def sales_by_store_account(sales: DataFrame, accounts: Iterable[int]) -> DataFrame:
    """Monthly revenue of each store account next to that of all other customers ("other").

    ``revenue_share`` is a part of the whole month's revenue; lines without an
    order date form a month of their own.
    """
    customer = F.col("sls_cust_id")
    account = F.when(customer.isin(*accounts), customer.cast("string")).otherwise("other")
    months = sales.groupBy(
        F.year("sls_order_dt").alias("year"), F.month("sls_order_dt").alias("month"), account.alias("account"),
    ).agg(F.count("*").alias("lines"), F.countDistinct("sls_ord_num").alias("orders"), _revenue("sls_sales").alias("revenue"))
    whole = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return months.withColumn("revenue_share", _ratio(F.col("revenue"), whole))
