"""Cleaned tables -> star schema: customer and product dimensions, the sales
fact, a date dimension and an as-of-version view of sales.

Dimension keys are gap-free and ordered (see ``operators.keys``), and each
dimension is checkpointed once, so the fact built in the same run carries
exactly the keys the dimension shows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import folded_key
from strata.operators.history import attach_valid_version
from strata.operators.joins import broadcast_if_bounded
from strata.operators.keys import assign_surrogate_key

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "country", "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "product_cost", "product_line", "start_date",
]
FACT_SALES_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "ship_date", "due_date",
    "sales_amount", "quantity", "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers merged with ERP demographics and country: the customer dimension without its key.

    Both ERP lookups join on the same folded customer key, so when they are
    shuffled Spark reuses one partitioning for both joins. Repeated ERP ids
    multiply a customer, as in a relational left join.
    """
    d = broadcast_if_bounded(
        demographics.select(folded_key("cid").alias("__dk"), "bdate", "gen"))
    loc = broadcast_if_bounded(
        locations.select(folded_key("cid").alias("__lk"), "cntry"))
    c = customers.withColumn("__ck", folded_key("cst_key"))
    joined = c.join(d, c["__ck"] == d["__dk"], "left").join(loc, c["__ck"] == loc["__lk"], "left")
    gender = F.when(F.col("cst_gndr") != "Unknown", F.col("cst_gndr")).otherwise(
        F.coalesce(F.col("gen"), F.lit("Unknown")))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """``customer_rows`` with a key in the order of their ids."""
    rows = customer_rows(customers, demographics, locations)
    return assign_surrogate_key(rows, "customer_key", ["customer_id"]).select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category: the product dimension without its key."""
    current = products.filter(F.col("prd_end_dt").isNull())
    cats = broadcast_if_bounded(
        categories.select(folded_key("id").alias("__kk"), "cat", "subcat", "maintenance"))
    joined = current.join(cats, folded_key(current["cat_id"]) == cats["__kk"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_rows`` with a key in the order of (start, id)."""
    return assign_surrogate_key(product_rows(products, categories), "product_key", ["start_date", "product_id"]).select(
        *DIM_PRODUCT_COLUMNS)


def sales_star(sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Sales lines with every attribute of their customer and product dimension rows.

    The sales fact is a projection of this; reports read it directly instead of
    joining the fact back to the dimensions. Unmatched or NULL keys keep the
    line with NULL dimension columns. Dimensions are broadcast only when a
    bounded count proves them small; otherwise both sides shuffle on the key
    and adaptive execution splits a hot key (e.g. a store account) at run time.
    Products, mostly few enough to be broadcast, come first: lines that are then
    shuffled to their customers leave their product numbers behind.
    Dimensions may come without their keys; the lines then have none either.
    """
    dc = broadcast_if_bounded(customers_dim)
    dp = broadcast_if_bounded(products_dim.withColumn("__pk", folded_key("product_number")))
    s = sales.join(dp, folded_key(sales["sls_prd_key"]) == dp["__pk"], "left").drop("__pk")
    s = s.join(dc, s["sls_cust_id"] == dc["customer_id"], "left")
    return s.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "sls_cust_id", "sls_prd_key",
        *customers_dim.columns, *products_dim.columns,
    )


def fact_sales(star: DataFrame) -> DataFrame:
    """Order-line fact carrying both surrogate keys; no aggregation."""
    return star.select(*FACT_SALES_COLUMNS)


@dataclass
class StarSchema:
    """Dimensions and the enriched fact of one run."""

    dim_customer: DataFrame
    dim_product: DataFrame
    star: DataFrame

    @property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.star)


def build_star(silver: dict[str, DataFrame], keys: Collection[str] = ("customer_key", "product_key")) -> StarSchema:
    """Build both dimensions once and the enriched fact from the same run.

    Numbering a dimension sorts and stores all of it. A report that shows no key
    leaves it out of ``keys``; then only the columns that it uses are computed.
    """
    customers = dim_customer if "customer_key" in keys else customer_rows
    products = dim_product if "product_key" in keys else product_rows
    dc = customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return StarSchema(dc, dp, sales_star(silver["crm_sales_details"], dc, dp))


def dim_date(sales: DataFrame, date_cols: tuple[str, ...] = (
        "sls_order_dt", "sls_ship_dt", "sls_due_dt")) -> DataFrame:
    """One row per distinct non-NULL date on a sales line, with calendar parts.

    The distinct is a hash aggregate with map-side combine, so each task
    forwards only its distinct dates (a few thousand at most).
    """
    d = (sales.select(F.explode(F.array(*[F.col(c) for c in date_cols])).alias("full_date"))
         .filter(F.col("full_date").isNotNull()).distinct())
    return d.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100
         + F.dayofmonth("full_date")).cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        (F.weekday("full_date") + 1).cast("int").alias("day_of_week"),
    )


def fact_sales_as_of_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date."""
    joined = attach_valid_version(
        sales, products, "sls_prd_key", "sls_order_dt", "prd_key", "prd_start_dt",
        "prd_end_dt", ["prd_id", "cat_id", "prd_cost", "prd_line"])
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        "prd_id", "cat_id", "prd_cost", "prd_line",
    )
