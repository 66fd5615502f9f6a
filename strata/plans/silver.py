"""Raw tables -> cleaned tables (one function per table).

Each function reads one raw table and returns its cleaned form with a
``dwh_create_date`` stamp. None reads another cleaned table, so the six can
run independently. Only customers (one shuffle on ``cst_id``) and products
(one shuffle on the raw key) shuffle; the others are single-stage scans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import REPORT_DATE
from strata.functions.codes import (
    COUNTRY_NAMES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE,
)
from strata.functions.dates import int_to_date
from strata.functions.text import decode, scrubbed, spaces_trimmed, standardized
from strata.operators.cleaning import (
    as_of_date, as_of_timestamp, category_prefix, key_remainder, repaired_measures,
    strip_prefix,
)
from strata.operators.history import keep_latest, with_neighbors


def _code(c: str):
    return F.upper(F.trim(F.col(c)))


def silver_customers(raw: DataFrame, as_of: datetime = REPORT_DATE) -> DataFrame:
    """One row per customer id: newest record, trimmed names, decoded codes."""
    latest = keep_latest(raw.filter(F.col("cst_id").isNotNull()), ["cst_id"], "cst_create_date")
    return latest.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key").cast("string").alias("cst_key"),
        spaces_trimmed("cst_firstname").alias("cst_firstname"),
        spaces_trimmed("cst_lastname").alias("cst_lastname"),
        decode(_code("cst_marital_status"), MARITAL_STATUS).alias("cst_marital_status"),
        decode(_code("cst_gndr"), CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date").cast("date").alias("cst_create_date"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_products(raw: DataFrame, as_of: datetime = REPORT_DATE) -> DataFrame:
    """Every product version: split key, default cost, decoded line, rebuilt end date.

    The end date is rebuilt over the full raw key before the key is split, so
    one product number filed under two category prefixes keeps two histories.
    Each version's successor is found by position (``with_neighbors``), not by
    a window per key, so a key with very many versions does not become one
    task.
    """
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    linked = with_neighbors(raw, ["prd_key"], order, ["prd_start_dt"], previous=False)
    return linked.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        category_prefix("prd_key").alias("cat_id"),
        key_remainder("prd_key").alias("prd_key"),
        F.col("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost").cast("bigint"), F.lit(0).cast("bigint")).alias("prd_cost"),
        decode(_code("prd_line"), PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("next_prd_start_dt").cast("date"), 1).alias("prd_end_dt"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]


def silver_sales(raw: DataFrame, as_of: datetime = REPORT_DATE) -> DataFrame:
    """Every sales line: parsed integer dates, repaired amount and price."""
    amount, price = repaired_measures("sls_sales", "sls_quantity", "sls_price")
    return raw.select(
        F.col("sls_ord_num").cast("string").alias("sls_ord_num"),
        F.col("sls_prd_key").cast("string").alias("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        amount.alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        price.alias("sls_price"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_demographics(raw: DataFrame, as_of: datetime = REPORT_DATE) -> DataFrame:
    """Ids aligned with the CRM key, future birth dates nulled, gender decoded."""
    gen = F.rtrim(scrubbed("gen"))
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        F.when(F.col("bdate") <= as_of_date(as_of), F.col("bdate")).alias("bdate"),
        decode(gen, ERP_GENDER).alias("gen"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_locations(raw: DataFrame, as_of: datetime = REPORT_DATE) -> DataFrame:
    """Hyphens removed from ids; country spellings standardised."""
    v = F.upper(F.trim(scrubbed("cntry")))
    country = F.when(F.col("cntry").isNull(), F.lit("Unknown")).otherwise(
        standardized(v, COUNTRY_NAMES, "Unknown")
    )
    return raw.select(
        F.translate(F.col("cid"), "-", "").alias("cid"),
        country.alias("cntry"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_categories(raw: DataFrame, as_of: datetime = REPORT_DATE) -> DataFrame:
    """Categories copied byte for byte."""
    return raw.select(
        "id", "cat", "subcat", "maintenance", as_of_timestamp(as_of).alias("dwh_create_date")
    )


#: Raw table name -> cleaning function; the cleaned table keeps the raw name.
SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}

_CREATED = ("dwh_create_date", "timestamp_ntz")
#: Cleaned table -> its declared columns and types, in order.
CLEANED_SCHEMAS = {
    "crm_cust_info": (
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"),
        ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date"), _CREATED),
    "crm_prd_info": (
        ("prd_id", "bigint"), ("cat_id", "string"), ("prd_key", "string"), ("prd_nm", "string"),
        ("prd_cost", "bigint"), ("prd_line", "string"), ("prd_start_dt", "date"), ("prd_end_dt", "date"), _CREATED),
    "crm_sales_details": (
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"), ("sls_order_dt", "date"),
        ("sls_ship_dt", "date"), ("sls_due_dt", "date"), ("sls_sales", "int"), ("sls_quantity", "int"),
        ("sls_price", "int"), _CREATED),
    "erp_cust_az12": (("cid", "string"), ("bdate", "date"), ("gen", "string"), _CREATED),
    "erp_loc_a101": (("cid", "string"), ("cntry", "string"), _CREATED),
    "erp_px_cat_g1v2": (("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string"), _CREATED),
}


def customer_history(raw: DataFrame) -> DataFrame:
    """Every distinct state of a customer that the CRM sent, with validity dates.

    A state holds from its creation date to the day before the customer's next
    later one; states of one date stand side by side. NULL dates come first.
    The window runs over each customer's distinct dates, of which there are
    never more than days, however often the customer was sent.
    """
    states = raw.filter(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").cast("bigint").alias("cst_id"), F.col("cst_key").cast("string").alias("cst_key"),
        spaces_trimmed("cst_firstname").alias("cst_firstname"), spaces_trimmed("cst_lastname").alias("cst_lastname"),
        decode(_code("cst_marital_status"), MARITAL_STATUS).alias("cst_marital_status"),
        decode(_code("cst_gndr"), CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date").cast("date").alias("valid_from"),
    ).distinct()
    by_date = Window.partitionBy("cst_id").orderBy(F.col("valid_from").asc_nulls_first())
    following = F.lead("valid_from").over(by_date)
    versions = states.select("cst_id", "valid_from").distinct().select(
        F.col("cst_id").alias("__id"), F.col("valid_from").alias("__from"),
        F.row_number().over(by_date).alias("version_no"), F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"))
    same = (F.col("cst_id") == F.col("__id")) & F.col("valid_from").eqNullSafe(F.col("__from"))
    return states.join(versions, same).select(
        "cst_id", "version_no", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        "valid_from", "valid_to", "is_current")
