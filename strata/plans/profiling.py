"""Profiles of the raw and cleaned layers: column statistics, date defects,
declared columns, the changes the sales clean makes and their part in revenue."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import REPORT_DATE
from strata.functions.dates import int_date_defect, int_to_date
from strata.operators.cleaning import as_of_date, conform_schema, repaired_measures
from strata.operators.history import max_before
from strata.operators.joins import dealt_by
from strata.plans.silver import SALES_COLUMNS
from strata.sources.delivery import delivery_lines_for, parse_lines

SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values, blank and padded text per raw column.

    Each table is unpivoted to (column, value-as-text) and grouped on that
    pair with map-side combine; the per-column statistics are then summed
    from the (column, value) histogram (a column's counts sum to the table's
    rows). Exact, one shuffle per table, and a
    value repeated across a third of the rows is a single histogram row.
    """
    parts = []
    for table, df in tables.items():
        fields = [(f.name, f.dataType.simpleString() == "string") for f in df.schema.fields]
        cells = F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.lit(is_text).alias("is_text"),
                     F.col(name).cast("string").alias("value"))
            for name, is_text in fields
        ])).alias("cell")
        hist = (df.select(cells).select("cell.*")
                .groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n")))
        # Every column is listed, even if its table has no row.
        declared = df.sparkSession.range(1).select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.lit(is_text).alias("is_text")) for name, is_text in fields
        ])).alias("c")).select("c.*", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
        hist = hist.unionByName(declared)
        v = F.col("value")
        stats = hist.groupBy("column_name", "is_text").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count_if(v.isNotNull()).alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.trim(v) == "", F.col("n"))), F.lit(0)).alias("blank"),
            F.coalesce(F.sum(F.when(v != F.trim(v), F.col("n"))), F.lit(0)).alias("padded"),
        )
        parts.append(stats.select(
            F.lit(table).alias("table_name"), "column_name",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("nulls").cast("bigint").alias("nulls"),
            F.col("distinct_values").cast("bigint").alias("distinct_values"),
            F.when(F.col("is_text"), F.col("blank")).cast("bigint").alias("blank"),
            F.when(F.col("is_text"), F.col("padded")).cast("bigint").alias("padded"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_date_defects(raw_sales: DataFrame, cols=SALES_DATES) -> DataFrame:
    """Count each raw integer date by its first defect, per column."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), int_date_defect(c).alias("defect")) for c in cols
    ])).alias("cell")
    return (raw_sales.select(cells).select("cell.*")
            .groupBy("column_name", "defect").agg(F.count(F.lit(1)).alias("lines")))


def repaired_sales_summary(raw_sales: DataFrame) -> DataFrame:
    """How many lines each sales cleaning rule changed (five rules, always listed).

    The cleaned values are computed next to the raw ones in one projection, so
    the comparison needs no join and runs as a single aggregation.
    """
    amount, _ = repaired_measures("sls_sales", "sls_quantity", "sls_price")
    p = F.col("sls_price")
    counts = raw_sales.agg(
        F.count_if(~amount.eqNullSafe(F.col("sls_sales"))).alias("amount_recomputed"),
        F.count_if(p.isNull() | (p <= 0)).alias("price_derived"),
        *[F.count_if(F.col(c).isNotNull() & int_to_date(c).isNull()).alias(
            c.replace("sls_", "").replace("_dt", "_date_nulled")) for c in SALES_DATES],
    )
    names = ["amount_recomputed", "price_derived", "order_date_nulled", "ship_date_nulled",
             "due_date_nulled"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (rule, lines)").select(
        "rule", F.col("lines").cast("bigint").alias("lines"))


def cleaned_schema_check(
    cleaned: Mapping[str, DataFrame], schemas: Mapping[str, tuple[tuple[str, str], ...]], max_length: int = 50,
) -> DataFrame:
    """Each declared column with its place, type, text width and the number of values beyond that width.

    Every table is held to its declared columns and counted in one scan. Longer
    values are only counted; their rows stay. Empty tables are listed too.
    """
    tables = []
    for table, schema in schemas.items():
        counts = conform_schema(cleaned[table], schema, max_length=0).agg(*[
            (F.count_if(F.length(name) > max_length) if kind == "string" else F.lit(0).cast("bigint")).alias(name)
            for name, kind in schema])
        tables.append(counts.select(F.inline(F.array(*[F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(place).alias("position"),
            F.lit(kind).alias("data_type"), F.lit(max_length if kind == "string" else None).cast("int").alias("max_length"),
            F.col(name).alias("too_long")) for place, (name, kind) in enumerate(schema, 1)]))))
    return reduce(DataFrame.union, tables)


def revenue_reconciliation(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Why the fact's revenue differs from the amounts received, per year of the cleaned order date.

    Equal raw lines are counted together. Few lines are, so they are dealt out first.
    ``raw_amount + repair_effect + fanout_effect = fact_amount`` in every year.
    """
    amount, _ = repaired_measures("sls_sales", "sls_quantity", "sls_price")
    n = F.col("n")
    lines = (dealt_by(raw_sales.select(*SALES_COLUMNS), *SALES_COLUMNS).groupBy(*SALES_COLUMNS).agg(F.count("*").alias("n"))
             .select(F.year(int_to_date("sls_order_dt")).alias("order_year"), (n * F.col("sls_sales")).alias("raw"),
                     (n * amount).alias("cleaned"), F.lit(None).cast("bigint").alias("fact"),
                     (n - 1).alias("repeats"), ((n - 1) * amount).alias("repeated")))
    nothing = F.lit(None).cast("bigint")
    facts = fact.select(F.year("order_date").alias("order_year"), nothing.alias("raw"), nothing.alias("cleaned"),
                        F.col("sales_amount").cast("bigint").alias("fact"), nothing.alias("repeats"),
                        nothing.alias("repeated"))
    sums = lines.union(facts).groupBy("order_year").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw", "cleaned", "fact", "repeats", "repeated")])
    return sums.select(
        "order_year", F.col("raw").alias("raw_amount"), (F.col("cleaned") - F.col("raw")).alias("repair_effect"),
        (F.col("fact") - F.col("cleaned")).alias("fanout_effect"), F.col("fact").alias("fact_amount"),
        F.col("repeats").alias("repeated_lines"), F.col("repeated").alias("repeated_amount"))


def late_line_arrivals(lines: DataFrame, days: int = 90, as_of: datetime = REPORT_DATE) -> DataFrame:
    """Per order date, the sales lines that a delivery brings long after newer ones.

    A line is late if an earlier line of its file has an order date more than
    ``days`` days newer; dates after ``as_of`` don't count as newer. Columns:
    order_date, late_lines, amount (cleaned amounts, 0 if none) and max_days_late.
    """
    parsed = parse_lines(delivery_lines_for(lines, "crm_sales_details"), "crm_sales_details").filter("reason is null")
    amount, _ = repaired_measures("sls_sales", "sls_quantity", "sls_price")
    ordered = parsed.select("file", "line_no", int_to_date("sls_order_dt").alias("order_date"), amount.alias("amount"))
    dated = ordered.withColumn("known", F.when(F.col("order_date") <= as_of_date(as_of), F.col("order_date")))
    late = (max_before(dated, "file", "line_no", "known", "newest")
            .withColumn("days_late", F.datediff("newest", "order_date")).filter(F.col("days_late") > days))
    return late.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("late_lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
        F.max("days_late").alias("max_days_late"))
