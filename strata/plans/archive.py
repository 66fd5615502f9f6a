"""Archive the raw tables as delimited files that load again, and restore them.

The files are those of a delivery: unquoted, one header line, fields bound by
position. Not every row can be written so. Each row's line is parsed again
before anything is written, and a row whose line would read back otherwise is
set aside as Parquet, so an archive never changes a value and never loses a row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.delivery import (
    RAW_SCHEMAS, accepted_rows, parse_lines, raw_schema_ddl, read_delivery_lines, with_parsed_fields,
)
from strata.sources.store import move, new_run_id, path_exists

#: Where each raw table lies in an archive; a folder of files.
ARCHIVE_PATHS = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}
_ROW_OF_TASK = (1 << 33) - 1  # the low bits of monotonically_increasing_id count a task's rows


def with_archive_line(df: DataFrame, table: str) -> DataFrame:
    """Add ``line``, the row's line without its end, and ``fits``: whether it reads back with the same values.

    An empty text counts as NULL.
    """
    schema = RAW_SCHEMAS[table]
    given = df.select(*[F.col(name).cast(typ).alias(name) for name, typ in schema])
    text = F.concat_ws(",", *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name, _ in schema])
    back = [f"__{name}" for name, _ in schema]

    def value(name: str, typ: str) -> Column:
        return F.nullif(F.col(name), F.lit("")) if typ == "string" else F.col(name)

    # A generator, so that Spark works each line out once, not once per use.
    lined = given.select("*", F.inline(F.array(F.struct(text.alias("line")))))
    parsed = with_parsed_fields(lined, F.concat("line", F.lit("\r")), schema, back)
    same = [value(name, typ).eqNullSafe(F.col(read)) for (name, typ), read in zip(schema, back, strict=True)]
    fits = F.col("reason").isNull() & ~F.contains("line", F.lit("\n")) & reduce(and_, same)
    return parsed.select(*given.columns, "line", fits.alias("fits"))


def _write_lines(lined: DataFrame, table: str, path: str) -> None:
    """Write the fitting rows' lines; every file begins with the header."""
    header = ",".join(name for name, _ in RAW_SCHEMAS[table]) + "\r"
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_OF_TASK)) == 0
    ended = F.concat("line", F.lit("\r"))
    lines = lined.filter("fits").select(F.when(first, F.concat(F.lit(header + "\n"), ended)).otherwise(ended).alias("value"))
    # A file of the header alone, so that an empty table has one too.
    lined.sparkSession.range(1, numPartitions=1).select(F.lit(header).alias("value")).union(lines).write.text(path)


def archive_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> None:
    """Archive ``raw`` in folder ``root``, in the place of any earlier archive.

    Rows that don't fit go to ``set_aside/<table>``. The archive is written
    beside ``root`` and moved there when it is complete; an earlier one moves to
    ``<root>.before-<run>``.
    """
    root, run_id = root.rstrip("/"), new_run_id()
    written = f"{root}.new-{run_id}"
    for table, path in ARCHIVE_PATHS.items():
        lined = with_archive_line(raw[table], table)
        _write_lines(lined, table, f"{written}/{path}")
        lined.filter("not fits").drop("line", "fits").write.parquet(f"{written}/set_aside/{table}")
    if path_exists(spark, root):
        move(spark, root, f"{root}.before-{run_id}")
    move(spark, written, root)


def _archived_lines(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The parsed lines after each file's header."""
    return parse_lines(read_delivery_lines(spark, f"{root.rstrip('/')}/{ARCHIVE_PATHS[table]}"), table)


def restore_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The archived rows of ``table``, typed; those set aside are not among them."""
    return accepted_rows(_archived_lines(spark, root, table), table)


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per table of the archive: rows_archived, rows_set_aside, rows_restored.

    Archived rows are the lines after each file's header; restored rows are those that load again.
    """
    parts = []
    for table, path in ARCHIVE_PATHS.items():
        lines = _archived_lines(spark, root, table).agg(
            F.count("*").alias("rows_archived"), F.count_if(F.col("reason").isNull()).alias("rows_restored"))
        aside = spark.read.schema(raw_schema_ddl(table)).parquet(f"{root}/set_aside/{table}").agg(
            F.count("*").alias("rows_set_aside"))
        parts.append(lines.join(aside).select(
            F.lit(table).alias("table_name"), F.lit(path).alias("source_path"),
            "rows_archived", "rows_set_aside", "rows_restored"))
    return reduce(DataFrame.union, parts)
