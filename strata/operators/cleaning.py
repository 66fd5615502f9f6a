"""Row-level cleaning: projections, filters, text, code, key and date rules.

None of these shuffle; they compile into the scan's whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import int_to_date
from strata.functions.text import decode, scrubbed, spaces_trimmed, standardized


def as_of_timestamp(as_of: datetime) -> Column:
    """The run's as-of time as a TIMESTAMP_NTZ literal (no time-zone shift)."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_date(as_of: datetime | date) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d")).cast("date")


def project_columns(df: DataFrame, mapping: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Select, order and rename columns. ``mapping`` is {source: output} or names."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])
    return df.select(*mapping)


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows missing any business key (pushed down to the scan)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keep versions whose validity has no end."""
    return df.filter(F.col(end).isNull())


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip outer U+0020 spaces; NULL stays NULL."""
    return df.withColumns({c: spaces_trimmed(c) for c in cols})


def scrub_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim, delete tab/LF/CR/U+00A0 anywhere, then upper-case."""
    return df.withColumns({c: scrubbed(c) for c in cols})


def map_codes(
    df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "Unknown",
    out: str | None = None,
) -> DataFrame:
    """Decode the trimmed, upper-cased value; unmapped and NULL give ``default``."""
    return df.withColumn(out or col, decode(F.upper(F.trim(col)), mapping, default))


def standardize_values(
    df: DataFrame, col: str, synonyms: Mapping[str, str], blank: str = "Unknown",
    out: str | None = None,
) -> DataFrame:
    """Synonyms to one name; blank or NULL to ``blank``; others pass upper-cased."""
    v = F.upper(F.trim(scrubbed(col)))
    return df.withColumn(out or col, standardized(v, synonyms, blank))


def category_prefix(key: str | Column, prefix_len: int = 5) -> Column:
    """First ``prefix_len`` characters of a raw key, '-' changed to '_'."""
    key = F.col(key) if isinstance(key, str) else key
    return F.translate(F.substring(key, 1, prefix_len), "-", "_")


def key_remainder(key: str | Column, prefix_len: int = 5) -> Column:
    """The raw key after its prefix and separator ('' when shorter)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substr(key, F.lit(prefix_len + 2))


def split_composite_key(
    df: DataFrame, col: str, prefix_col: str, prefix_len: int = 5, rest_col: str | None = None
) -> DataFrame:
    """Split a fixed-width composite key into its category prefix and remainder."""
    return df.withColumns({
        prefix_col: category_prefix(col, prefix_len),
        rest_col or col: key_remainder(col, prefix_len),
    })


def derive_category_id(
    df: DataFrame, col: str, cat_col: str = "cat_id", rest_col: str = "product_number",
    sep: str = "-", parts: int = 2,
) -> DataFrame:
    """Split a key at every separator: the first ``parts`` segments joined by '_'
    form the category id, the later ones joined by ``sep`` the product number
    ('' when there are no later segments). Works whatever the segment widths.
    """
    segs = F.split(F.col(col), _regex_literal(sep), -1)
    rest = F.slice(segs, parts + 1, F.greatest(F.size(segs) - parts, F.lit(0)))
    return df.withColumns({
        cat_col: F.array_join(F.slice(segs, 1, parts), "_"),
        rest_col: F.when(F.col(col).isNotNull(), F.array_join(rest, sep)),
    })


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
        F.substr(c, F.lit(len(prefix) + 1)),
    ).otherwise(c)


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    return df.withColumn(col, strip_prefix(col, prefix))


def remove_key_separators(df: DataFrame, col: str, chars: str = "-") -> DataFrame:
    """Delete every separator character from a key."""
    return df.withColumn(col, F.translate(F.col(col), chars, ""))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with per-column defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def truncate_to_date(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """``yyyymmdd`` integers to dates; invalid values become NULL (or raise)."""
    return df.withColumns({c: int_to_date(c, strict) for c in cols})


def null_future_dates(df: DataFrame, cols: Iterable[str], as_of: datetime) -> DataFrame:
    """Dates after the as-of day become NULL; that day and old dates stay."""
    d = as_of_date(as_of)
    return df.withColumns({c: F.when(F.col(c) <= d, F.col(c)) for c in cols})


def repaired_measures(amount: str, quantity: str, price: str) -> tuple[Column, Column]:
    """Simultaneous amount and price repair, both reading the input values.

    Amount becomes quantity * |price| when it is NULL, not positive, or differs
    from that product. Price becomes amount / quantity (integer division,
    truncating toward zero) when it is NULL or not positive; a zero or NULL
    quantity gives NULL. Returned as two expressions so callers put both into
    one projection and neither sees the other's output.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    target = q.cast("bigint") * F.abs(p.cast("bigint"))
    new_amount = (
        F.when(a.isNull() | (a <= 0) | (a.cast("bigint") != target), target)
        .otherwise(a)
        .cast("int")
    )
    derived = F.when((q != 0), F.expr(f"`{amount}` div `{quantity}`"))
    new_price = F.when(p.isNull() | (p <= 0), derived).otherwise(p).cast("int")
    return new_amount, new_price


def reconcile_measures(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    new_amount, new_price = repaired_measures(amount, quantity, price)
    return df.withColumns({amount: new_amount, price: new_price})


def resolve_attribute(
    df: DataFrame, out: str, sources: Iterable[str], unknown: str = "Unknown"
) -> DataFrame:
    """First source whose value is known (not NULL, not ``unknown``), else ``unknown``."""
    vals = [F.nullif(F.col(s), F.lit(unknown)) for s in sources]
    return df.withColumn(out, F.coalesce(*vals, F.lit(unknown)))


def conform_schema(df: DataFrame, schema: Iterable[tuple[str, str]], max_length: int = 50) -> DataFrame:
    """Hold rows to a declared column list: names, order, types and text width.

    Missing columns are an analysis error; a text value longer than
    ``max_length`` characters fails the job (as a width-limited column would).
    """
    out = []
    for name, typ in schema:
        c = F.col(name).cast(typ)
        if typ == "string" and max_length:
            c = F.when(F.length(c) > max_length, F.raise_error(F.concat(
                F.lit(f"{name} longer than {max_length} characters: "), c))).otherwise(c)
        out.append(c.alias(name))
    return df.select(*out)
