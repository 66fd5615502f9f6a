"""Text expressions: trimming, scrubbing, key folding and code decoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed anywhere in ERP text: tab, line feed, carriage return
# and the no-break space.
SCRUB_CHARS = "\t\n\r\u00a0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spaces_trimmed(c: str | Column) -> Column:
    """Leading and trailing U+0020 removed; tabs and other white space stay."""
    return F.trim(_col(c))


def scrubbed(c: str | Column) -> Column:
    """Trim spaces, then delete control characters and U+00A0, then upper-case.

    Trimming happens first, so a control character that sat outside a space
    can leave that space exposed (" F\\t" keeps its leading space).
    """
    return F.upper(F.translate(F.trim(_col(c)), SCRUB_CHARS, ""))


def folded_key(c: str | Column) -> Column:
    """Join and match key that ignores case and trailing spaces.

    Source systems compare business keys case-insensitively and ignore
    trailing blanks; leading blanks still count.
    """
    return F.upper(F.rtrim(_col(c)))


def decode(
    c: str | Column, mapping: Mapping[str, str], default: str | None = "Unknown"
) -> Column:
    """Map an already cleaned code through ``mapping``; others give ``default``.

    Built as one CASE expression so it stays inside whole-stage codegen.
    """
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(c == code, label) if out is None else out.when(c == code, label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def standardized(
    c: str | Column, synonyms: Mapping[str, str], blank: str = "Unknown"
) -> Column:
    """Map synonyms to one name; NULL or empty gives ``blank``; others pass through."""
    c = _col(c)
    out = F.when(c.isNull() | (c == ""), F.lit(blank))
    for code, label in synonyms.items():
        out = out.when(c == code, label)
    return out.otherwise(c)
