"""Column expressions shared by the operators (all JVM-side built-ins)."""

from strata.functions.codes import (
    COUNTRY_NAMES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
)
from strata.functions.dates import int_date_defect, int_to_date
from strata.functions.text import (
    decode,
    folded_key,
    scrubbed,
    spaces_trimmed,
    standardized,
)

__all__ = [
    "COUNTRY_NAMES",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "PRODUCT_LINE",
    "decode",
    "folded_key",
    "int_date_defect",
    "int_to_date",
    "scrubbed",
    "spaces_trimmed",
    "standardized",
]
