"""Code tables used to decode source values.

Keys are the cleaned (trimmed, upper-cased) source codes; values are the
labels the warehouse stores. Anything not listed decodes to the table's
default, except for countries, where unlisted names pass through upper-cased.
"""

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes (single letters only; spelled-out words are not accepted).
CRM_GENDER = {"F": "Female", "M": "Male"}

# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender codes (letters and spelled-out words).
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country spellings and the name each one standardises to. The Australia
# label carries a trailing space: downstream reports and listings key on that
# exact value.
COUNTRY_NAMES = {
    "DE": "Germany",
    "GERMANY": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
    "UK": "United Kingdom",
    "GB": "United Kingdom",
    "UNITED KINGDOM": "United Kingdom",
    "FR": "France",
    "FRA": "France",
    "FRANCE": "France",
    "CANADA": "Canada",
    "AUSTRALIA": "Australia ",
}

UNKNOWN = "Unknown"
