"""strata: build a layered sales warehouse (raw, cleaned, star schema) on Spark.

Raw CRM and ERP extracts are loaded into typed raw tables, cleaned and aligned
across source systems, and published as customer and product dimensions plus a
sales fact. Every step is a DataFrame -> DataFrame operator made of Spark's
built-in expressions, so the same code runs on a laptop or on a cluster.
"""

from datetime import datetime

#: The fixed "now" that date rules compare with unless a run supplies its own.
REPORT_DATE = datetime(2025, 1, 1)
