"""Every query with reference SQL returns exactly the SQL's rows (DuckDB)."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans.reference_sql import ORACLE_SQL
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), ORACLE_SQL[name], sf001)
