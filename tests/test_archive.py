"""Archives of the raw tables, and versions joined by year, on rows made up here."""

from __future__ import annotations

from collections import Counter
from datetime import date

from strata.operators.history import attach_valid_version
from strata.plans.archive import archive_report, archive_tables


def test_versions_are_found_in_every_year_they_cover(spark):
    versions = [("a", date(2018, 5, 1), date(2020, 3, 1), 1), ("a", date(2020, 3, 2), None, 2), ("b", date(2020, 1, 1), date(2019, 1, 1), 3),
                ("b", None, None, 4), (None, date(2018, 1, 1), None, 5), ("c", date(2019, 1, 1), date(2019, 12, 31), 6)]
    days = [date(2018, 4, 30), date(2018, 5, 1), date(2019, 7, 1), date(2020, 3, 1), date(2020, 3, 2), date(2031, 1, 1), None]
    facts = [(k, d) for k in ("a", "b", "c", None) for d in days]
    found = attach_valid_version(
        spark.createDataFrame(facts, "k string, day date"), spark.createDataFrame(versions, "key string, since date, until date, n int"),
        "k", "day", "key", "since", "until", ["n"]).collect()

    def valid(k, d):
        return [n for key, since, until, n in versions if k and d and key == k and since and since <= d and (not until or d <= until)]
    assert Counter(map(tuple, found)) == Counter((k, d, n) for k, d in facts for n in valid(k, d) or [None])
