"""CSV files with awkward values, written, loaded and read back."""

from __future__ import annotations

import pytest

from lendwise import jobs
from lendwise.sources.tables import raw_applications, raw_instalments

# Made-up values that a CSV file has to quote, or must not.
VALUES = [("1", " a "), ("2", "x,\"y\""), ("3", "two\nlines"), ("4", None), ("5", "plain"), ("6", "\ttab"), ("7", "é")]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(VALUES, "k string, v string").repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_quarantine_is_stored(spark, sf0001):
    kept = jobs.typed_applications(spark, sf0001).count()
    assert jobs.rejected_applications(spark, sf0001).count() == raw_applications(spark, sf0001).count() - kept
    reasons = {r.reason for r in jobs.rejected_instalments(spark, sf0001).select("reason").distinct().collect()}
    assert reasons <= {"bad_key", "no_loan"} and raw_instalments(spark, sf0001).count() > 0
