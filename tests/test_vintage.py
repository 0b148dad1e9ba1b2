"""Delinquency curves against their reference SQL."""

from __future__ import annotations

from lendwise import jobs
from lendwise.operators.vintage import VINTAGE_CURVES_SQL
from tests.compare import assert_same_rows, duck


def test_curves_match_reference(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(jobs.payment_vintage_curves(spark, folder), duck(folder), VINTAGE_CURVES_SQL)
