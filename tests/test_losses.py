"""Loss given default against its reference SQL and on credits worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from lendwise import jobs
from lendwise.operators import losses
from lendwise.operators.typing import INSTALMENT_RAW_COLUMNS
from tests.compare import assert_same_rows, duck


def test_job_matches_reference_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(jobs.loss_given_default(spark, folder), duck(folder), losses.LOSS_GIVEN_DEFAULT_SQL)


def test_credits_by_hand(spark):
    def row(credit, number, due, paid_on, owed, paid):
        values = {"SK_ID_CURR": "1", "SK_ID_PREV": credit, "NUM_INSTALMENT_NUMBER": number, "DAYS_INSTALMENT": due,
                  "DAYS_ENTRY_PAYMENT": paid_on, "AMT_INSTALMENT": owed, "AMT_PAYMENT": paid}
        return tuple(values.get(c) for c in INSTALMENT_RAW_COLUMNS)

    rows = [
        row("a", "1", "-900", "-900", "100", "100"), row("a", "2", "-870", "-700", "100", "60"), row("a", "2", "-870", "-690", "100", "60"),
        row("a", "3", "-840", None, "100", None), row("a", "3", "-840", None, "100", None),
        row("b", "1", "-900", "-811", "100", "100"),
        row(None, "1", "-500", None, "50", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in INSTALMENT_RAW_COLUMNS))
    found = {(r.default_day, r.exposure, r.recovered) for r in losses.defaulted_credits(df).collect()}
    assert found == {(-780, Decimal(200), Decimal(120)), (-410, Decimal(50), Decimal(0))}
    assert losses.defaulted_credits(df.limit(0)).count() == 0
