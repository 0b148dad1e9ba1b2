"""Warehouse loads: reruns add nothing, bad batches write nothing, views follow the stored tables."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

import pytest
from pyspark.sql import functions as F

from lendwise.functions.parsing import normalize_nulls
from lendwise.operators.integrity import IntegrityError
from lendwise.operators import features as fx
from lendwise.plans import warehouse as wh
from lendwise.sources.store import Store, append_conformed
from lendwise.sources.tables import raw_applications, stored_scores


def fresh_store(spark):
    root = tempfile.mkdtemp(prefix="lendwise-store-")
    return Store(spark, root, prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_repeated_new_loan_fails_and_writes_nothing(spark, sf0001):
    store = fresh_store(spark)
    apps = raw_applications(spark, sf0001)
    doubled = apps.unionByName(apps.limit(1))
    wh.create_warehouse(store)
    wh.load_clients(store, doubled)
    with pytest.raises(IntegrityError):
        wh.load_loans(store, doubled)
    assert store.table(wh.LOANS).count() == 0


def test_typed_write_conforms_by_name_and_rejects(spark):
    store = fresh_store(spark)
    df = spark.createDataFrame([(2, "Higher", "F", 1, "Married", "100.5")],
                               "REGION_RATING int, education string, Gender string, client_id int, family_status string, income string")
    assert append_conformed(store, wh.CLIENTS, df) == 1
    row = store.table(wh.CLIENTS).first()
    assert row["client_id"] == 1 and str(row["income"]) == "100.50"
    with pytest.raises(IntegrityError):
        append_conformed(store, wh.CLIENTS, df.withColumn("extra", F.lit(1)))
    with pytest.raises(IntegrityError):
        append_conformed(store, wh.CLIENTS, df.withColumn("Gender", F.lit("FF")))
    assert store.table(wh.CLIENTS).count() == 1


def test_changed_numbers_are_rejected(spark):
    store = fresh_store(spark)
    row = {"loan_id": 1.7, "pd_score": 0.5}
    with pytest.raises(IntegrityError):
        append_conformed(store, wh.SCORES, spark.createDataFrame([row]))


def test_scores_of_unknown_64_bit_loans_are_ignored(spark):
    loans = spark.createDataFrame([(1, 2, 100.0)], "loan_id int, client_id int, principal double")
    scores = spark.createDataFrame([(1, 0.5), (3_000_000_000, 0.9)], "loan_id bigint, pd_score double")
    assert [r.PD for r in fx.expected_loss(loans, scores).collect()] == [0.5]
