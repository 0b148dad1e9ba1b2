"""Reading the input tables of a data folder.

An input folder holds one Parquet dataset per table: the raw applications and
repayment records as text, and the stored score table of the last scoring run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "application_train"
INSTALMENTS = "installments_payments"
SCORES = "stg_pd_scores"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw application rows, every column text."""
    return read_input(spark, data_dir, APPLICATIONS)


def raw_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw repayment records, every column text."""
    return read_input(spark, data_dir, INSTALMENTS)


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored score table: ``loan_id`` bigint, ``pd_score`` double."""
    return read_input(spark, data_dir, SCORES)
