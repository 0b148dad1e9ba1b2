"""Table integrity as Spark jobs: key, reference and column-limit checks, and surrogate ids.

Parquet tables enforce no keys, so each check returns the violating rows as a
DataFrame and loads refuse to write when any exist. Checks aggregate before
they join, so a key that owns a large share of the rows is reduced to one row
by a map-side combined count before any shuffle join sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendwise.operators.typing import TYPED_APPLICATIONS_SQL, TYPED_INSTALMENTS_SQL


class IntegrityError(RuntimeError):
    """A batch violates a key, reference or column contract and was not written."""


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col(key).isNull() | (F.col("n_rows") > 1))
    )


def foreign_key_violations(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child key values with no parent row, with how many child rows carry each.

    Child rows are counted per key first, so the anti join sees one row per key.
    NULL child keys are not references and give no row.
    """
    parent_key = parent_key or key
    counts = (
        child.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return counts.join(parents, key, "left_anti")


def column_contract_violations(
    df: DataFrame,
    table_name: str,
    checks: list[tuple[str, bool, int | None]],
) -> DataFrame:
    """Per checked column: NULLs in a required column and strings over their length limit.

    ``checks`` lists (column, required, max_length). Lengths count Unicode
    characters, trailing spaces included. One aggregate pass, then unpivoted.
    """
    aggs = []
    for name, required, max_len in checks:
        c = F.col(name)
        aggs.append((F.count_if(c.isNull()) if required else F.lit(0).cast("bigint")).alias(f"n_{name}"))
        aggs.append(
            (F.count_if(F.char_length(c) > max_len) if max_len is not None else F.lit(0).cast("bigint")).alias(
                f"l_{name}"
            )
        )
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', n_{name}, l_{name}" for name, _, _ in checks)
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(checks)}, {pairs}) AS (column_name, n_null, n_too_long)",
    )


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise ``IntegrityError`` when the violation frame has any row (reads at most one)."""
    found = violations.limit(1).collect()
    if found:
        raise IntegrityError(f"{what}: {found[0].asDict()}")


def require_contract(report: DataFrame, what: str) -> None:
    """Raise ``IntegrityError`` when any column check of ``report`` counts a violation."""
    require_empty(report.where((F.col("n_null") > 0) | (F.col("n_too_long") > 0)), what)


def with_surrogate_ids(df: DataFrame, start: int, id_col: str = "payment_id") -> DataFrame:
    """Add dense unique ids ``start, start + 1, ...`` without moving any row.

    Each row gets its partition's offset plus its position in the partition.
    The partition row counts form a small table (one row per partition) whose
    prefix sums are broadcast back. ``df`` must be materialised (for example
    checkpointed) so that both passes see the same partitions and row order.
    """
    mid = F.monotonically_increasing_id()
    tagged = df.withColumn("_mid", mid).withColumn("_part", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, F.lit(start).cast("bigint") + F.col("_offset") + row_in_part
    )
    return out.drop("_mid", "_part", "_offset")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

PRIMARY_KEY_CHECK_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL})
SELECT 'loans' AS table_name, CAST(loan_id AS BIGINT) AS loan_id, CAST(count(*) AS BIGINT) AS n_rows
FROM a GROUP BY loan_id HAVING loan_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'scores', CAST(loan_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM stg_pd_scores GROUP BY loan_id HAVING loan_id IS NULL OR count(*) > 1
"""

FOREIGN_KEY_CHECK_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL}), p AS ({TYPED_INSTALMENTS_SQL})
SELECT 'payments' AS child, CAST(loan_id AS BIGINT) AS loan_id, CAST(count(*) AS BIGINT) AS n_rows
FROM p WHERE loan_id NOT IN (SELECT loan_id FROM a) GROUP BY loan_id
UNION ALL
SELECT 'scores', CAST(loan_id AS BIGINT), CAST(count(*) AS BIGINT)
FROM stg_pd_scores WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM a)
GROUP BY loan_id
"""

COLUMN_CONTRACT_CHECK_SQL = f"""
WITH a AS ({TYPED_APPLICATIONS_SQL})
SELECT 'clients' AS table_name, 'client_id' AS column_name,
  CAST(count(*) FILTER (WHERE client_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_too_long FROM a
UNION ALL SELECT 'clients', 'gender', 0, CAST(count(*) FILTER (WHERE length(gender) > 1) AS BIGINT) FROM a
UNION ALL SELECT 'clients', 'education', 0, CAST(count(*) FILTER (WHERE length(education) > 100) AS BIGINT) FROM a
UNION ALL SELECT 'clients', 'family_status', 0,
  CAST(count(*) FILTER (WHERE length(family_status) > 100) AS BIGINT) FROM a
UNION ALL SELECT 'loans', 'loan_id', CAST(count(*) FILTER (WHERE loan_id IS NULL) AS BIGINT), 0 FROM a
UNION ALL SELECT 'loans', 'client_id', CAST(count(*) FILTER (WHERE client_id IS NULL) AS BIGINT), 0 FROM a
UNION ALL SELECT 'loans', 'product_type', 0,
  CAST(count(*) FILTER (WHERE length(product_type) > 50) AS BIGINT) FROM a
"""
