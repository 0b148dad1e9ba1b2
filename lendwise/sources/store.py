"""A warehouse of declared Parquet tables in the Spark catalog.

A ``Store`` owns a root folder. Each namespace (``raw``, ``dwh``) is a catalog
database located under the root and each table an external Parquet table in
its namespace folder, so the data outlives any session and every write goes
through the catalog (``insertInto``), which keeps views over the tables
current. An optional prefix keeps the namespaces of several stores apart in
one session.

Parquet enforces no declared types, lengths, keys or NOT NULL, so
``append_conformed`` conforms columns by name, validates every row in one
aggregate pass and writes nothing when any row fails.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.integrity import IntegrityError, column_contract_violations, require_contract


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column: Spark SQL type, required flag and maximum string length."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A declared table: namespace, name, columns, key and partition columns."""

    namespace: str
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


class Store:
    """Declared tables under one root folder, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, ns: str) -> str:
        """The catalog database name of namespace ``ns``."""
        return f"{self.prefix}{ns}"

    def qualified(self, spec_or_ns, name: str | None = None) -> str:
        if isinstance(spec_or_ns, TableSpec):
            return f"`{self.namespace(spec_or_ns.namespace)}`.`{spec_or_ns.name}`"
        return f"`{self.namespace(spec_or_ns)}`.`{name}`"

    def location(self, ns: str, name: str | None = None) -> str:
        return f"{self.root}/{ns}" + (f"/{name}" if name else "")

    def create_namespace(self, ns: str) -> None:
        """Create the namespace when absent; an existing one is left as it is."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace(ns)}` LOCATION '{self.location(ns)}'"
        )

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(f"`{self.namespace(spec.namespace)}`.`{spec.name}`")

    def create(self, spec: TableSpec) -> None:
        """Create namespace and table when absent; an existing table is never altered."""
        self.create_namespace(spec.namespace)
        part = ""
        if spec.partitioned_by:
            part = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partitioned_by) + ")"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec)} ({spec.ddl}) USING parquet{part} "
            f"LOCATION '{self.location(spec.namespace, spec.name)}'"
        )

    def table(self, spec: TableSpec) -> DataFrame:
        """The stored rows as of now; the file listing is refreshed first, since a
        stream's batches write through their own session."""
        name = self.qualified(spec)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def schema_of(self, spec: TableSpec) -> T.StructType:
        return self.table(spec).schema

    def _replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Write the rows to a new folder and point the table there, so a failed write changes nothing.

        Readers that started before go on with the old folder, which is left in place.
        """
        session, name = df.sparkSession, self.qualified(spec)
        path = f"{self.location(spec.namespace, spec.name)}-{uuid.uuid4().hex[:12]}"
        schema = session.table(name).schema
        df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(spec.names, schema)]).write.parquet(path)
        session.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        session.catalog.refreshTable(name)

    def insert(self, spec: TableSpec, df: DataFrame, overwrite: bool = False, dynamic: bool = False) -> None:
        """Insert rows whose columns already match the table, by position, through the catalog."""
        w = df.select(*spec.names).write
        if overwrite and not dynamic and not spec.partitioned_by:
            self._replace(spec, df)
            return
        if not dynamic:
            w.insertInto(self.qualified(spec), overwrite=overwrite)
            return
        # Dynamic mode replaces only the partitions the rows belong to. It is set
        # on the session that runs the write, which in a stream is the batch's own.
        session = df.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        before = session.conf.get(key)
        session.conf.set(key, "dynamic")
        try:
            w.insertInto(self.qualified(spec), overwrite=overwrite)
        finally:
            session.conf.set(key, before)


def exact_cast(value: Column, type_name: str) -> Column:
    """``value`` in the declared type, or NULL when it does not fit or a number would change."""
    cast = value.try_cast(type_name)
    if not type_name.lower().startswith(("tinyint", "smallint", "int", "bigint", "decimal")):
        return cast
    return F.when(value.try_cast("double") == cast.cast("double"), cast)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Match columns to the declaration by name (case-insensitive) and try-cast to the declared types.

    A missing declared column or an unknown input column raises
    ``IntegrityError``. Cast failures become NULL here and are caught by
    ``conform_violations``.
    """
    by_lower = {c.lower(): c for c in df.columns}
    declared = {c.name.lower() for c in spec.columns}
    unknown = sorted(c for c in df.columns if c.lower() not in declared)
    missing = sorted(c.name for c in spec.columns if c.name.lower() not in by_lower)
    if unknown or missing:
        raise IntegrityError(f"{spec.name}: unknown columns {unknown}, missing columns {missing}")
    return df.select(
        *[
            exact_cast(F.col(f"`{by_lower[c.name.lower()]}`"), c.type).alias(f"{c.name}")
            for c in spec.columns
        ],
        *[
            F.col(f"`{by_lower[c.name.lower()]}`").isNotNull().alias(f"_given_{c.name}")
            for c in spec.columns
        ],
    )


def conform_violations(conformed: DataFrame, spec: TableSpec) -> DataFrame:
    """Per column: NULLs in required columns (plus values that failed their cast) and over-long strings."""
    checks = []
    for c in spec.columns:
        bad_cast = F.col(f"_given_{c.name}") & F.col(c.name).isNull()
        conformed = conformed.withColumn(f"_bad_{c.name}", bad_cast)
        checks.append(c)
    aggs = []
    for c in checks:
        null_or_bad = F.col(f"_bad_{c.name}")
        if c.required:
            null_or_bad = null_or_bad | F.col(c.name).isNull()
        aggs.append(F.count_if(null_or_bad).alias(f"n_{c.name}"))
        if c.max_length is not None:
            aggs.append(F.count_if(F.char_length(c.name) > c.max_length).alias(f"l_{c.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"l_{c.name}"))
    wide = conformed.agg(*aggs)
    pairs = ", ".join(f"'{c.name}', n_{c.name}, l_{c.name}" for c in checks)
    return wide.selectExpr(
        f"'{spec.name}' AS table_name",
        f"stack({len(checks)}, {pairs}) AS (column_name, n_null, n_too_long)",
    )


def append_conformed(store: Store, spec: TableSpec, df: DataFrame) -> int:
    """Create the table when absent, conform ``df`` by name, validate every row, then append.

    Returns the number of rows written. Any violation raises before writing.
    """
    store.create(spec)
    conformed = conform(df, spec)
    require_contract(conform_violations(conformed, spec), f"write to {spec.name}")
    rows = conformed.select(*spec.names)
    n = rows.count()
    store.insert(spec, rows)
    return n


def contract_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Required-column NULLs and over-long strings of rows already typed as ``spec``."""
    checks = [(c.name, c.required, c.max_length) for c in spec.columns if c.required or c.max_length]
    return column_contract_violations(df, spec.name, checks)
