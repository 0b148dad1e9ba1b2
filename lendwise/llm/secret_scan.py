"""Secret scanning with an incremental ledger of scanned blobs.

Every version of every file is addressed by the SHA-256 of its content. The ledger, a
Parquet table, records which (blob, rule version) pairs were scanned and the spans found in
them. A scan reads the texts of unseen pairs only, each once however many paths or versions
carry it, appends them to the ledger, and joins the findings back to all paths.

Positions come from the regular-expression functions of Spark SQL: the pieces between the
matches and the matches themselves alternate, so the running sum of their lengths is where
each match starts. Positions count code points from 0; the end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.common import body, stored
from lendwise.session import run_dir
from lendwise.sources.tables import read_input


@dataclass(frozen=True)
class Rule:
    """A pattern, and the group whose length must reach ``min_length`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Change the version with any rule: pairs of blob and version are what the ledger remembers.
RULE_VERSION = "1"
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

_SPANS = "array<struct<start:bigint,rule:int,kind:string,end:bigint>>"


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the leftmost non-overlapping matches of ``rule`` in ``text``."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when(F.length(x["value"]) >= rule.min_length, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(F.coalesce(end, start).cast("bigint").alias("at"), found.cast(_SPANS).alias("spans"))

    none = F.array().cast(_SPANS)
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(pairs, zero, step)["spans"]).otherwise(none)


def text_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans in ``text``, ordered by start and then by the order of the rules."""
    return F.array_sort(F.concat(*[rule_spans(text, r, i) for i, r in enumerate(rules)]))


class BlobLedger:
    """The Parquet table of scanned (blob, rule version) pairs with their findings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.schema = f"blob string, rule_version string, spans {_SPANS}"
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(path)

    def rows(self) -> DataFrame:
        """Every recorded pair of blob and rule version."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def scan(
        self,
        versions: DataFrame,
        key_cols: list[str],
        text_col: str = "text",
        rules: tuple[Rule, ...] = RULES,
        rule_version: str = RULE_VERSION,
    ) -> DataFrame:
        """Findings of every row of ``versions``: ``key_cols``, ``blob`` and ``spans``.

        ``key_cols`` name a version of a path. Rows repeated with the same key give one
        result each; a NULL text is the empty blob; an empty table gives no rows.
        """
        keys = F.struct(*key_cols)
        blob = F.sha2(body(text_col), 256)
        paths = stored(versions.select(keys.alias("key"), blob.alias("blob")), "blob-paths")
        known = self.rows().where(F.col("rule_version") == rule_version)
        # One path stands for each unseen blob, so copies are neither moved nor scanned.
        unseen = paths.groupBy("blob").agg(F.min("key").alias("key")).join(known, "blob", "left_anti")
        texts = versions.select(keys.alias("key"), body(text_col).alias("text"))
        scanned = (
            texts.join(unseen, texts["key"].eqNullSafe(unseen["key"]))
            .where(F.sha2("text", 256) == F.col("blob"))
            .select("blob", F.lit(rule_version).alias("rule_version"), text_spans(F.col("text"), rules).alias("spans"))
        )
        scanned.write.mode("append").parquet(self.path)
        found = self.rows().where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).dropDuplicates(["blob"])
        return paths.join(found.select("blob", "spans"), "blob", "left").select(
            "key.*", "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def secret_report(findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of findings: how many spans of each rule, and all of them as ``kind:start:end`` text."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return findings.select(
        *[c for c in findings.columns if c not in ("blob", "spans")],
        *[count(r.kind).alias(f"n_{r.kind}") for r in rules],
        F.sha2(listed, 256).alias("base_sha256"),
        listed.alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and long hex strings in every document, scanned against a new ledger."""
    ledger = BlobLedger(spark, run_dir(spark, "blob-ledger"))
    return secret_report(ledger.scan(read_input(spark, data_dir, "documents"), ["doc_id"]))
