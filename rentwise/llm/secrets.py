"""Secret scans over a ledger of text versions.

Every version of a text is addressed by the SHA-256 of its content.  The ledger
records which rules have been run on which content, with the findings.  A scan
runs only the rules that a content has not seen yet, once per content however
many documents hold it, and joins the findings back to all of them.  A rule
that changes gets a new version and is run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tables import whole_text

LEDGER = "blob binary, rules array<string>, spans array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``, of which those whose ``value_group`` is too short are dropped."""

    kind: str
    pattern: str
    version: int = 1
    value_group: int = 0
    min_value: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# Assignments to a secret's usual names, cloud access keys, and long hexadecimal runs.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Private key blocks, and passwords in addresses, with or without a user name.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("url_password", r"[a-z]{2,10}://[A-Za-z0-9_.-]*:[^\s:@/]{3,}@", version=2),
)


def _matches(rule: SecretRule) -> Column:
    r"""Lengths of each match, of the text since the match before, and of its value.

    ``\G`` ties each search to the end of the match before it, so the pieces add
    up to the text and give the positions.
    """
    pattern = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    parts = [F.regexp_extract_all("text", pattern, F.lit(g)) for g in (1, 2, 2 + rule.value_group)]
    lengths = F.transform(
        F.arrays_zip(*[p.alias(n) for p, n in zip(parts, ("gap", "match", "value"))]),
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("match"), F.length(m["value"]).alias("value")
        ),
    )
    wanted = F.array_contains("rules", rule.name) & F.col("text").rlike(rule.pattern)
    return F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.min_value).alias("least"), F.when(wanted, lengths).alias("found")
    )


def _scan(blobs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, rules, text): the spans that the named rules find."""
    found = (
        blobs.select("blob", F.explode(F.array(*map(_matches, rules))).alias("scan"))
        .select("blob", "scan.rule", "scan.least", F.posexplode("scan.found").alias("nth", "found"))
        .select("blob", "rule", "least", "nth", "found.*")
    )
    so_far = Window.partitionBy("blob", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("match")).over(so_far)
    spans = found.withColumn("end", end).where("value >= least")
    span = F.struct("rule", (F.col("end") - F.col("match")).alias("start"), "end")
    return spans.groupBy("blob").agg(F.collect_list(span).alias("spans"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger's rows; none where no scan has been recorded."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_secrets(docs: DataFrame, ledger_dir: str, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Findings of every document: (doc_id, spans), spans by content position.

    ``spans`` is empty for a document without findings; null texts are empty.
    Positions count code points, the end is exclusive.  New content is appended
    to the ledger; a scan that fails before that records nothing and can be
    run again.
    """
    spark = docs.sparkSession
    holder = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("holder")
    texts = docs.select("doc_id", holder, whole_text().alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    paths = materialize(texts.select("doc_id", "holder", "blob"))
    names = F.array(*[F.lit(r.name) for r in rules])
    seen = read_ledger(spark, ledger_dir).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    unseen = (
        paths.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(seen, "blob", "left")
        .select("holder", "blob", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    unseen = materialize(unseen)
    # A repeated row holds its content more than once; one of them is scanned.
    held = texts.join(unseen, ["holder", "blob"]).dropDuplicates(["holder", "blob"])
    scanned = _scan(held.select("blob", "rules", "text"), rules)
    none = F.array().cast("array<struct<rule: string, start: bigint, end: bigint>>")
    unseen.join(scanned, "blob", "left").select("blob", "rules", F.coalesce("spans", none).alias("spans")).write.mode(
        "append"
    ).parquet(ledger_dir)

    current = [r.name for r in rules]
    found = read_ledger(spark, ledger_dir).where(F.size("spans") > 0).groupBy("blob")
    found = found.agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    spans = F.transform(
        F.filter(F.coalesce("spans", none), lambda s: s["rule"].isin(current)),
        lambda s: F.struct(F.substring_index(s["rule"], "@", 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return paths.join(found, "blob", "left").select("doc_id", spans.alias("spans"))
