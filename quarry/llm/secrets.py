"""Secrets in every version of every file, scanned once per distinct content.

A ledger records which content was scanned by which version of which rule.  A
run scans only what the ledger lacks, whether the content or the rule is new,
and then joins the findings back to every path and version with that content.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.llm.spans import find_all

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclasses.dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like; a changed rule needs a new version to be applied to known content."""

    kind: str
    pattern: str
    version: int = 1
    valid: Callable[[Column], Column] | None = None
    within: str | None = None

    def spans(self, text: Column) -> Column:
        places = find_all(text, self.pattern, self.within)
        if self.valid:
            places = F.filter(places, lambda p: self.valid(p["found"]))
        return F.transform(places, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))


RULES = (
    # A password, token or key written behind its name, of six characters or more.
    Rule("assign", ASSIGNED, valid=lambda found: F.length(F.regexp_extract(found, ASSIGNED, 2)) >= 6),
    # Access key ids.
    Rule("access", "AKIA[A-Z0-9]{16,}", within="AKIA"),
    # Long runs of lower-case hexadecimal digits.
    Rule("hex", "[0-9a-f]{24,}"),
    # Headers of private keys.
    Rule("pem", "-----BEGIN (?:[A-Z]{2,10} ){0,3}PRIVATE KEY-----", within="-----BEGIN "),
)

LEDGER_SCHEMA = "blob string, kind string, rule_version int, spans array<struct<start:int,end:int>>"


def read_ledger(like: DataFrame, ledger: str) -> DataFrame:
    """The ledger's rows, none if it does not exist yet."""
    spark = like.sparkSession
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_new_content(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Adds to the ledger what the rules find in content that they have not seen."""
    known = read_ledger(texts, ledger).groupBy("blob").agg(
        F.collect_set(F.struct("kind", "rule_version")).alias("known")
    )
    contents = texts.select(_blob().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    scans = F.array(*[
        F.when(~F.coalesce(F.array_contains("known", _id(rule)), F.lit(False)), F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("rule_version"), rule.spans(F.col("text")).alias("spans")
        ))
        for rule in rules
    ])
    fresh = contents.join(known, "blob", "left").select("blob", F.inline(F.filter(scans, lambda s: s.isNotNull())))
    fresh.write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets in all versions: the given columns without ``text``, and ``secrets``.

    Takes a ``text`` column and any others, such as path and commit.  ``ledger``
    is a folder on shared storage, created on first use; content found in it is
    not scanned again.  ``secrets`` is an array of (start, kind, end): ``kind``
    is the rule's position, places are in code points.  It is ordered, and
    empty for null and empty texts.  Repeated rows each get their findings.
    """
    scan_new_content(versions, ledger, rules)
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = F.struct("kind", "rule_version").isin([_id(r) for r in rules])
    # A pair that two runs scanned at once is in the ledger twice; the set holds its spans once.
    findings = (
        read_ledger(versions, ledger).where(current & (F.size("spans") > 0))
        .select("blob", (F.array_position(kinds, F.col("kind")) - 1).cast("int").alias("rule"), F.inline("spans"))
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", F.col("rule").alias("kind"), "end"))).alias("found"))
    )
    others = [c for c in versions.columns if c != "text"]
    rows = versions.select(F.struct(*others).alias("row"), _blob().alias("blob"))
    joined = rows.join(findings, "blob", "left").select("row", F.coalesce("found", F.array()).alias("secrets"))
    return joined.select("row.*", "secrets")


def _blob() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _id(rule: Rule) -> Column:
    return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("rule_version"))
