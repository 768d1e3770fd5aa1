"""Credentials in documents, with a ledger of what has been scanned.

Texts are stored many times: copies, and versions that come back. Each distinct text (a
blob) is known by its SHA-256. The ledger holds, for every blob, the rules that have been
applied, with their version, and what they found. A run scans only what is new: unseen
blobs, and seen ones for rules that were added or changed. The findings then go back to
every document that has the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.sources.fs import exists


@dataclass(frozen=True)
class Rule:
    """A pattern (Java syntax), and how long its ``group`` must be to count. Change ``version`` with them."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    # Formats that some services give their keys, and private keys in PEM files.
    Rule("format", 1, r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abeoprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}|-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
SPANS = "array<struct<start:int,end:int,rule:string>>"


def spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches, in characters: the lengths of the matches and of what is between add up."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("match"),
        F.transform(values, F.length).alias("value"),
    )

    def step(state: Column, size: Column) -> Column:
        start = state["at"] + size["gap"]
        end = start + size["match"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.label).alias("rule"))
        found = F.when(size["value"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    # What follows the last match has no match of its own.
    scanned = F.aggregate(F.filter(sizes, lambda s: s["match"].isNotNull()), begin, step, lambda s: s["found"])
    return F.when(text.rlike(rule.pattern), scanned).otherwise(F.array().cast(SPANS))


def scan_documents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; adds what was scanned to the ``ledger`` folder.

    Spans are ordered by start, then by the rule's place in ``rules``; ``end`` is exclusive. A null text
    counts as empty. Null ids and repeated rows keep their rows. Only one job may write to a
    ledger at a time.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("blob"))
    labels = F.array(*(F.lit(rule.label) for rule in rules))

    # One document stands for each blob, so copies are neither moved nor scanned.
    blobs = versions.groupBy("blob").agg(F.min("doc_id").alias("first_id"))
    if exists(spark, ledger):
        applied = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("applied")).alias("applied"))
        blobs = blobs.join(applied, "blob", "left").withColumn(
            "due", F.array_except(labels, F.coalesce("applied", F.array().cast("array<string>")))
        )
    else:
        blobs = blobs.withColumn("due", labels)
    due = blobs.where(F.size("due") > 0).select(F.col("blob").alias("due_blob"), "first_id", "due")
    unseen = versions.join(due.hint("shuffle_hash"), (versions["blob"] == due["due_blob"]) & versions["doc_id"].eqNullSafe(due["first_id"]))
    found = [
        F.when(F.array_contains("due", rule.label), spans(F.col("text"), rule)).otherwise(F.array().cast(SPANS))
        for rule in rules
    ]
    scanned = unseen.select("blob", F.col("due").alias("applied"), F.concat(*found).alias("spans"))
    scanned.write.mode("append").parquet(ledger)

    # What the ledger has for each blob by the rules as they are now.
    history = spark.read.parquet(ledger).where(F.size("spans") > 0)
    known = history.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("spans"))).alias("found"))
    current = F.filter("found", lambda s: F.array_contains(labels, s["rule"]))
    ranked = F.transform(
        current,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(labels, s["rule"]).alias("rank"),
            s["end"].alias("end"),
            F.substring_index(s["rule"], "@", 1).alias("kind"),
        ),
    )
    findings = known.select("blob", F.array_sort(ranked).alias("spans"))
    return versions.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
