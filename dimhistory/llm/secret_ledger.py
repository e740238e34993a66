"""Secret scans of versioned files through an incremental ledger of blobs.

Every version of every file is addressed by the SHA-256 of its text.  The ledger records which
rule versions have scanned which blob, and what they found, so a run scans only blobs and rule
versions that it has not seen together.  Findings are joined back to every path that holds
the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.storage import stored
from dimhistory.session import FileSystem


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``length`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    length: int
    any_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
# A private key ends with its END line, before any other BEGIN or END.  Where that is missing, it ends with its lines of
# base64, which can be indented, quoted or joined by escaped line ends, and of which only the last is short.
_TO_END = r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
_GAP = r"""(?:\\[rn]|[\s\\"'>,#*|-])*+"""
_KEY_LINES = rf"(?:{_GAP}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:{_GAP}[A-Za-z0-9+/=]++(?=[\\\"',]|\s*(?:\n|\Z)))?)?"
RULES = (
    *BASE_RULES,
    Rule("private_key", 2, rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_TO_END}|{_KEY_LINES})", 0, 1),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
)

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


def blob_address(text: Column) -> Column:
    """SHA-256 of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop blobs that this task has passed on already, before their texts are shuffled."""
    seen: set[str] = set()
    for batch in batches:
        new = []
        for blob in batch.column("blob").to_pylist():
            new.append(blob not in seen)
            seen.add(blob)
        yield batch.filter(pa.array(new, pa.bool_()))


def _scanner(rules: tuple[Rule, ...]):
    compiled = {r.name: (r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules}

    def find(text: str, names: list[str]) -> list[dict]:
        found = []
        for order, (name, (rule, pattern)) in enumerate(compiled.items()):
            if name in names:
                found += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(text) if len(m[rule.group]) >= rule.length]
        return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            blobs, rules_due, findings = [], [], []
            for blob, text, due in zip(batch.column("blob").to_pylist(), batch.column("text"), batch.column("due").to_pylist()):
                if blob not in seen:
                    seen.add(blob)
                    blobs.append(blob)
                    rules_due.append(due)
                    findings.append(find(text.as_py() or "", due))
            yield pa.RecordBatch.from_pydict({"blob": pa.array(blobs, pa.string()), "rules": pa.array(rules_due, pa.list_(pa.string())), "findings": pa.array(findings, kind)})

    return scan


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Every scan recorded so far: blob, the rule versions that ran, and their findings."""
    if FileSystem(spark, ledger).exists(ledger):
        return spark.read.schema(LEDGER).parquet(ledger)
    return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the blobs of ``versions`` (text) that the ledger lacks, and append the scans to it.

    Each blob is scanned once however many versions hold it.  A changed rule gets a new version
    number, and then only that rule runs again over old blobs.
    """
    spark = versions.sparkSession
    every = F.array(*[F.lit(r.name) for r in rules])
    blobs = versions.select(blob_address(F.col("text")).alias("blob"), "text")
    if FileSystem(spark, ledger).exists(ledger):
        done = stored(read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done")), "scanned")
        blobs = blobs.join(done, "blob", "left").withColumn("due", F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))).where("size(due) > 0").drop("done")
    else:
        blobs = blobs.withColumn("due", every)
    once = blobs.select("blob", "text", "due").mapInArrow(_first_copies, "blob string, text string, due array<string>").repartition("blob")
    once.mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger)


def findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns of ``versions`` with ``findings``: the spans that these rule versions found in its text.

    Spans are in code points, end exclusive, ordered by start and then as the rules are listed.
    Versions without a finding get an empty array.
    """
    order = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(k))])
    current = [r.name for r in rules]
    found = (
        read_ledger(versions.sparkSession, ledger)
        .where("size(findings) > 0").where(F.arrays_overlap("rules", F.array(*map(F.lit, current))))
        .select("blob", F.explode("rules").alias("rule"), "findings").where(F.col("rule").isin(current))
        .select("blob", F.explode(F.expr("filter(findings, f -> f.kind = split(rule, '@')[0])")).alias("f")).distinct()
        .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(F.col("f.start").alias("start"), order[F.col("f.kind")].alias("rank"), F.col("f.kind").alias("kind"), F.col("f.end").alias("end")))).alias("own_findings"))
    )
    keyed = versions.withColumn("own_blob", blob_address(F.col("text")))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return keyed.join(found, keyed["own_blob"] == found["blob"], "left").select(*[keyed[c] for c in versions.columns], F.coalesce("own_findings", empty).alias("findings"))


def spans(found: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def redacted(text: Column, found: Column) -> Column:
    """The text with each finding replaced by its kind in brackets; overlapping findings become one."""
    pieces = F.aggregate(
        found,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda made, f: F.when(f["end"] <= made["at"], made).otherwise(
            F.struct(
                F.when(f["start"] < made["at"], made["done"]).otherwise(
                    F.concat(made["done"], F.substring(text, made["at"] + 1, f["start"] - made["at"]), F.lit("["), f["kind"], F.lit("]"))
                ).alias("done"),
                f["end"].alias("at"),
            )
        ),
    )
    return F.when(F.size(found) == 0, text).otherwise(F.concat(pieces["done"], F.substring(text, pieces["at"] + 1, F.length(text))))
