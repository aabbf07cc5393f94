"""Find secrets in the history of texts, scanning each distinct text once per version of a rule."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; matches whose ``group`` is shorter than ``least`` don't count."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False

    @property
    def version(self) -> str:
        """Changes whenever the rule does."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.finditer(self.pattern, text, re.ASCII | (re.IGNORECASE if self.any_case else 0))
        return [m.span() for m in found if len(m[self.group]) >= self.least]


#: Assigned passwords and tokens, cloud access keys, long hexadecimal keys; then private key blocks and repository tokens.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 20),
    Rule("repository", r"gh[opsu]_[A-Za-z0-9]{36,}", 40),
)
FINDINGS = "blob string, rule string, kind string, starts array<int>, ends array<int>"


def _scan(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for blob, text, seen in zip(frame["blob"], frame["text"], frame["seen"]):
                for rule in rules:
                    if seen is None or rule.version not in seen:
                        spans = rule.spans(text)
                        rows.append((blob, rule.version, rule.kind, [s for s, _ in spans], [e for _, e in spans]))
            yield pd.DataFrame(rows, columns=["blob", "rule", "kind", "starts", "ends"])

    return run


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger so far; empty if the folder doesn't exist yet."""
    try:
        return spark.read.schema(FINDINGS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FINDINGS)


def scan_history(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in all versions of all paths: ``path, blob, kind, starts, ends``.

    ``versions`` has ``path`` and ``text``, one row per version of a file or
    document. A text's SHA-256 is its blob id. The ledger, a Parquet folder
    that this function appends to, has a row for every blob and rule version
    scanned before, with or without findings. Only pairs that it lacks are
    scanned: a text that many paths share is scanned once, a second run
    scans only new texts, and a changed rule is the only one to run again.
    The findings are then joined back to every path. Starts and ends count
    code points, ends exclusive. Null and empty texts have no findings;
    repeated rows are each reported; extra columns are ignored. Two runs on
    one ledger at a time may scan a text twice but report it once.
    """
    spark = versions.sparkSession
    versions = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = versions.withColumn("blob", F.sha2("text", 256))
    wanted = [r.version for r in rules]
    known = _ledger(spark, ledger).where(F.col("rule").isin(wanted)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    texts = blobs.where("text <> ''").dropDuplicates(["blob"]).select("blob", "text")
    unseen = texts.join(known, "blob", "left").where(F.coalesce(F.size("seen"), F.lit(0)) < len(rules))
    unseen.mapInPandas(_scan(rules), FINDINGS).write.mode("append").parquet(ledger)
    found = _ledger(spark, ledger).where(F.col("rule").isin(wanted) & (F.size("starts") > 0)).dropDuplicates(["blob", "rule"])
    return blobs.select("path", "blob").join(found.drop("rule"), "blob").select("path", "blob", "kind", "starts", "ends")


def summarize(versions: DataFrame, findings: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """One row per path of ``versions`` with counts and spans of its findings.

    Columns: ``path``, ``n_<kind>`` for each of the ``base`` kinds,
    ``base_sha256`` (of the base kinds' spans) and ``spans`` (of all).
    Spans are written ``kind:start:end``, ordered by start and then by the
    order of the rules, with commas between.
    """
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    span = F.struct(F.col("start"), order[F.col("kind")].alias("place"), F.col("end"), F.col("kind"))
    each = findings.select("path", "kind", F.explode(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))).alias("at")).select("path", "kind", "at.start", "at.end")
    per_path = each.groupBy("path").agg(F.array_sort(F.collect_set(span)).alias("found"))
    found = F.coalesce("found", F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_base = F.filter(found, lambda s: s["kind"].isin(*base))
    of_kind = lambda kind: F.filter(found, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base]
    return versions.select("path").join(per_path, "path", "left").select("path", *counts, F.sha2(text(of_base), 256).alias("base_sha256"), text(found).alias("spans"))
