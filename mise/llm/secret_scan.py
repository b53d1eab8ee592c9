"""Secrets in texts, found once for each distinct text and each version of the rules.

A ledger table holds the findings for every text ever scanned, under the
text's SHA-256.  A run scans only texts that the ledger lacks for the current
rules, and joins the findings back to every path that holds the text.
Everything here is a built-in DataFrame expression.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators.joins import join_checked
from mise.session import path_exists

_SPANS = "array<struct<start:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters.

    A text without a match of ``likely`` cannot hold one.
    """

    kind: str
    pattern: str
    group: int
    min_chars: int
    likely: str


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14}"),
    Rule("hex", "[0-9a-f]+", 0, 16, "[0-9a-f]{16}"),
)
# Change with every change to RULES, so that texts scanned before are scanned again.
RULES_VERSION = "1"


def _likely(text: Column, rule: Rule) -> Column:
    """Whether a text can hold such a secret; spares most texts the search for positions."""
    return text.rlike(rule.likely)


def spans_of(text: Column, rule: Rule) -> Column:
    """Array of ``(start, kind, end)`` in code points: leftmost matches without overlap, short ones dropped."""
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    located = F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["gap"]) + F.coalesce(F.length(m["match"]), F.lit(0))).alias("at"),
            F.when(
                F.length(m["value"]) >= rule.min_chars,
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(m["gap"])).alias("start"),
                            F.lit(rule.kind).alias("kind"),
                            (done["at"] + F.length(m["gap"]) + F.length(m["match"])).alias("end"),
                        )
                    ),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(_likely(text, rule), located).otherwise(F.array().cast(_SPANS))


def blob_id(text: Column) -> Column:
    """The address of a text: the SHA-256 of its UTF-8 bytes.  A null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    """The ledger table ``(blob, rules_version, spans)``; None before the first run."""
    if not path_exists(spark, ledger_dir):
        return None
    # The schema is declared, since a run that failed may have left a folder without a file.
    return spark.read.schema(f"blob string, rules_version string, spans {_SPANS}").option("recursiveFileLookup", "true").parquet(ledger_dir)


def scan_new_blobs(versions: DataFrame, text_col: str, ledger_dir: str) -> DataFrame:
    """Scan the texts that the ledger lacks for the current rules, add them to it, and return the ledger for these rules.

    Each run writes a folder of its own, so a run that failed and is repeated
    leaves the earlier entries alone.  An empty table adds nothing.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    blobs = versions.select(blob_id(text).alias("blob"), text.alias("text"))
    known = read_ledger(spark, ledger_dir)
    if known is not None:
        blobs = blobs.join(known.where(F.col("rules_version") == RULES_VERSION).select("blob"), "blob", "left_anti")
    spans = F.array_sort(F.concat(*[spans_of(F.col("text"), rule) for rule in RULES]))
    scanned = blobs.dropDuplicates(["blob"]).select("blob", F.lit(RULES_VERSION).alias("rules_version"), spans.alias("spans"))
    scanned.write.parquet(os.path.join(ledger_dir, f"run-{uuid.uuid4().hex}"))
    ledger = read_ledger(spark, ledger_dir)
    return ledger.where(F.col("rules_version") == RULES_VERSION).dropDuplicates(["blob"])


def secrets_by_path(versions: DataFrame, path_col: str, text_col: str, ledger_dir: str) -> DataFrame:
    """Findings for every version of every path: ``(path, blob, spans)``, one row for each input row.

    ``spans`` are ``(start, kind, end)`` in code points, end exclusive, by start;
    empty for a text without secrets.  A null text counts as empty, null paths
    and repeated rows are kept, and other columns are ignored.
    """
    ledger = scan_new_blobs(versions, text_col, ledger_dir).where(F.size("spans") > 0).select("blob", "spans")
    paths = versions.select(F.col(f"`{path_col}`").alias("path"), blob_id(F.col(f"`{text_col}`")).alias("blob"))
    return join_checked(paths, ledger, "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def span_digests(findings: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text, ``kind:start:end`` joined by commas."""
    order = F.array(*[F.lit(rule.kind) for rule in RULES])
    ranked = F.array_sort(
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    spans = F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", _is(r.kind))).cast("bigint").alias(f"n_{r.kind}") for r in RULES]
    return findings.select(F.col("path").alias("doc_id"), *counts, spans.alias("spans")).select(
        "doc_id", *[f"n_{r.kind}" for r in RULES], F.sha2("spans", 256).alias("base_sha256"), "spans"
    )
