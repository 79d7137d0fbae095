"""Secret scans that read each distinct text once per version of the rules.

Texts are addressed by their SHA-256. A ledger lists which blobs were scanned
with which rule version and what was found; a run scans only blobs that the
ledger lacks and joins the findings back to every document that holds the blob.
Versions of one path over time are simply more rows with other texts.

Everything runs as built-in expressions. Spans come from splitting the text at
its matches: the lengths of the pieces and of the matches add up to positions.
Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.tables import documents, kept

RULES_VERSION = "1"

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kind, pattern, and for patterns whose match only counts from some length of a
#: group on, that group and length. Findings are listed in this order.
RULES = [
    ("assign", _ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 0),
    ("hex", r"[0-9a-f]{24,}", 0, 0),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
]
BASE_KINDS = ["assign", "access", "hex"]

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule, leftmost first and not overlapping. A match whose group
    is too short is dropped only after the search has moved past it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(found, F.length)
    # where a match ends: all pieces up to it and all matches up to it
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), lengths, lambda gap, own: F.struct(gap.alias("gap"), own.alias("own")))
    ends = F.aggregate(
        steps, F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda out, s: F.concat(out, F.array(F.struct(
            (F.coalesce(F.try_element_at(out, F.lit(-1))["end"], F.lit(0)) + s["gap"]).alias("start"),
            (F.coalesce(F.try_element_at(out, F.lit(-1))["end"], F.lit(0)) + s["gap"] + s["own"]).alias("end")))))
    spans = F.transform(ends, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    if least:
        long = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda g: F.length(g) >= least)
        spans = F.transform(
            F.filter(F.arrays_zip(spans.alias("span"), long.alias("long")), lambda x: x["long"]), lambda x: x["span"])
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(f"cast(array() as {SPANS})"))


def spans_in(text: Column) -> Column:
    """All spans of all rules, by start, then in the order of ``RULES``."""
    return F.array_sort(F.concat(*(_matches(text, i, *rule) for i, rule in enumerate(RULES))))


def address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, rules_version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows (``blob, rules_version, spans``) for the blobs of ``docs`` that
    ``ledger`` has not seen with these rules. Append them to the ledger.

    Equal texts are reduced to one within each task first, so a text with
    millions of copies sends one row per task. A null text is an empty blob."""
    # text depends on its address alone, so any copy will do
    blobs = docs.select(address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == rules_version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    return blobs.dropDuplicates(["blob"]).select(
        "blob", F.lit(rules_version).alias("rules_version"), spans_in(F.col("text")).cast(SPANS).alias("spans"))


def findings(docs: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
    """doc_id and spans of every row of ``docs``, from a ledger that covers them."""
    known = ledger.where((F.col("rules_version") == rules_version) & (F.size("spans") > 0)).select("blob", "spans")
    return docs.select("doc_id", address(F.col("text")).alias("blob")).join(known, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of key assignments, access keys and long
    hexadecimal runs, a digest of where these three kinds stand, and the list of
    all spans. Null and empty texts hold none; each row gets its own result, also
    where texts or ids repeat."""
    docs = documents(spark, tables_dir)
    ledger = kept(scan_new(docs), "secrets")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return findings(docs, ledger).select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def _redacted(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every stretch that spans cover replaced by one mark."""
    start = F.expr("named_struct('at', 0, 'out', '')")
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)))
        .otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all rows and columns stay."""
    ledger = kept(scan_new(docs), "secrets").where(F.size("spans") > 0)
    found = ledger.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    return docs.join(found, address(F.col("text")) == F.col("_blob"), "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_redacted(F.col("text"), F.col("_spans"), mark))
    ).select(*docs.columns)
