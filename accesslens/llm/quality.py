"""Quality rules for documents, with a second verdict on whole hosts.

Every document is measured and held against fixed rules. Failures are then
counted per host. A host's failure rate is shrunk towards the rate of the whole
corpus by a beta prior fitted to the hosts themselves, so that one bad page does
not condemn a small host; hosts whose shrunk rate stays above ``max_host_rate``
are rejected with all their documents.

Texts are measured in one pass over Arrow batches. The narrow measurements are
kept as a scratch table, so the host step does not read the texts again. Host
counts are pre-aggregated in each task; a host with a third of all documents
sends one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import words as W
from accesslens.llm.tables import ROW, documents, kept, numbered

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50
MAX_HOST_RATE = 0.8
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with a document and a key: which have an equal one in their
    document, and which have an equal one before them there."""
    if not len(key):
        return np.zeros(0, bool), np.zeros(0, bool)
    own = W.mixed(key ^ W.mixed(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later = np.zeros(len(key), bool)
    later[order[1:]] = same
    any_equal = later.copy()
    any_equal[order[:-1]] |= same
    return any_equal, later


def measure(texts: W.Texts) -> dict[str, np.ndarray]:
    """The measures of each text; see ``document_quality`` for what they count."""
    n, data = len(texts), texts.data
    words = W.words(texts)
    first, window = W.windows(words, 3)
    again, _ = repeated(words.doc[first], window)
    covered = np.zeros(len(words.doc), bool)
    for k in range(3):
        covered[first[again] + k] = True
    start, end, doc = W.ranges(data != 10, texts.offsets)
    spoken = W.per_doc(~W.SPACE[data], np.append(start, len(data))) > 0 if len(start) else np.zeros(0, bool)
    start, end, doc = start[spoken], end[spoken], doc[spoken]
    _, later = repeated(doc, W.ByteHashes(data).of(start, end))
    return {
        "n_words": np.bincount(words.doc, minlength=n),
        # bytes 10xxxxxx continue a code point
        "word_chars": W.per_doc(~W.SPACE[data] & ((data & 0xC0) != 0x80), texts.offsets),
        "n_symbols": W.per_doc(SYMBOLS[data], texts.offsets),
        "n_dup_lines": np.bincount(doc[later], minlength=n),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in W.chunks(batch.column("text")):
            measures = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], batch.column("host")[rows],
                 *(pa.array(measures[m].astype(np.int64)) for m in MEASURES)],
                names=["doc_id", "host", *MEASURES])


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the measures of every document, with ``base_failed``."""
    out = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text").mapInArrow(
        _measure_batches, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))
    return out.withColumn("short", F.col("n_words") < MIN_WORDS).withColumn(
        "repetitive", 100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")).withColumn(
        "base_failed", F.col("short") | F.col("repetitive"))


def host_verdicts(measures: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures by rule, ``failure_rate`` after
    shrinking and ``host_kept``.

    The beta prior has the mean of all hosts' documents; its weight, in
    documents, follows from how much the hosts' rates differ beyond what chance
    explains (method of moments), between 1 and 1000."""
    hosts = measures.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.col("short").cast("long")).alias("n_short"),
        F.sum(F.col("repetitive").cast("long")).alias("n_repetitive"),
        F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    p = F.col("n_failed") / F.col("n_docs")
    corpus = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        (F.sum(F.col("n_docs") * p * p) / F.sum("n_docs")).alias("square"),
        (F.count(F.lit(1)) / F.sum("n_docs")).alias("chance"))
    # variance between hosts = v; of a beta with weight w: mean * (1 - mean) / (w + 1)
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.col("square") - F.col("mean") * F.col("mean") - spread * F.col("chance")
    weight = F.when(between > 0, F.least(F.lit(1000.0), F.greatest(F.lit(1.0), spread / between - 1))).otherwise(1000.0)
    prior = corpus.select(F.coalesce("mean", F.lit(0.0)), weight).first()  # two numbers
    rate = (F.col("n_failed") + prior[0] * prior[1]) / (F.col("n_docs") + prior[1])
    return hosts.withColumn("failure_rate", rate).withColumn("host_kept", F.col("failure_rate") <= max_host_rate)


def judged(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """doc_id, measures, ``base_failed``, ``failure_rate`` of the host and ``kept``
    for every row of ``docs``.

    A null text has no words and fails; a document without a host is judged by
    its own rules alone and has no ``failure_rate``. Repeated rows are judged and
    counted one by one. Other columns of ``docs`` are not read. An empty table
    gives an empty result."""
    measures = kept(measured(docs, host), "quality")
    verdicts = host_verdicts(measures, max_host_rate).select("host", "failure_rate", "host_kept")
    return measures.join(verdicts, "host", "left").select(
        "doc_id", *MEASURES, "base_failed", "failure_rate",
        (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document.

    n_words; word_chars, the code points in words; n_symbols, the characters
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words inside three-word windows that occur at least twice in
    the text. ``base_failed``: under 50 words, or more than half of them repeated.
    ``kept``: neither the document's own rules nor its host's rate reject it."""
    return judged(documents(spark, tables_dir))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that ``judged`` keeps, with their columns unchanged. Each row
    is kept or dropped by itself, also where ids are missing or repeat."""
    rows = numbered(docs)
    good = judged(rows.withColumn("doc_id", F.col(ROW))).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(good, ROW, "left_semi").select(*docs.columns)
