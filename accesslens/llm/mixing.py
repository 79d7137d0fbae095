"""An order of documents in which every stretch holds its sources in target shares.

Each source's documents are laid end to end and cut into blocks of equal bytes. A
source with weight w gets its k-th block (from 0) released at slot k / w and due by
slot (k + 1) / w. The released block with the earliest deadline takes the next
slot, which keeps every source within one block of its share at any time. When a
source runs out, the others go on with their weights scaled up, so every document
appears exactly once.

Weights are rounded to parts of ``PERIOD`` slots. The schedule then repeats after
a period, and only one period per phase is computed, however many blocks there
are. The driver holds one row per source. Positions within a source are running
sums over hashed buckets of bounded size, so a source with a third of all rows is
spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import documents

BLOCK_BYTES = 256 << 10
PERIOD = 1000
BUCKET_ROWS = 20_000
#: Without given weights a source counts with this power of its bytes: rare
#: sources are brought forward, large ones still lead.
FLATTENING = 0.5


def whole_parts(weights: dict[str, float], period: int) -> dict[str, int]:
    """Weights as whole slots of a period, one at least, by largest remainder."""
    total = sum(weights.values())
    period = max(period, len(weights))
    exact = {s: max(1.0, w / total * period) for s, w in weights.items()}
    scale = (period - len(weights)) / max(sum(exact.values()) - len(weights), 1e-9)
    exact = {s: 1 + (x - 1) * scale for s, x in exact.items()}
    parts = {s: int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (parts[s] - exact[s], s))
    for s in by_rest[: period - sum(parts.values())]:
        parts[s] += 1
    return parts


def one_period(parts: dict[str, int]) -> dict[str, list[int]]:
    """The slots that each source gets in one period, earliest deadline first."""
    period = sum(parts.values())
    slots: dict[str, list[int]] = {s: [] for s in parts}
    for t in range(period):
        due = [(-(-(len(slots[s]) + 1) * period // q), s) for s, q in parts.items() if len(slots[s]) * period // q <= t]
        slots[min(due)[1]].append(t)
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, float], period: int = PERIOD) -> list[tuple]:
    """Rows (source, first_block, first_slot, period, slots), one per source and
    phase; a phase ends when one of its sources has no block left."""
    left, used, now, rows = {s: n for s, n in blocks.items() if n > 0}, dict.fromkeys(blocks, 0), 0, []
    while left:
        slots = one_period(whole_parts({s: weights[s] for s in left}, period))
        length = sum(map(len, slots.values()))
        rows += [(s, used[s], now, length, slots[s]) for s in left]
        over = min((n - 1) // len(slots[s]) * length + slots[s][(n - 1) % len(slots[s])] + 1 for s, n in left.items())
        for s in list(left):
            done = over // length * len(slots[s]) + sum(t < over % length for t in slots[s])
            used[s] += done
            left[s] -= done
            if not left[s]:
                del left[s]
        now += over
    return rows


def _sized(docs: DataFrame, source: str) -> DataFrame:
    return docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))


def placed(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source",
           block_bytes: int = BLOCK_BYTES, period: int = PERIOD) -> DataFrame:
    """``row`` (all columns of ``docs``), ``source``, ``size`` in bytes, ``block``,
    ``slot`` and ``place``, a number that sorts the documents into the mix.

    ``weights`` must cover every source; null counts as the source ``''``. A text
    longer than a block also uses up its source's next blocks. Null and empty
    texts have size 1. Equal rows follow each other within their source."""
    spark = docs.sparkSession
    narrow = docs.select(source, "text")
    sources = _sized(narrow, source).groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    if not sources:
        return _sized(docs, source).select("row", "source", "size", *(F.lit(0).cast("long").alias(c) for c in ("block", "slot", "place")))
    buckets = sum(s["n"] for s in sources) // BUCKET_ROWS + 1

    hashed = _sized(docs, source).withColumn("order", F.xxhash64("row.doc_id", F.octet_length("row.text")))
    hashed = hashed.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    totals = hashed.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    before = totals.select("source", "bucket", (F.sum("total").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("total")).alias("before"))
    running = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "row.doc_id")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = hashed.withColumn("running", running).join(before, ["source", "bucket"]).withColumn(
        "start", F.col("before") + F.col("running") - F.col("size"))

    weights = weights or {s["source"]: s["size"] ** FLATTENING for s in sources}
    plan = spark.createDataFrame(
        schedule({s["source"]: math.ceil(s["size"] / block_bytes) for s in sources}, weights, period),
        "source string, first_block long, first_slot long, period long, slots array<long>")
    # one row per source, each with at most one phase per source
    phases = plan.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("first_block", "first_slot", "period", "slots"))).alias("phases"))
    block = F.floor(F.col("start") / block_bytes).cast("long")
    phase = F.element_at(F.filter("phases", lambda p: p["first_block"] <= F.col("block")), -1)
    return start.withColumn("block", block).join(F.broadcast(phases), "source").withColumn("phase", phase).withColumn(
        "slot", _slot(F.col("phase"), F.col("block"))).select(
        "row", "source", "size", "block", "slot",
        (F.col("slot") * block_bytes + F.col("start") % block_bytes).alias("place"))


def _slot(phase: Column, block: Column) -> Column:
    k, parts = block - phase["first_block"], F.size(phase["slots"])
    return phase["first_slot"] + F.floor(k / parts) * phase["period"] + F.get(phase["slots"], (k % parts).cast("int"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix of all sources: source, size in bytes, block
    within the source, slot of the schedule and ``place`` to sort by."""
    return placed(documents(spark, tables_dir)).select("row.doc_id", "source", "size", "block", "slot", "place")


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` in the order of the mix: partitions are consecutive stretches of it,
    so each file written from them holds all sources in their shares."""
    return placed(docs).repartitionByRange("place").sortWithinPartitions("place").select("row.*")
