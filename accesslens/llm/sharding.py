"""Shards of equal size that keep linked documents together.

Documents link through hubs: all documents of a hub are neighbours. Balanced label
propagation moves them: in every round each document counts in which shards its
neighbours are and asks to move to the most frequent one. A shard admits as many as
its quota has room for, so sizes stay even while the links between shards become
fewer. At the end the documents are laid out by shard and hub and cut into equal
parts, which splits at most one hub per border.

A round is two grouped counts and a join over linked documents only. A hub with a
third of all documents is counted in every task before the shuffle and fills
several shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.tables import documents, kept

SHARDS = 16
ROUNDS = 6
#: How far a shard may exceed an equal share while documents still move.
SLACK = 0.05


def _wishes(state: DataFrame, links: DataFrame, most: float, roomy: list[int]) -> DataFrame:
    """``node, shard, target, party``: where each node's neighbours are most,
    among the ``roomy`` shards if it has any there. Ties are drawn per hub, so that
    neighbours agree and no shard is preferred. Nodes of one party move together: a hub of up to ``most`` nodes, else the node alone."""
    placed = links.join(state, "node")
    around = placed.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("n"))
    best = around.groupBy("hub").agg(
        F.max(F.struct(F.col("shard").isin(roomy).alias("roomy"), "n", F.xxhash64("hub", "shard").alias("draw"), F.col("shard").alias("target"))).alias("best"),
        F.when(F.sum("n") <= most, F.col("hub")).alias("party"))
    chosen = placed.join(best, "hub").groupBy("node", "shard").agg(F.max(F.struct("best", "party")).alias("chosen"))
    return chosen.select("node", "shard", "chosen.best.target", F.coalesce("chosen.party", "node").alias("party"))


def admission(sizes: np.ndarray, flow: np.ndarray, quota: float) -> np.ndarray:
    """The share of arrivals that each shard admits so that none exceeds ``quota``,
    counting what leaves it. ``flow[a, b]`` documents wish to move from a to b."""
    asked, admitted = flow.sum(axis=0), np.ones(len(sizes))
    for _ in range(100):
        over = sizes + asked * admitted - flow @ admitted - quota
        admitted = np.where(over > 0, np.maximum(admitted - over / np.maximum(asked, 1), 0), admitted)
    return admitted


def propagated(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``node, shard`` for the nodes that have a neighbour. ``nodes`` has a column
    ``node``, ``links`` has ``node`` and ``hub``; a node may have several hubs."""
    total = nodes.count()
    quota = total / shards * (1 + SLACK) + 1
    shared = links.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hub")
    links = kept(links.join(shared, "hub").select("node", "hub"), "shard-links")
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard")
    sizes = np.zeros(shards)
    for r in nodes.groupBy(start).agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[r["shard"]] = r["n"]
    state = links.select("node").distinct().select("node", start)
    for turn in range(rounds):
        wishes = kept(_wishes(state, links, quota / 4, np.flatnonzero(sizes < quota - 1).tolist()), "shard-wishes")
        moves = wishes.where("shard != target").groupBy("shard", "target").agg(F.count(F.lit(1)).alias("n")).collect()
        if not moves:
            break
        flow = np.zeros((shards, shards))
        for m in moves:
            flow[m["shard"], m["target"]] = m["n"]
        admitted = admission(sizes, flow, quota)
        sizes = sizes + flow.sum(axis=0) * admitted - flow @ admitted
        share = F.element_at(F.array(*(F.lit(float(a)) for a in admitted)), F.col("target") + 1)
        draw = F.pmod(F.xxhash64("party", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        state = wishes.select("node", F.when(draw < share, F.col("target")).otherwise(F.col("shard")).alias("shard"))
    return state


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``index``, its rows' positions from 0 in the given order. The
    order is made by a distributed sort; only row counts per partition are summed
    centrally."""
    rows = kept(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)
    before, offsets = 0, []
    for r in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        offsets.append((r["part"], before))
        before += r["n"]
    first = df.sparkSession.createDataFrame(offsets, "_part long, _first long")  # one row per partition
    return rows.withColumn("_part", part).join(F.broadcast(first), "_part").withColumn(
        "index", F.col("_first") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_first")


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``; documents
    with equal texts are neighbours.

    Shards hold equally many rows, give or take one; slots count from 0 in each.
    Null and empty texts have size 1 and are neighbours of each other. Repeated
    rows get slots of their own. Other columns are not read."""
    text = F.coalesce("text", F.lit(""))
    nodes = kept(docs.select(
        F.monotonically_increasing_id().alias("node"), F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("hub")), "shard-nodes")
    moved = propagated(nodes.select("node"), nodes.select("node", "hub"), shards)
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    labelled = nodes.join(moved, "node", "left").withColumn("shard", F.coalesce("shard", start))
    total = nodes.count()
    # position i lies in shard i * shards div total, which starts at s * total / shards, rounded up
    return numbered(labelled, "shard", "hub", "doc_id", "node").withColumn(
        "shard", F.expr(f"cast(index * {shards} div {max(total, 1)} as int)")).select(
        "doc_id", "size", "text_crc32", "shard",
        F.expr(f"index - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    return sharded(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
