"""PageRank over the weighted video transition graph.

With uniform teleport and dangling nodes spreading their score uniformly, the
PageRank vector is the normalised solution of the sparse linear system
``x = d * P^T x + 1/N`` where ``P`` holds the out-weight shares and dangling
rows are zero. Iterating that system needs no global total per step (unlike
the textbook update, whose dangling mass is a scalar over all nodes), so each
iteration is one join of scores to edges and one aggregation per target.
Iterations are chained a few at a time per job; the scores are then
checkpointed to the shared checkpoint folder, which bounds the lineage and
means a lost executor costs at most one round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-9
MAX_ITERATIONS = 400
ITERATIONS_PER_ROUND = 15


def _cut(df: DataFrame, held: list) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder. It is persisted
    first, because an eager checkpoint otherwise computes the plan twice (to
    count it and to write it); the cached copy is added to ``held`` and
    released when the computation ends."""
    cached = df.persist()
    held.append(cached)
    return cached.checkpoint()


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    per_round: int = ITERATIONS_PER_ROUND,
    edges_per_partition: int = 2_000_000,
) -> DataFrame:
    """``node, score`` for a graph of ``src, dst, weight`` edges; scores sum
    to 1. Stops when the relative L1 change over a round falls below
    ``tolerance``; raises if that takes more than ``max_iterations``."""
    spark = edges.sparkSession
    held: list = []
    edges = _cut(edges, held)
    m = edges.count()
    # partitions sized to the graph, not to the session default: every
    # iteration is a few stages, and empty tasks would dominate small graphs
    parts = max(1, -(-m // edges_per_partition))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .repartition(parts, "node")
    )
    nodes = _cut(nodes, held)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, score double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    shares = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_share"))
        .repartition(parts, "src")
    )
    shares = _cut(shares, held)

    def step(x: DataFrame) -> DataFrame:
        # scores, shares and nodes are all hash-partitioned by node id into
        # the same number of parts, so only the sum per target shuffles
        sent = shares.join(x.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("x") * F.col("_share")).alias("_c")
        )
        flow = sent.repartition(parts, "node").groupBy("node").agg(F.sum("_c").alias("_in"))
        return nodes.join(flow, "node", "left").select(
            "node", (F.lit(1.0 / n) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("x")
        )

    x = nodes.withColumn("x", F.lit(1.0 / n))
    done = 0
    while done < max_iterations:
        previous = x
        for _ in range(per_round):
            x = step(x)
        x = _cut(x, held)
        done += per_round
        change, total = (
            x.join(previous.withColumnRenamed("x", "_old"), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("_old"))), F.sum("x"))
            .first()
        )
        if change <= tolerance * total:
            break
    else:
        raise RuntimeError(f"scores still change after {done} iterations")
    total = x.agg(F.sum("x")).first()[0]
    for cached in held:
        cached.unpersist()
    return x.select("node", (F.col("x") / F.lit(total)).alias("score"))


def video_transition_rank(edges: DataFrame) -> DataFrame:
    """``cms_id, score, in_weight`` for every video in a transition edge. The
    edges are computed once, for the scores and for the incoming weights."""
    held: list = []
    edges = _cut(edges, held)
    scores = pagerank(edges)
    held.pop().unpersist()
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    return scores.join(incoming, "node", "left").select(
        F.col("node").alias("cms_id"),
        "score",
        F.coalesce(F.col("in_weight"), F.lit(0)).cast("bigint").alias("in_weight"),
    )
