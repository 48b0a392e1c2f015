"""The airport route network: components, PageRank, hop distances and two-leg reach.

The graph has a directed edge A -> B for every origin/destination pair with at least
one flight row (cancelled or not) whose codes are both set and differ. Edges are
built by one partial aggregation over the flights, so the graph is as large as the set
of distinct routes, never as large as the flights. Iterative algorithms run as
DataFrame joins and aggregations over those edges; every few rounds the working table
is checkpointed to the shared checkpoint folder so lineage stays short and a lost
executor only costs the rounds since the last checkpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 5


def route_edges(flights: DataFrame, origin: str = "origin_airport_id", dest: str = "dest_airport_id") -> DataFrame:
    """Directed edges ``src, dst, weight`` (weight = flight rows, repeats included)."""
    rows = flights.filter(F.col(origin).isNotNull() & F.col(dest).isNotNull() & (F.col(origin) != F.col(dest)))
    return rows.groupBy(F.col(origin).alias("src"), F.col(dest).alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Checkpoints every ``CHECKPOINT_EVERY`` rounds (reliable, to the shared folder)."""
    return df.checkpoint(eager=True) if round_no % CHECKPOINT_EVERY == 0 else df


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """A round's result: cached for the next round, and every ``CHECKPOINT_EVERY`` rounds
    also checkpointed reliably so lineage stays short. A lost cached block is rebuilt
    from the last checkpoint."""
    return df.checkpoint(eager=True) if round_no % CHECKPOINT_EVERY == 0 else df.persist()


def _release(df: DataFrame | None) -> None:
    if df is not None:
        df.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """``Airport, Component, Size``: direction ignored, Component = smallest code in the group.

    Minimum-label propagation: every node repeatedly takes the smallest label among
    itself and its neighbours until no label changes. Rounds grow with the graph's
    diameter, which is small for route networks.
    """
    edges = edges.select("src", "dst").checkpoint(eager=True)
    undirected = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = undirected.distinct().checkpoint(eager=True)
    labels = _nodes(edges).select("node", F.col("node").alias("label")).checkpoint(eager=True)
    previous = None
    for round_no in count(1):
        offered = undirected.join(labels, undirected.src == labels.node).select(
            F.col("dst").alias("node"), F.col("label").alias("offer")
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = _keep(
            labels.join(best, "node", "left").select(
                "node",
                F.least("label", F.coalesce("offer", "label")).alias("label"),
                F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("changed"),
            ),
            round_no,
        )
        changed = updated.agg(F.max(F.col("changed").cast("int"))).first()[0]
        _release(previous)
        previous = updated
        labels = updated.select("node", "label")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("Size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("Airport"), F.col("label").alias("Component"), "Size"
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """Weighted PageRank ``Airport, Rank`` with ranks summing to 1.

    Each node passes ``damping`` of its rank to its successors in proportion to edge
    weight; a node without outgoing edges spreads it evenly over all nodes; every node
    also receives ``(1 - damping) / N``. Power iteration stops once no rank changes by
    more than ``tol`` of itself in a round; the remaining error is then below
    ``tol * damping / (1 - damping)`` relative. Each round is one join and one
    aggregation over the edges plus one small job that reads the round's largest change
    and the rank held by nodes without outgoing edges.
    """
    edges = edges.checkpoint(eager=True)
    nodes = _nodes(edges).checkpoint(eager=True)
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    shares = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
        .checkpoint(eager=True)
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ).checkpoint(eager=True)
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    teleport = (1.0 - damping) / n
    previous = None
    for round_no in count(1):
        base = teleport + damping * dangling / n
        passed = (
            shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("rank")).alias("incoming"))
        )
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))
        updated = _keep(
            ranks.join(passed, "node", "left").select(
                "node", "has_out", new_rank.alias("rank"), (F.abs(new_rank - F.col("rank")) / new_rank).alias("delta")
            ),
            round_no,
        )
        stats = updated.agg(F.max("delta"), F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        _release(previous)
        previous = updated
        ranks = updated.drop("delta")
        dangling = stats[1] or 0.0
        if stats[0] < tol:
            break
    return ranks.select(F.col("node").alias("Airport"), F.col("rank").alias("Rank"))


def busiest_origin(flights: DataFrame, origin: str = "origin_airport_id"):
    """The origin code with most rows, ties to the smallest code (None when there are no rows)."""
    per = flights.filter(F.col(origin).isNotNull()).groupBy(origin).agg(F.count(F.lit(1)).alias("n"))
    top = per.orderBy(F.desc("n"), F.asc(origin)).limit(1).collect()
    return top[0][origin] if top else None


def hop_distances(edges: DataFrame, start) -> DataFrame:
    """``Airport, Hops``: fewest directed edges from ``start`` to every reachable node.

    Breadth-first search: each round expands the newest frontier by one edge and keeps
    nodes not reached before.
    """
    spark = edges.sparkSession
    pairs = edges.select("src", "dst").checkpoint(eager=True)
    reached = spark.createDataFrame([(start, 0)], "node bigint, hops int")
    if pairs.filter((F.col("src") == F.lit(start)) | (F.col("dst") == F.lit(start))).limit(1).count() == 0:
        return reached.limit(0).select(F.col("node").alias("Airport"), F.col("hops").alias("Hops"))
    frontier = reached
    for hops in count(1):
        step = frontier.join(pairs, frontier.node == pairs.src).select(F.col("dst").alias("node")).distinct()
        new = step.join(reached, "node", "left_anti").withColumn("hops", F.lit(hops)).persist()
        if new.count() == 0:
            new.unpersist()
            break
        reached = _cut(reached.unionByName(new), hops)
        frontier = new
    return reached.select(F.col("node").alias("Airport"), F.col("hops").cast("int").alias("Hops"))


def two_leg_reach(edges: DataFrame) -> DataFrame:
    """``Airport, Direct, WithinTwo`` for every node with an outgoing edge.

    Neighbour sets are kept as sparse bitmaps: one row per (node, 64-code word) with a
    64-bit mask. Two-leg reach ORs the bitmaps of a node's direct neighbours, so each
    edge carries at most one row per word of its target's neighbour set rather than one
    row per pair of neighbours.
    """
    edges = edges.select("src", "dst").checkpoint(eager=True)
    word = F.floor(F.col("dst") / 64)
    bit = F.expr("shiftleft(cast(1 as bigint), cast(pmod(dst, 64) as int))")
    direct_bits = edges.groupBy("src", word.alias("word")).agg(F.bit_or(bit).alias("mask"))
    via = (
        edges.select(F.col("src").alias("origin"), F.col("dst").alias("mid"))
        .join(direct_bits.withColumnRenamed("src", "mid"), "mid")
        .select("origin", "word", "mask")
    )
    own = direct_bits.select(F.col("src").alias("origin"), "word", "mask")
    both = own.unionByName(via).groupBy("origin", "word").agg(F.bit_or("mask").alias("mask"))
    self_word = F.floor(F.col("origin") / 64)
    self_bit = F.expr("shiftleft(cast(1 as bigint), cast(pmod(origin, 64) as int))")
    without_self = F.when(F.col("word") == self_word, F.col("mask").bitwiseAND(F.bitwise_not(self_bit))).otherwise(F.col("mask"))
    within_two = both.groupBy("origin").agg(F.sum(F.bit_count(without_self)).cast("long").alias("WithinTwo"))
    direct = edges.groupBy("src").agg(F.count(F.lit(1)).alias("Direct"))
    return direct.join(within_two, direct.src == within_two.origin).select(
        F.col("src").alias("Airport"), "Direct", "WithinTwo"
    )
