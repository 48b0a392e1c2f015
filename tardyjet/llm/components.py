"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.llm.storage import stored

# About so many nodes of each key are paired with its others in each round, and all of them in the last one.
_PAIRED = (4, 4, 16, 64, None)


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its
    smallest node.

    Each step points nodes at the smallest node they can see, until every link leads straight
    to its component's smallest node. Rows are only ever links, so a component of any size is
    spread over all tasks. Links with a null end, repeated links and links from a node to
    itself are allowed and change nothing.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        purpose,
    )
    seen = _signature(edges)
    while seen[0]:
        edges = stored(_small_star(_large_star(edges)), purpose)
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _signature(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node next to it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("root").alias("low"))).distinct()


def components_within(
    members: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    purpose: str,
    possible: Callable[[str, str], Column] = lambda a, b: F.lit(True),
) -> DataFrame:
    """``(node, component)`` of nodes that share a key and are ``similar``.

    ``members`` has ``key``, ``node`` and maybe further columns; ``similar`` returns those of the pairs
    ``(a, b)`` that are to be linked. ``possible`` is given the names of two structs of the members' columns and
    rules out pairs beforehand.

    In each round a few nodes of every key are paired with the key's other nodes, and keys whose nodes are all
    connected are left out. In the last round all nodes that are still apart are paired. So a
    large group of like nodes never meets all with all, and no pair is left out.
    """
    me = F.struct(*members.columns)
    placed = members.select("key", me.alias("me"), F.col("node").alias("component"))
    tried = known = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    met_whole = 1  # in keys of so many nodes all have met
    for turn, some in enumerate(_PAIRED):
        apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
        placed = stored(placed.join(apart.where((F.col("low") < F.col("high")) & (F.col("n") > met_whole)).select("key", "n"), "key"), purpose)
        if placed.isEmpty():
            break
        # at first the same nodes for as many keys as can be, which makes few pairs; then others for each key
        draw = F.xxhash64("me.node", F.lit(turn)) if turn == 0 else F.xxhash64("me.node", "key", F.lit(turn))
        drawn = F.pmod(draw, F.lit(1 << 30)) / (1 << 30) * F.col("n") < some if some else F.lit(True)
        a = placed.select("key", F.col("me").alias("a"), F.col("component").alias("of_a"))
        b = placed.where(drawn).select("key", F.col("me").alias("b"), F.col("component").alias("of_b"))
        met = a.join(b, "key").where("of_a <> of_b").where(possible("a", "b"))
        pairs = met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), purpose)
        tried = tried.unionByName(pairs)
        found = connected_components(known.unionByName(similar(pairs)), purpose)
        known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        placed = placed.join(found.withColumnRenamed("component", "found"), F.col("me.node") == F.col("node"), "left").select(
            "key", "me", F.coalesce("found", "me.node").alias("component")
        )
        met_whole = some
    return known.select(F.col("a").alias("node"), F.col("b").alias("component"))
