"""Graphs given as tables: connected components of links, and chains of pointers that may end in cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridescope.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    `links` has two columns of node ids; either direction and repeats are fine. Each round points
    every node at its smallest neighbour, follows that pointer once more, and replaces the ends of
    each link by what they point at, until no link joins two nodes. The rounds grow with the
    logarithm of the longest chain. A node with very many links is combined before the shuffle, and
    its share of a join can be split, because pointers are written to the checkpoint folder first.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b")).where("a <> b").distinct())
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lower = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")))
        onward = lower.select(F.col("node").alias("to"), F.col("to").alias("then"))
        pointers = cut_lineage(lower.join(onward, "to").select("node", F.col("then").alias("to")))
        if found is None:
            found = pointers
        else:
            moved = pointers.select(F.col("node").alias("to"), F.col("to").alias("then"))
            found = (found.join(moved, "to", "left").select("node", F.coalesce("then", "to").alias("to")))
            found = cut_lineage(found)
        links = (cut_lineage(links.join(pointers.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                 .join(pointers.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                 .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()))
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.select("node", F.col("to").alias("component"))


def pointer_chains(pointers: DataFrame) -> DataFrame:
    """Where each node's chain of pointers leads, and how many nodes lead to it.

    ``pointers`` holds (node, to) with one row per node; ``to`` is another node, or null at the end of a chain.
    Returns node, ``end`` (the last node of its chain) and ``steps`` to it, both null where the chain runs into a
    cycle; ``network`` (``end``, or the smallest node of a network with a cycle), ``on_cycle``, and ``behind`` (the
    other nodes whose chains pass through this one).

    Each turn doubles the length of the jumps and adds up what lies behind a jump, so the number of joins grows
    with the logarithm of the longest chain, not with its length. Jumps that land on as many nodes as
    jumps half as long land on cycles only: there, and nowhere else, following pointers maps nodes one to one.
    """
    pointers = cut_lineage(pointers.select(F.col("node").cast("bigint").alias("node"), F.col("to").cast("bigint").alias("to")))
    state = pointers.select("node", "to", F.col("node").alias("end"), F.lit(0).cast("bigint").alias("steps"), F.lit(1).cast("bigint").alias("size"))
    jump, before = 1, pointers.count()
    while True:
        state = cut_lineage(state)
        landed = cut_lineage(state.where("to is not null").groupBy(F.col("to").alias("node")).agg(F.sum("size").alias("more")))
        n = landed.count()
        if n in (0, before):
            break
        onward = state.select(F.col("node").alias("to"), F.col("to").alias("then"), F.col("end").alias("then_end"), F.col("steps").alias("then_steps"))
        moved = state.where("to is not null").join(onward, "to").select("node", F.col("then").alias("to"), F.col("then_end").alias("end"),
                                                                         (F.col("then_steps") + jump).alias("steps"), "size")
        # On a cycle, sizes would count nodes again in each turn; they are not used.
        state = (moved.unionByName(state.where("to is null")).join(landed, "node", "left")
                 .withColumn("size", F.least("size", F.lit(1 << 61)) + F.least(F.coalesce("more", F.lit(0)), F.lit(1 << 61))).drop("more"))
        jump, before = 2 * jump, n
    ended = state.where("to is null").select("node", "end", "steps", F.col("end").alias("network"), F.lit(False).alias("on_cycle"), (F.col("size") - 1).alias("behind"))
    if not n:
        return ended
    lost = state.where("to is not null").select("node", "size")
    networks = connected_components(pointers.join(lost.select("node"), "node").select("node", "to")).withColumnRenamed("component", "network")
    sizes = networks.groupBy("network").agg(F.count(F.lit(1)).alias("all"))
    cyclic = (lost.join(networks, "node").join(sizes, "network").join(landed.select("node", F.lit(True).alias("landed")), "node", "left")
              .select("node", F.lit(None).cast("bigint").alias("end"), F.lit(None).cast("bigint").alias("steps"), "network",
                      F.coalesce("landed", F.lit(False)).alias("on_cycle"), (F.when(F.col("landed"), F.col("all")).otherwise(F.col("size")) - 1).alias("behind")))
    return ended.unionByName(cyclic)
