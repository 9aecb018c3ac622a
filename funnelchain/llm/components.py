"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); a component is named by its least node.

    Each round, every node moves to the least of itself and its neighbours, and
    links follow their ends. The first round orders nodes by number, so a star
    around its least node collapses at once; later rounds order them by a new
    hash each time, so long chains shrink by a constant share a round. Rounds
    end when no link is left. Nodes with very many links cost no more than
    their rows: minima are combined before the shuffle.
    """
    links = scratch.table(links.select("a", "b").where("a <> b").distinct())
    moves, salt = [], 0
    while not links.isEmpty():
        order = F.xxhash64("to", F.lit(salt)) if salt else F.col("to")
        both = links.union(links.select("b", "a")).toDF("node", "to")
        both = both.union(links.select("a", "a")).union(links.select("b", "b"))
        move = scratch.table(both.groupBy("node").agg(F.min(F.struct(order.alias("o"), "to"))["to"].alias("to")))
        moves.append(move)
        left, right = move.toDF("a", "a2"), move.toDF("b", "b2")
        moved = links.join(left, "a").join(right, "b").where("a2 <> b2")
        links = scratch.table(moved.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
        salt += 1
    if not moves:
        return links.toDF("node", "component")
    end = moves.pop()
    while moves:
        end = end.toDF("to", "end")
        end = moves.pop().join(end, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    end = scratch.table(end)  # read twice; without it, the plan would hold all rounds twice
    least = end.groupBy("to").agg(F.min("node").alias("component"))
    return end.join(least, "to").select("node", "component")
