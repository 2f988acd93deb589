"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to its smallest neighbour, then its smaller neighbours are.  Each step
is a grouped minimum, folded before the shuffle, and a join that leaves the links of
nodes with very many of them where they are.  The links end as stars
around each component's smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import joined_by_unique, stored


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with the smallest ``low`` of each ``high``."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("found"))
    return joined_by_unique(links, stored(smallest, "smallest-links"), ["high"], "found")


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    return (
        _with_least(both)
        .where("low > high")
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    linked = _with_least(links)
    moved = linked.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(linked.select("high", F.col("least").alias("low"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, smallest) for every node that has a link to a smaller node
    somewhere in its component.

    ``links`` has two bigint columns ``high`` > ``low``.  Nodes absent from the
    result are the smallest of their own component.
    """
    links = stored(links.distinct(), "links")
    before = _digest(links)
    while before[0]:
        links = stored(_link_smaller(_link_larger(links)), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("smallest"))
