"""Connected components of a graph whose links are a DataFrame.

Nodes are hung below smaller neighbours in turns (the large-star and small-star
steps of Kiveris et al., 2014) until every component is a star around its
smallest node.  The number of turns grows with the logarithm of a component's
size.

A turn tells each node's links its smallest neighbour.  Aggregation finds that
neighbour before the shuffle, but a join by node would bring all links of a
node into one task.  So the few nodes with very many links are broadcast, and
their links stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbars.session import checkpoint_dir

# Links from which on a node counts as a hub.  Of n links at most n / 256 nodes have as
# many, and at most 20,000 once the bound grows with n.
HUB_LINKS = 256
_HUB_SHARE = 10_000


def _told(links: DataFrame, node: str, least: DataFrame, hub_links: int) -> DataFrame:
    """Links with the ``least`` of their ``node``."""
    hubs = F.broadcast(least.where(F.col("n") >= hub_links).select(node, F.col("least").alias("_hub")))
    marked = links.join(hubs, node, "left")
    others = marked.where("_hub is null").drop("_hub").join(least.where(F.col("n") < hub_links).drop("n"), node)
    return others.select("a", "b", "least").union(marked.where("_hub is not null").select("a", "b", F.col("_hub").alias("least")))


def _hang(links: DataFrame, all_neighbours: bool, hub_links: int) -> DataFrame:
    """Link neighbours of each node to the smallest one around it (the node included).

    With ``all_neighbours`` these are the larger neighbours, else the smaller
    ones and the node itself.
    """
    if all_neighbours:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))
        hung = _told(around.where("b > a"), "a", least, hub_links).select(F.col("least").alias("a"), "b")
    else:
        # Here ``a`` is the smaller end, so b's smaller neighbours are the a's.
        least = links.groupBy("b").agg(F.min("a").alias("least"), F.count("*").alias("n"))
        hung = _told(links, "b", least, hub_links).select(F.col("least").alias("a"), F.col("a").alias("b")).union(least.select("least", "b"))
    return hung.where("a < b").distinct()


def connected_components(links: DataFrame, hub_links: int = HUB_LINKS) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has two columns of one orderable type.  Links of a node with
    itself or null count for nothing; direction and repetition don't matter.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(f"`{a}` is not null and `{b}` is not null").where("a < b").distinct().checkpoint()
    n, before = links.count(), None
    while n:
        links = _hang(links, True, max(hub_links, n // _HUB_SHARE))
        links = _hang(links, False, max(hub_links, n // _HUB_SHARE)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if state == before:
            break
        n, before = state[0], state
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(links.select("a", "a").distinct())
