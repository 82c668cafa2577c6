"""Connected components of a graph of links, without gathering any group.

Alternating star operations (Kiveris et al., 2014): every step points each
node's neighbours at the smallest node around it, until each component is a
star around its smallest node. A step only takes minima per node and joins them
back, so a node with very many links is pre-aggregated and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.session import computed_once


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest reachable node.

    ``links`` holds one row per undirected link between the values of ``a`` and
    ``b`` (64-bit integers). Repeated links, both directions and links of a node
    to itself do no harm; rows with a null end are ignored. No links: no rows.
    """
    x, y = F.col(a), F.col(b)
    links = links.filter(x != y).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("low")).distinct()
    state = None
    while True:
        links = computed_once(links)
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return links.select("node", F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        state, links = seen, _lower_star(_upper_star(links))


def _upper_star(links: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours to the smallest node among itself and its neighbours."""
    both = links.union(links.select("low", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return links.join(least.withColumnRenamed("node", "low"), "low").select("node", F.col("least").alias("low")).distinct()


def _lower_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are handed to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").filter("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least.select("node", "least")).distinct()
