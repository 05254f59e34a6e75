"""Connected components of an undirected graph given as an edge DataFrame.

Edges are contracted into stars: in turn, every node's larger neighbours and
then its smaller ones are linked to the smallest node among them.  Both
steps keep the components, only ever lower the linked node, and end when
each node is linked to the smallest node of its component.  The number of
rounds grows with the logarithm of the component size, not with the length
of a chain, and no round holds a node's neighbours in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricetrends.session import cut_lineage


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """``hi``, ``lo``: one round over distinct edges with ``hi`` > ``lo``."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
    # Larger neighbours of a node move to the smallest node around it.
    outer = (edges.select(F.col("lo").alias("hi"), F.col("hi").alias("far")).join(smallest, "hi")
             .select(F.col("far").alias("hi"), F.col("m").alias("lo")).distinct())
    # So do its smaller neighbours, and the node itself.
    least = outer.groupBy("hi").agg(F.min("lo").alias("m"))
    inner = outer.join(least, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return inner.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node``, ``component`` for every node that appears in ``edges``.

    ``component`` is the smallest node id in the node's component.  Edges
    with a NULL end are ignored; a node linked only to itself is its own
    component.  Rounds go on until no link changes.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    e = cut_lineage(e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    nodes = e.select(F.col("hi").alias("node")).unionByName(e.select(F.col("lo").alias("node"))).distinct()
    links = e.where(F.col("hi") != F.col("lo"))
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = cut_lineage(_linked_to_smallest(links))
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
