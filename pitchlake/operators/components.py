"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import written_table


def _to_least(links: DataFrame) -> DataFrame:
    """Every link (a, b) with the least b of its a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every node of a link with the least node it is connected to.

    Alternates two steps until the links form stars: every node first hands its
    greater neighbours, then its lesser ones, to the least node around it.  That
    takes about log(n) rounds, also on long chains, and never holds a component
    in one place: the least neighbour is a pre-aggregated minimum, and the join
    that follows can be split where a node has very many links.  Links with a
    NULL end are ignored; a link from a node to itself makes it a component."""
    a, b = F.col(left), F.col(right)
    pairs = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    pairs = written_table(pairs, "components")
    alone = pairs.where("a = b").select("a", "b")
    stars, before = pairs.where("a > b"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        near = _to_least(greater)
        lesser = near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = written_table(lesser.unionByName(near.select("a", F.col("least").alias("b"))).distinct(), "components")
        after = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first()
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("a"), "b").unionByName(alone).distinct()
    return (
        stars.unionByName(roots)
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("component"))
    )
