"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(links: DataFrame) -> tuple:
    return tuple(links.select(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first())


def _lowest(sides: DataFrame) -> DataFrame:
    """Each row (a, b) with the smallest b of its a; a join, so that Spark can split an ``a`` with many rows."""
    return sides.join(sides.groupBy("a").agg(F.min("b").alias("low")), "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node it is linked with.

    In turns, every node's larger neighbours and then its smaller ones are linked to
    the smallest node around, until each component is a star.  The links never grow
    in number, and each turn is written to the checkpoint folder.  A link of a node
    with itself or with null is left out; without links the result is empty.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before, now = None, _mark(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = (_lowest(both).where("b > a")
                .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct().checkpoint())
        near = _lowest(wide)
        links = (near.select("a", F.col("low").alias("b"))
                 .unionByName(near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .distinct().checkpoint())
        before, now = now, _mark(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
