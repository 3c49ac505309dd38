"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.sinks.lake import Lake


def connected_components(links: DataFrame) -> DataFrame:
    """``member, component`` for every id in ``links`` (a, b) but the smallest of each component, which gives it its name.

    Every turn hangs the larger neighbours of each id on the smallest id it knows, then the smaller ones as well, until each component is
    a star around its smallest id. The links never become more, and a long chain shrinks quickly. They are written after each turn, so a
    lost executor costs one turn at most.
    """
    lake = Lake.fresh(links.sparkSession, "components")
    lake.replace(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    while True:
        before = lake.read("links")
        lake.replace(_towards_smaller(_towards_larger(before)), "links")
        after = lake.read("links")
        if after.count() == before.count() and after.join(before, ["high", "low"], "left_anti").isEmpty():
            return after.select(F.col("high").alias("member"), F.col("low").alias("component"))


def _towards_larger(links: DataFrame) -> DataFrame:
    """Each id's larger neighbours, linked with the smallest id among it and all its neighbours."""
    smallest = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("root"))
    rooted = links.join(smallest, "low", "left")
    return rooted.select("high", F.coalesce("root", "low").alias("low")).distinct()


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Each id and its smaller neighbours, linked with the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    others = links.join(smallest, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return others.union(smallest.select("high", F.col("root").alias("low"))).distinct()
