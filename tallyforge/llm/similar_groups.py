"""Connected components of links between rows, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.staging import stored


def components(links: DataFrame) -> DataFrame:
    """The component of each end of ``links`` (a, b), named by its smallest member: columns ``member, component``.

    Every turn takes the smallest name among a member's neighbours, then the name that this name's own
    row has by now, so chains shorten by halves. It ends when a turn changes nothing.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    named = stored(both.groupBy(F.col("a").alias("member")).agg(F.least("member", F.min("b")).alias("component")), "components")
    while True:
        near = (
            both.join(named.select(F.col("member").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("member"))
            .agg(F.min("component").alias("near"))
        )
        lower = named.join(near, "member").select("member", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jump = named.select(F.col("member").alias("component"), F.col("component").alias("further"))
        turn = stored(
            lower.join(jump, "component").select("member", "was", F.least("component", "further").alias("component")), "components"
        )
        named = turn.select("member", "component")
        if turn.filter("was <> component").isEmpty():
            return named
