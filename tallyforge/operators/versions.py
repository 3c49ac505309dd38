"""What a series of builds would have done one after another, worked out for all of them at once.

Each build brings rows for a keyed table, and a key's greatest row by rank is current. The rows that were ever current, each with
the build that brought it and the one that replaced it, tell what every single build changed, without running any of them alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.operators.latest import latest_per_key

#: When a row became current: ``later`` is 0 for rows stored before the first build, ``build`` names the build otherwise.
SINCE = "__since"


def _before_builds():
    return F.struct(F.lit(0).alias("later"), F.lit(None).cast("string").alias("build"))


def since_build(build: str):
    """``SINCE`` of rows that came with their ``build``."""
    return F.struct(F.lit(1).alias("later"), F.col(build).cast("string").alias("build"))


def _in_order(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(SINCE)


def current_rows(
    rows: DataFrame, keys: Sequence[str], rank: str, build: str, stored: DataFrame | None = None, equal_replaces: bool = True
) -> DataFrame:
    """The rows that become current in some build, with ``SINCE``; builds follow each other in the order of ``build``.

    A build's greatest row by ``rank`` becomes current if it isn't below the one that its key has by then. ``stored`` holds the current rows
    before the first build, one for each key. A row of the same rank counts as a new delivery unless ``equal_replaces`` is false. A window sees
    one row for each key and build.
    """
    rows = rows.withColumn(SINCE, since_build(build)).drop(build)
    if stored is not None:
        rows = rows.unionByName(stored.select(*[c for c in rows.columns if c != SINCE]).withColumn(SINCE, _before_builds()))
    rows = rows.repartition(*keys)  # one shuffle for all comparisons of a key
    newest = latest_per_key(rows, [SINCE, *keys], [F.col(rank)])
    held = F.max(rank).over(_in_order(keys).rowsBetween(Window.unboundedPreceding, -1))
    above = F.col(rank) >= F.col("__held") if equal_replaces else F.col(rank) > F.col("__held")
    return newest.withColumn("__held", held).where(F.col("__held").isNull() | above).drop("__held")


def groups_after_builds(current: DataFrame, keys: Sequence[str], area: str, groups: dict[str, str], lasting: DataFrame | None = None) -> DataFrame:
    """Per build the ``touched`` areas, and how many groups they hold after it.

    ``current`` comes from :func:`current_rows`. A build touches the ``area`` (an event date, say) of each row that it makes current and the
    area of the row that this one replaces. ``groups`` names the counts: ``{"customer_rows": "customer_id"}`` counts the distinct customers
    among the rows that are current on touched areas once the build is done. Builds that change nothing have no row. ``lasting`` may hold
    further rows whose keys have no other row: they aren't compared and count from their ``SINCE`` on, or throughout without that column.
    """
    order = _in_order(keys)
    kinds = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(c).cast("string").alias("value")) for name, c in groups.items()])
    lives = current.select(area, SINCE, F.lead(SINCE).over(order).alias("__until"), F.lag(area).over(order).alias("__was"), kinds.alias("__groups"))
    if lasting is not None:
        none = [F.lit(None).cast(lives.schema[c].dataType).alias(c) for c in ("__until", "__was")]
        since = F.col(SINCE) if SINCE in lasting.columns else _before_builds().alias(SINCE)
        lives = lives.union(lasting.select(area, since, *none, kinds.alias("__groups")))
    comes = F.struct(F.col(area).alias("area"), F.col(SINCE).alias("at"), F.lit(1).alias("n"))
    goes = F.struct(F.col(area).alias("area"), F.col("__until").alias("at"), F.lit(-1).alias("n"))
    leaves = F.struct(F.col("__was").alias("area"), F.col(SINCE).alias("at"), F.lit(0).alias("n"))
    steps = (
        lives.select("__groups", F.explode(F.array(comes, goes, leaves)).alias("step"))
        .where("step.area IS NOT NULL AND step.at IS NOT NULL")
        .select("step.*", F.inline("__groups"))
        .repartition("area", "kind", "value")  # one shuffle for the sums and the running totals
    )
    members = steps.groupBy("area", "kind", "value", "at").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("area", "kind", "value").orderBy("at"))
    changes = members.withColumn("total", total).select(
        "area", "kind", "at", ((F.col("total") > 0).cast("int") - (F.col("total") - F.col("n") > 0).cast("int")).alias("n")
    )
    per_area = changes.groupBy("area", "kind", "at").agg(F.sum("n").alias("n"))
    rows = per_area.withColumn("rows", F.sum("n").over(Window.partitionBy("area", "kind").orderBy("at"))).where("at.later = 1")
    counts = [F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("rows"))), F.lit(0)).alias(name) for name in groups]
    return rows.groupBy(F.col("at.build").alias("build")).agg(F.count_distinct("area").alias("touched"), *counts)


def merge_counts(rows: DataFrame, keys: Sequence[str], rank: str, build: str, stored: DataFrame | None = None) -> DataFrame:
    """Per build how many keys it ``inserted`` and how many stored rows it ``updated`` by later ones, even if their values are equal."""
    before = F.lag(F.lit(1)).over(_in_order(keys))
    current = current_rows(rows, keys, rank, build, stored, equal_replaces=False).select(SINCE, before.isNull().alias("new")).where(f"{SINCE}.later = 1")
    return current.groupBy(F.col(f"{SINCE}.build").alias("build")).agg(F.count_if("new").alias("inserted"), F.count_if(~F.col("new")).alias("updated"))
