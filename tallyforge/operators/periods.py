"""The periods in which a key kept the same values, from its versions over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unchanged_periods(versions: DataFrame, key: str, since: str, values: Sequence[str]) -> DataFrame:
    """``key``, the ``values``, and the period ``valid_from``, ``valid_to`` (exclusive; NULL while it lasts) with ``is_current``.

    ``versions`` holds at most one row for each key and instant ``since``. A period starts at a key's first version and at every version whose
    values differ from those before it, NULLs being equal. A window sees one row per key and load, however many rows a load delivers.
    """
    order = Window.partitionBy(key).orderBy(since)
    state = F.struct(*values)
    before = F.lag(state).over(order)
    starts = versions.select(key, *values, since, before.alias("__before")).where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(state))
    periods = starts.select(key, *values, F.col(since).alias("valid_from"), F.lead(since).over(order).alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def valid_at(periods: DataFrame, instant) -> DataFrame:
    """The periods that hold at ``instant``."""
    at = F.lit(instant)
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
