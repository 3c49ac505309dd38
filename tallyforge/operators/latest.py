"""Keep one row per key: the greatest by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest, NULL lowest.

    Uses ``row_number() == 1`` over the key. Spark plans this as a
    ``WindowGroupLimit``: a partial top-1 runs on the map side before the
    shuffle, so repeated deliveries of one key collapse locally and only one
    candidate per key and task is shipped. Rows tied on the whole ``order``
    tuple are equal in it, so the winner is deterministic when ``order`` ends
    with the payload.

    ``count_as`` adds the number of rows of the key; it is computed by a
    separate partial aggregate and joined back on the key, which keeps the
    top-1 pushdown intact.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    best = df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
    if not count_as:
        return best
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    return best.join(counts, list(keys), "inner")


def order_struct(order: Sequence[Column]) -> Column:
    """The comparable tuple of an ordering, for use in ``max``/``min`` aggregates."""
    return F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
