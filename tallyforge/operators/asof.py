"""Backward as-of join: for each left row, the latest right row at or before it, per key.

Spark has no as-of join, and an equi-join on the key followed by a time
filter would pair every left row with every right row of its key: quadratic
for a hot key. Instead, time is cut into buckets:

1. The latest right row of each (key, bucket) is a partial aggregate.
2. A window per key over those bucket maxima carries the latest right row
   *before* each bucket. It holds at most one row per key and bucket, so its
   size is bounded by the time span covered, not by data volume.
3. Left rows, right rows and that carried-in "seed" row meet in one window
   partitioned by (key, bucket) and ordered by time; the running maximum of
   the right rows is the answer for each left row.

No row is ever paired with more than its own bucket, and a hot key spreads
over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__asof_bucket"
_T = "__asof_time"
_K = "__asof_kind"
_C = "__asof_cand"
_L = "__asof_left"


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def latest_at_or_before(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_values: Sequence[str],
    result: str = "match",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Attach to every left row a struct ``result`` = (``right_time``, *``right_values``).

    It is the right row of the same ``key`` with the greatest
    ``(right_time, right_values...)`` such that ``right_time <= left_time``,
    or NULL when there is none. Left rows whose key or time is NULL get NULL
    without entering the windows.
    Every left row is kept exactly once.
    """
    cand = F.struct(F.col(right_time).alias(right_time), *[F.col(c).alias(c) for c in right_values])
    r = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key), _bucket(F.col(right_time), bucket_seconds).alias(_B), F.col(right_time).alias(_T), cand.alias(_C)
    )
    per_bucket = r.groupBy(key, _B).agg(F.max(_C).alias(_C))
    left_buckets = (
        left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull())
        .select(F.col(key), _bucket(F.col(left_time), bucket_seconds).alias(_B))
        .distinct()
        .withColumn(_C, F.lit(None).cast(per_bucket.schema[_C].dataType))
    )
    keys = per_bucket.unionByName(left_buckets).groupBy(key, _B).agg(F.max(_C).alias(_C))
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    seeds = (
        keys.select(key, _B, F.max(_C).over(before).alias(_C))
        .where(F.col(_C).isNotNull())
        .select(key, _B, F.lit(None).cast("timestamp").alias(_T), F.lit(0).alias(_K), _C)
    )
    # Rows without a key or time can never match; they bypass the windows (a
    # flood of them would otherwise share one partition) and get NULL.
    matchable = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    unmatched = left.where(~matchable).select(
        *[F.col(c) for c in left.columns], F.lit(None).cast(per_bucket.schema[_C].dataType).alias(result)
    )
    left = left.where(matchable)
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    lrows = left.select(
        F.col(key),
        _bucket(F.col(left_time), bucket_seconds).alias(_B),
        F.col(left_time).cast("timestamp").alias(_T),
        F.lit(2).alias(_K),
        F.lit(None).cast(per_bucket.schema[_C].dataType).alias(_C),
        left_struct.alias(_L),
    )
    rrows = r.select(key, _B, _T, F.lit(1).alias(_K), _C)
    union = lrows.unionByName(seeds.unionByName(rrows), allowMissingColumns=True)
    running = (
        Window.partitionBy(key, _B)
        .orderBy(F.col(_T).asc_nulls_first(), F.col(_K))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = union.withColumn(result, F.max(_C).over(running)).where(F.col(_K) == F.lit(2))
    return matched.select(*[F.col(f"{_L}.{c}").alias(c) for c in left.columns], F.col(result)).unionByName(unmatched)
