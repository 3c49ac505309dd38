"""The newest valid record per key of a feed, continued batch by batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.latest import latest_per_key
from tallyforge.operators.versions import merge_counts
from tallyforge.sinks.batch_log import BATCH, BatchLog, current_versions


class FeedTable:
    """A keyed table and the quarantine of its feed, under one root folder.

    A batch appends its newest record per key and its rejects; stored batches are never rewritten. A record replaces
    the stored one only if its ``version`` columns are not older, so batches may arrive late or twice.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, version: Sequence[str], columns: Sequence[str]):
        self.key = key
        self.version = tuple(version)
        self.columns = tuple(columns)
        self.records = BatchLog(spark, f"{root}/records")
        self.quarantine = BatchLog(spark, f"{root}/quarantine")

    def merge_results(self, standardized: DataFrame, batch_id: int, build: str) -> DataFrame:
        """What merging a batch changes, for each ``build`` (a day, say) in it as if these were merged one after another.

        Returns ``build, input_rows, rejected_rows, inserted_rows, updated_rows, superseded_rows``; the last four add up to the first. Takes the
        stored table as it was before ``batch_id``, so it may run before or after :meth:`merge`.
        """
        rank = F.struct(*self.version).alias("rank")
        rows = standardized.where("quarantine_reason IS NULL").select(build, self.key, rank)
        stored = None
        if self.records.exists():
            before = self.records.read().where(F.col(BATCH) < F.lit(batch_id))
            stored = current_versions(before, [self.key], [F.col(c) for c in self.version]).select(self.key, rank)
        merged = merge_counts(rows, [self.key], "rank", build, stored).withColumnRenamed("build", "of")
        inputs = standardized.groupBy(F.col(build).cast("string").alias("build")).agg(
            F.count(F.lit(1)).alias("input_rows"), F.count("quarantine_reason").alias("rejected_rows")
        )
        counts = inputs.join(merged, F.col("build").eqNullSafe(F.col("of")), "left").na.fill(0, ["inserted", "updated"])
        beaten = F.col("input_rows") - F.col("rejected_rows") - F.col("inserted") - F.col("updated")
        return counts.select(
            "build", "input_rows", "rejected_rows", F.col("inserted").alias("inserted_rows"), F.col("updated").alias("updated_rows"), beaten.alias("superseded_rows")
        )

    def merge(self, standardized: DataFrame, batch_id: int, reject_columns: Sequence[str]) -> None:
        """Add a batch of standardized records, whose ``quarantine_reason`` is NULL when they are valid."""
        reason = F.col("quarantine_reason")
        newest = latest_per_key(standardized.where(reason.isNull()), [self.key], [F.col(c) for c in self.version])
        self.records.write(newest.select(*dict.fromkeys(self.columns + self.version)), batch_id)
        rejects = standardized.where(reason.isNotNull())
        self.quarantine.write(
            rejects.select(*reject_columns, "quarantine_reason", F.current_timestamp().alias("quarantined_at_utc")), batch_id
        )

    def current(self) -> DataFrame:
        return current_versions(self.records.read(), [self.key], [F.col(c) for c in self.version]).select(*self.columns)
