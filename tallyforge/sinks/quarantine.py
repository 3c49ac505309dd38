"""Rejected records that wait for repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sinks.batch_log import BATCH, BatchLog


class Quarantine:
    """A batch log of rejects, and what became of them whenever they were drained.

    A drain writes whatever it could not repair as its own batch, so those waiting are the rejects of the last drain and of the
    batches after it. A restart names all that wait from then on. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()):
        self.rejects = BatchLog(spark, root, partition_by)
        self.drains = BatchLog(spark, f"{root}_drains")
        self.restarts = BatchLog(spark, f"{root}_restarts")

    def write(self, rejects: DataFrame, batch_id: int) -> int:
        return self.rejects.write(rejects, batch_id)

    def waiting(self, upto: int | None = None) -> DataFrame:
        """The rejects not yet repaired, as of batch ``upto``."""
        rows = self.rejects.read()
        marks = [log.read().select(BATCH) for log in (self.drains, self.restarts) if log.exists()]
        if upto is not None:
            rows, *marks = (log.where(F.col(BATCH) <= F.lit(upto)) for log in (rows, *marks))
        last = max((mark.agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0] for mark in marks), default=-1)
        return rows.where(F.col(BATCH) >= F.lit(last)).drop(BATCH)

    def restart(self, rejects: DataFrame, batch_id: int) -> None:
        """Let only ``rejects`` wait from batch ``batch_id`` on."""
        self.write(rejects, batch_id)
        self.restarts.write(rejects.sparkSession.range(1), batch_id)

    def drained(self, account: DataFrame, batch_id: int) -> None:
        """Close a drain with its account: what became of the rejects."""
        self.drains.write(account, batch_id)

    def last_account(self) -> DataFrame:
        drains = self.drains.read()
        return drains.join(drains.agg(F.max(BATCH).alias(BATCH)), BATCH, "left_semi").drop(BATCH)
