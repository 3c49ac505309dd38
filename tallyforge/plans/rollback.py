"""Take back a faulty ingestion day: Bronze without it, and Silver and Gold as if it had never come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans.incremental import TransactionLake
from tallyforge.plans.silver import standardize_transactions, valid_rows
from tallyforge.sinks.batch_log import BATCH, BatchLog

FAULTY_DATE = "2026-03-10"


class StoredBronze:
    """The Bronze table by ingest date. A withdrawn date's files stay, but its rows loaded until then are never read again."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows_log = BatchLog(spark, f"{root}/bronze/transactions", ["bronze_ingest_date"])
        self.withdrawals = BatchLog(spark, f"{root}/bronze/withdrawn_dates")

    def load(self, bronze: DataFrame, batch_id: int) -> None:
        self.rows_log.write(bronze, batch_id)

    def rows(self) -> DataFrame:
        """All rows but the withdrawn ones; both conditions are on partitions, so their files aren't opened."""
        rows = self.rows_log.read()
        if self.withdrawals.exists():
            for gone in self.withdrawals.read().collect():  # one row for each withdrawal ever made
                hidden = F.col("bronze_ingest_date").eqNullSafe(F.lit(gone.ingest_date)) & (F.col(BATCH) < F.lit(gone[BATCH]))
                rows = rows.where(~hidden)
        return rows.drop(BATCH)

    def of_date(self, ingest_date: str) -> DataFrame:
        return self.rows().where(F.col("bronze_ingest_date") == F.lit(ingest_date))

    def withdraw(self, ingest_date: str, batch_id: int) -> None:
        session = self.rows_log.spark
        self.withdrawals.write(session.range(1).select(F.lit(ingest_date).alias("ingest_date")), batch_id)


def withdraw_date(lake: TransactionLake, bronze: StoredBronze, ingest_date: str, batch_id: int) -> DataFrame:
    """Withdraw ``ingest_date`` from all layers, as batch ``batch_id``; returns what became of each transaction it had delivered."""
    withdrawn = valid_rows(standardize_transactions(bronze.of_date(ingest_date), lake.as_of, lake.late_days)).select("transaction_id").distinct()
    bronze.withdraw(ingest_date, batch_id)
    lake.withdraw(ingest_date, bronze.rows(), batch_id)
    before = lake.silver(batch_id - 1).select(
        "transaction_id",
        (F.col("bronze_ingest_date") == F.lit(ingest_date)).alias("was_current"),
        *[F.col(c).alias(f"previous_{c}") for c in ("amount", "status", "event_date")],
    )
    after = lake.silver(batch_id).select("transaction_id", "amount", "status", "event_date", "bronze_ingested_at_utc")
    outcome = F.when(F.col("bronze_ingested_at_utc").isNull(), "removed").when(F.col("was_current"), "restored").otherwise("unchanged")
    return withdrawn.join(before, "transaction_id").join(after, "transaction_id", "left").select(
        "transaction_id", outcome.alias("outcome"), "previous_amount", "previous_status", "previous_event_date",
        "amount", "status", "event_date", "bronze_ingested_at_utc",
    )


def ingest_rollback(spark: SparkSession, data_dir: str, ingest_date: str = FAULTY_DATE) -> DataFrame:
    """What became of every transaction delivered on a faulty day once that day was withdrawn."""
    lake = TransactionLake.fresh(spark)
    bronze = StoredBronze(spark, lake.root)
    bronze.load(presets.bronze_transactions(spark, data_dir), 0)
    lake.apply(bronze.rows(), 0)
    return withdraw_date(lake, bronze, ingest_date, 1)
