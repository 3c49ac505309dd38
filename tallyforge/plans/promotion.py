"""Promotion of daily batches through quality gates: what fails a blocker rule reaches neither Silver nor Gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators.latest import latest_per_key
from tallyforge.operators.quality import Rule, failures_by_severity, rules_from_table
from tallyforge.plans.incremental import TransactionLake
from tallyforge.plans.silver import delivery_order, standardize_transactions, valid_rows
from tallyforge.sinks.batch_log import BATCH, BatchLog
from tallyforge.sources.tables import read_table

DATE = "bronze_ingest_date"


class GatedPromotion:
    """Takes Bronze batches into a lake, each ingest date on its own merits.

    The Bronze gate looks at a date's rows, the Silver gate at its valid rows, one for each transaction. A date that fails a blocker rule stops
    there; other dates go on. A held date can be promoted again later: the newest delivery of a transaction wins in whatever order
    dates arrive.
    """

    def __init__(self, lake: TransactionLake, rules: Sequence[Rule]):
        self.lake = lake
        self.rules = list(rules)
        self.staged = BatchLog(lake.spark, f"{lake.root}/staging/transactions", [DATE])
        self.gates = BatchLog(lake.spark, f"{lake.root}/ops/dq_metrics", ["layer"])

    def _gate(self, rows: DataFrame, dates: DataFrame, layer: str, batch_id: int) -> DataFrame:
        """Record the verdict of every date in ``dates`` and return the dates that pass."""
        counts = failures_by_severity(rows, [r for r in self.rules if r.suite == layer], DATE)
        numbers = [c for c in counts.columns if c != DATE]
        found = dates.join(counts.withColumnRenamed(DATE, "of"), F.col(DATE).eqNullSafe(F.col("of")), "left").drop("of").na.fill(0, numbers)
        verdicts = found.withColumn("promoted", F.col("blocker_failures") == 0).withColumn("layer", F.lit(layer))
        self.gates.write(verdicts, batch_id)
        return self.gates.batch(batch_id).where((F.col("layer") == layer) & F.col("promoted")).select(DATE)

    def promote(self, bronze: DataFrame, batch_id: int) -> DataFrame:
        """Stage, check and publish the batches in ``bronze``, one or many ingest dates; returns every gate's decision."""
        passed = self._gate(bronze, bronze.select(DATE).distinct(), "bronze", batch_id)
        std = standardize_transactions(_of_dates(bronze, passed), self.lake.as_of, self.lake.late_days)
        self.staged.write(std.drop("raw_payload"), batch_id)  # the delivery rank holds it too
        staged = self.staged.batch(batch_id).drop(BATCH)
        silver = latest_per_key(valid_rows(staged), [DATE, "transaction_id"], delivery_order())
        promoted = self._gate(silver, passed, "silver", batch_id)
        self.lake.apply_standardized(_of_dates(staged, promoted), batch_id)
        return self.gates.batch(batch_id).drop(BATCH)


def _of_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
    return rows.join(dates.withColumnRenamed(DATE, "of"), F.col(DATE).eqNullSafe(F.col("of")), "left_semi")


def gated_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ingest date's way from Bronze to Gold: rows checked and rules failed at each gate, and whether the date went on."""
    rules = rules_from_table(read_table(spark, data_dir, presets.EXPECTATIONS))
    verdicts = GatedPromotion(TransactionLake.fresh(spark), rules).promote(presets.bronze_transactions(spark, data_dir), 0)
    return verdicts.select(DATE, "layer", "checked_rows", "blocker_failures", "warn_failures", "info_failures", "promoted")
