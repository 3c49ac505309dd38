"""The revenue and fraud facts as stored tables: new days are merged by surrogate key, and every changed revenue figure is published."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.functions.keys import surrogate_key
from tallyforge.operators.versions import SINCE, current_rows
from tallyforge.plans.gold import MONEY_SUM_TYPE
from tallyforge.plans.incremental import REFRESH_FROM, TransactionLake
from tallyforge.plans.marts import daily_revenue, flag_risk, fraud_signals
from tallyforge.plans.silver import standardize_transactions
from tallyforge.sinks.batch_log import BATCH, BatchLog, current_versions

DELETED = "deleted"


class StoredFact:
    """A fact table of which each merge writes only the rows that are new, changed or gone."""

    def __init__(self, spark: SparkSession, root: str, key: str, date: str, build: Callable[[DataFrame], DataFrame]):
        self.log = BatchLog(spark, root, gather=False)  # its rows come from a shuffle by group or key
        self.key, self.date, self.build = key, date, build

    def current(self, upto: int | None = None) -> DataFrame:
        rows = self.log.read() if upto is None else self.log.read().where(F.col(BATCH) <= F.lit(upto))
        return current_versions(rows, [self.key], []).where(~F.col(DELETED)).drop(BATCH, DELETED)

    def merge(self, silver: DataFrame, dates: DataFrame, batch_id: int) -> int:
        """Bring the fact up to date on ``dates`` (a column ``event_date``), given all of their Silver rows; returns the rows written."""
        fresh = self.build(silver)
        if not self.log.exists():
            return self.log.write(fresh.withColumn(DELETED, F.lit(False)), batch_id)
        stored = self.current(batch_id - 1).join(dates.withColumnRenamed("event_date", self.date), self.date, "left_semi")
        new, old = fresh.select(self.key, F.struct("*").alias("new")), stored.select(self.key, F.struct(*fresh.columns).alias("old"))
        changed = new.join(old, self.key, "full").where(~F.col("new").eqNullSafe(F.col("old")))
        return self.log.write(changed.select(F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias(DELETED)).select("row.*", DELETED), batch_id)


class FactRefresh:
    """Silver and both facts under one root folder, brought up to date together."""

    def __init__(self, lake: TransactionLake):
        self.lake = lake
        self.revenue = StoredFact(lake.spark, f"{lake.root}/marts/fct_daily_revenue", "revenue_sk", "revenue_date", daily_revenue)
        self.fraud = StoredFact(
            lake.spark, f"{lake.root}/marts/fct_fraud_signals", "fraud_signal_sk", "event_date", lambda silver: fraud_signals(flag_risk(silver))
        )
        self.tests = BatchLog(lake.spark, f"{lake.root}/ops/fact_tests")
        self.changes = BatchLog(lake.spark, f"{lake.root}/marts/revenue_changes")

    def merge(self, bronze: DataFrame, batch_id: int, facts: Sequence[str] = ("revenue", "fraud")) -> None:
        """Upsert Silver with new deliveries, merge the facts on the event dates that changed, and test the revenue."""
        self.lake.apply(bronze, batch_id)
        dates = self.lake.silver_log.batch(batch_id).select("event_date").distinct()
        silver = self.lake.silver_on_dates([str(row.event_date) for row in dates.collect()], batch_id)
        for name in facts:
            getattr(self, name).merge(silver, dates, batch_id)
        if "revenue" in facts:
            failures = self.revenue.current().agg(
                F.count_if(F.col("revenue_date").isNull()).alias("not_null_fct_daily_revenue_revenue_date"),
                F.count_if(F.col("gross_revenue") < 0).alias("revenue_non_negative"),
            )
            rows = F.array(*[F.struct(F.lit(c).alias("test"), F.col(c).alias("failing_rows")) for c in failures.columns])
            self.tests.write(failures.select(F.inline(rows)), batch_id)

    def publish_changes(self, bronze: DataFrame, batch_id: int) -> DataFrame:
        """Merge the new ingest dates in ``bronze`` and publish, for each of them, the revenue rows it inserted, updated or deleted."""
        before = self.lake.silver(batch_id - 1)
        self.merge(bronze, batch_id)
        self.changes.write(revenue_changes(standardize_transactions(bronze, self.lake.as_of, self.lake.late_days), before), batch_id)
        return self.changes.batch(batch_id).drop(BATCH)


def revenue_changes(std: DataFrame, stored: DataFrame) -> DataFrame:
    """How each ingest date in ``std`` changed the daily revenue, ``stored`` being Silver before the first of them.

    A transaction counts from the day that makes its row current to the day that replaces it, so running totals over the days give every
    figure after each of them, for all days at once.
    """
    columns = ["transaction_id", "event_date", "merchant_category", "amount", "status", "delivery_rank"]
    valid = std.where("quarantine_reason IS NULL").select("bronze_ingest_date", *columns)
    rows = current_rows(valid, ["transaction_id"], "delivery_rank", "bronze_ingest_date", stored)
    until = F.lead(SINCE).over(Window.partitionBy("transaction_id").orderBy(SINCE))
    approved = F.when(F.col("status") == "approved", F.col("amount")).otherwise(F.lit(0))
    lives = rows.select("event_date", "merchant_category", "amount", approved.alias("approved"), F.col(SINCE).alias("since"), until.alias("until"))
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    steps = lives.select("*", F.inline(ends)).where("at IS NOT NULL").groupBy("event_date", "merchant_category", "at").agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("amount")).alias("gross"), F.sum(F.col("sign") * F.col("approved")).alias("approved")
    )
    so_far = Window.partitionBy("event_date", "merchant_category").orderBy("at")
    totals = steps.select("event_date", "merchant_category", "at", "n", "gross", "approved", *[F.sum(c).over(so_far).alias(f"{c}_after") for c in ("n", "gross", "approved")])
    was, now = F.col("n_after") - F.col("n"), F.col("n_after")
    same = (F.col("n") == 0) & (F.col("gross") == 0) & (F.col("approved") == 0)
    kind = F.when(was == 0, F.lit("inserted")).when(now == 0, F.lit("deleted")).otherwise(F.lit("updated"))
    return totals.where((F.col("at.later") == 1) & ~same).select(
        F.col("at.build").alias("bronze_ingest_date"),
        F.col("event_date").alias("revenue_date"),
        "merchant_category",
        surrogate_key(F.col("event_date"), F.col("merchant_category")).alias("revenue_sk"),
        kind.alias("change_type"),
        now.alias("transaction_count"),
        F.col("gross_after").cast(MONEY_SUM_TYPE).alias("gross_revenue"),
        F.col("approved_after").cast(MONEY_SUM_TYPE).alias("approved_revenue"),
        F.col("gross").cast(MONEY_SUM_TYPE).alias("gross_change"),
    )


def _refreshed(spark: SparkSession, data_dir: str, facts: Sequence[str]) -> FactRefresh:
    bronze = presets.bronze_transactions(spark, data_dir)
    refresh = FactRefresh(TransactionLake.fresh(spark, {}))
    refresh.merge(bronze.where(F.col("bronze_ingest_date") < REFRESH_FROM), 0, facts)
    refresh.merge(bronze.where(F.col("bronze_ingest_date") >= REFRESH_FROM), 1, facts)
    return refresh


def fct_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per merchant category: the stored fact after the later days were merged into it by surrogate key."""
    return _refreshed(spark, data_dir, ["revenue"]).revenue.current()


def fct_fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily negative outcomes and mean risk per account: the stored fact after the later days were merged into it by surrogate key."""
    return _refreshed(spark, data_dir, ["fraud"]).fraud.current()


def sql_facts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revenue figure that an ingest date from March on inserted, restated or deleted in the stored fact."""
    bronze = presets.bronze_transactions(spark, data_dir)
    refresh = FactRefresh(TransactionLake.fresh(spark, {}))
    refresh.merge(bronze.where(F.col("bronze_ingest_date") < REFRESH_FROM), 0)
    return refresh.publish_changes(bronze.where(F.col("bronze_ingest_date") >= REFRESH_FROM), 1)
