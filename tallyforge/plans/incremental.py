"""Run-by-run maintenance of Silver and the Gold marts, recomputing only touched dates.

:class:`TransactionLake` keeps Silver, its quarantine, the Gold marts and
load metrics as batch logs (see :mod:`tallyforge.sinks.batch_log`). Applying
a batch of Bronze rows:

1. standardizes and validates them; rejects go to the Silver quarantine;
2. keeps the newest valid delivery per transaction id within the batch;
3. appends those that are not older than the stored row to the Silver log,
   partitioned by event month and sorted by event date. A correction that
   moves a transaction to another date also leaves a ``superseded`` mark on
   the old date;
4. recomputes every mart for the event dates the batch wrote to. Rows and
   marks of a date lie in its month's partitions, so a mart reads only those,
   and the order within the files lets the scan skip the month's other dates.
   (Partitions by day would leave a small file per day and batch.)

Because every touched date is rebuilt whole from the current Silver, the
marts always equal a full rebuild over the final Silver, and re-applying a
batch rewrites the same files. One scan of the log's ids, dates and ranks per
batch grows with history; :meth:`TransactionLake.compacted` shortens it and
should run once the log holds several times as many rows as Silver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge import presets
from tallyforge.operators.latest import latest_per_key
from tallyforge.operators.merge import guarded_upsert, upsert as merge_rows
from tallyforge.operators.versions import SINCE, current_rows, groups_after_builds, since_build
from tallyforge.plans.bronze import load_bronze, transaction_messages
from tallyforge.plans.gold import account_risk_metrics_of, daily_customer_metrics_of
from tallyforge.plans.marts import flag_risk, fraud_signals
from tallyforge.plans.silver import (
    SILVER_COLUMNS,
    SILVER_SQL as _SILVER_SQL,
    STANDARDIZED_SQL as _STANDARDIZED_SQL,
    by_transaction,
    latest_valid,
    message_delivery_rank,
    rejected_rows,
    silver_rows,
    standardize_transactions,
    valid_rows,
)
from tallyforge.sinks.batch_log import BATCH, BatchLog, current_by_date
from tallyforge.sinks.lake import Lake, shared_root, stored
from tallyforge.sinks.quarantine import Quarantine
from tallyforge.sinks.schema_file import declare

Mart = Callable[[DataFrame], DataFrame]

GOLD_MARTS: dict[str, Mart] = {
    "daily_customer_metrics": daily_customer_metrics_of,
    "account_risk_metrics": account_risk_metrics_of,
}

# What ``TransactionLake.apply`` calls the number of rows written to each Gold mart.
ROW_COUNTS = {"daily_customer_metrics": "customer_rows", "account_risk_metrics": "account_rows"}

# Each mart holds one row for every event date and value of this column.
MART_KEYS = {"daily_customer_metrics": "customer_id", "account_risk_metrics": "account_id", "fct_fraud_signals": "account_id"}

# Log column: the transaction left this event date for another one.
SUPERSEDED = "superseded"

# Log column: the batch of the last withdrawal that changed the transaction, 0 without one. Rows of an earlier generation don't count any more.
GENERATION = "generation"

# Log column of the first batch: what a delivery brought, if its transaction came several times in that batch.
DELIVERY = "delivery"

# Hashes of transaction ids that every task may hold; with more repeated ids all rows are shuffled and compared.
HASHES_IN_TASK = 2_000_000

# The run that repaired rejects are promoted under.
REPROCESS_RUN = "manual-reprocess"

FRAUD_MART: dict[str, Mart] = {"fct_fraud_signals": lambda silver: fraud_signals(flag_risk(silver))}


def content_digest(df: DataFrame) -> tuple:
    """The number of rows and a sum of their hashes: equal for equal multisets of rows, in any order."""
    row = F.xxhash64(*[part for c in df.columns for part in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row)).first())


def event_month() -> Column:
    """The month of ``event_date`` as text, ``yyyy-MM``."""
    return F.substring(F.col("event_date").cast("string"), 1, 7)


def _common_ids(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The transaction ids that both tables hold, kept and counted, so that a join with few of them needs no shuffle of whole rows."""
    ids = rows.select("transaction_id").join(others.select("transaction_id"), "transaction_id", "left_semi").distinct().persist()
    ids.count()
    return ids


def _apart(rows: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose transaction id has none of the few ``id_hash`` values, and the others."""
    same = F.xxhash64("transaction_id") == F.col("id_hash")
    return rows.join(F.broadcast(hashes), same, "left_anti"), rows.join(F.broadcast(hashes), same, "left_semi")


def _every_delivery(valid: DataFrame, build: str) -> DataFrame:
    """The newest delivery of each transaction, and a short row for each older one.

    Where there are several, ``DELIVERY`` tells each one's build, run, date and groups and its ``rank`` among them. The short rows are marked
    ``outdated`` and stay with the newest delivery's date; what each build changed is read from them without another look at all deliveries.
    """
    newest_first = Window.partitionBy("transaction_id").orderBy(F.col("delivery_rank").desc_nulls_last())
    place, other = F.col("__place"), F.col("__other")
    rows = valid.withColumns({
        "__place": F.row_number().over(newest_first),
        "__rank": -F.dense_rank().over(newest_first),
        "__other": F.lead(F.lit(1)).over(newest_first),
        "__date": F.first("event_date").over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    brought = F.struct(
        F.col(build).cast("string").alias("build"), "run_id", "event_date", "customer_id", "account_id", F.col("__rank").alias("rank"), (place > 1).alias("outdated")
    )
    whole = [F.when(place == 1, F.col(c)).alias(c) for c in valid.columns if c not in ("transaction_id", "event_date")]
    return rows.select("transaction_id", F.col("__date").alias("event_date"), *whole, F.when((place > 1) | other.isNotNull(), brought).alias(DELIVERY))


class TransactionLake:
    """Silver, quarantine and marts of the transaction pipeline under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        marts: dict[str, Mart] | None = None,
        as_of: dt.date = presets.AS_OF,
        late_days: int = presets.LATE_DAYS,
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.late_days = late_days
        self.marts = dict(GOLD_MARTS if marts is None else marts)
        self.silver_log = BatchLog(
            spark, f"{root}/silver/transactions_clean", ["silver_ingest_date", "event_month"], sort_by=["event_date"], gather=False
        )
        self.repeats_log = BatchLog(spark, f"{root}/ops/repeated_ids")
        self.rejects = Quarantine(spark, f"{root}/ops/transactions_clean_quarantine")
        self.unreadable = Quarantine(spark, f"{root}/ops/transactions_quarantine", ["run_id"])
        self.added_columns: list[str] = []
        self.touched_log = BatchLog(spark, f"{root}/gold/touched_dates")
        self.metrics_log = BatchLog(spark, f"{root}/ops/pipeline_metrics")
        self.results_log = BatchLog(spark, f"{root}/ops/build_results")
        self.mart_logs = {
            name: BatchLog(spark, f"{root}/gold/{name}", ["event_date"], {"event_date": T.DateType()}, gather=name not in MART_KEYS)
            for name in self.marts
        }

    @classmethod
    def fresh(cls, spark: SparkSession, marts: dict[str, Mart] | None = None) -> "TransactionLake":
        return cls(spark, shared_root(spark, "pipeline"), marts)

    # ------------------------------------------------------------ state

    def _log(self, upto: int | None) -> DataFrame:
        """The Silver log as of batch ``upto`` (all batches by default).

        Reading "as of" a batch makes every batch deterministic: replaying
        batch N after later ones sees the same prior state as its first
        run, so it rewrites exactly the same files.
        """
        log = self.silver_log.read()
        if DELIVERY in log.columns:
            log = log.where(~F.coalesce(f"{DELIVERY}.outdated", F.lit(False))).drop(DELIVERY)
        return log if upto is None else log.where(F.col(BATCH) <= F.lit(upto))

    def silver(self, upto: int | None = None) -> DataFrame | None:
        """Silver as of batch ``upto``: newest version per transaction id."""
        if not self.silver_log.exists():
            return None
        return self._newest(["transaction_id"], upto).drop(BATCH, SUPERSEDED, GENERATION, "event_month")

    def _newest(self, keys: list[str], upto: int | None = None, within: Column | None = None) -> DataFrame:
        """The rows that are current for their ``keys`` as of batch ``upto``, of those that meet the condition ``within``.

        A batch writes only rows that aren't older than the stored ones, so the last batch that wrote to a key holds its current row, or only
        a mark if the transaction left. A batch has one row for each transaction and date, so only ids that several batches hold are compared.
        """
        log = self._log(upto) if within is None else self._log(upto).where(within)
        batches = sorted(batch for batch in self.silver_log.batches() if upto is None or batch <= upto)
        if len(batches) > 1:
            order = [F.col(BATCH), ~F.col(SUPERSEDED)]
            hashes = self._repeated(batches[1:])
            if hashes is None:
                log = latest_per_key(log, keys, order)
            else:
                once, several = _apart(log, hashes)
                log = once.union(latest_per_key(several, keys, order))
        return log.where(~F.col(SUPERSEDED))

    def _note_repeated(self, ids: DataFrame, batch_id: int) -> None:
        """Keep the hashes of the ids that a batch shares with earlier ones; an empty hash says that the batch was looked at."""
        hashes = ids.select(F.xxhash64("transaction_id").alias("id_hash"))
        self.repeats_log.write(hashes.union(self.spark.range(1).select(F.lit(None).cast("long"))), batch_id)

    def _repeated(self, batches: list[int]) -> DataFrame | None:
        """The hashes (``id_hash``) of ids that these batches share with earlier ones; None if they are too many, or unknown for a batch."""
        if not set(batches) <= set(self.repeats_log.batches()):
            return None
        hashes = self.repeats_log.read().where(F.col(BATCH).isin(batches)).select("id_hash")
        return hashes if hashes.count() <= HASHES_IN_TASK else None

    def silver_on_dates(self, dates: list[str], upto: int | None = None) -> DataFrame:
        """Silver rows of the given event dates (``yyyy-MM-dd``), read from the partitions of their months only."""
        months = sorted({date[:7] for date in dates})
        on_dates = F.col("event_date").isin([F.to_date(F.lit(date)) for date in dates])
        newest = self._newest(["event_date", "transaction_id"], upto, F.col("event_month").isin(months) & on_dates)
        return newest.drop(BATCH, SUPERSEDED, GENERATION, "event_month")

    def quarantine(self, upto: int | None = None) -> DataFrame:
        """Rejected deliveries still waiting for repair, as of batch ``upto``."""
        return self.rejects.waiting(upto)

    def mart(self, name: str, upto: int | None = None) -> DataFrame:
        """Rows of a mart as of batch ``upto`` (all batches by default), columns in the order its builder produces them."""
        rows, touched = self.mart_logs[name].read(), self.touched_log.read()
        if upto is not None:
            rows, touched = (log.where(F.col(BATCH) <= F.lit(upto)) for log in (rows, touched))
        columns = self.marts[name](self.silver().limit(0)).columns
        return current_by_date(rows, touched, "event_date").select(*columns)

    def compacted(self, batch_id: int, root: str | None = None) -> "TransactionLake":
        """A new lake whose first batch (``batch_id``) is this lake's current state.

        Silver holds one row per transaction and every mart its current rows,
        all as batch ``batch_id``; later batches continue from there, so reads
        scan the compacted base instead of every historical batch. Rejects that
        wait for repair move along; the old folders are left untouched, and the
        metrics history stays there.
        ``batch_id`` must be at least the last applied batch. A table that reads differently from its new log is an error.
        """
        new = TransactionLake(self.spark, root or shared_root(self.spark, "pipeline"), self.marts, self.as_of, self.late_days)
        new.silver_log.write(self.silver().withColumns({SUPERSEDED: F.lit(False), GENERATION: F.lit(0).cast("long"), "event_month": event_month()}), batch_id)
        new.added_columns = list(self.added_columns)
        new.rejects.write(self.quarantine(), batch_id)
        for name in self.marts:
            new.mart_logs[name].write(self.mart(name), batch_id)
        new.touched_log.write(self.touched_log.read().select("event_date").distinct(), batch_id)
        for name, old, fresh in (("silver", self.silver(), new.silver()), *((name, self.mart(name), new.mart(name)) for name in self.marts)):
            if content_digest(old) != content_digest(fresh.select(*old.columns)):
                raise RuntimeError(f"{name} changed while its log was rebased; the old lake is untouched")
        return new

    # ------------------------------------------------------------ apply

    def apply(
        self, bronze: DataFrame, batch_id: int, rank: Callable[[], Column] | None = None, build: str = "run_id"
    ) -> dict[str, int]:
        """Apply one batch of Bronze rows; returns how many rows each mart got, by the names in ``ROW_COUNTS``.

        A batch may hold many builds, told apart by the column ``build``: runs or days. :meth:`build_results` then says what each of them
        would have written to the marts if they had been applied one after another.
        """
        std, gathered = (standardize_transactions(rows, self.as_of, self.late_days, rank) for rows in (bronze, by_transaction(bronze)))
        return self.apply_standardized(std, batch_id, build, gathered)

    def build_results(self) -> DataFrame:
        """Per batch and ``build``: the event dates it ``touched``, and the rows of each mart on them once it was done."""
        return self.results_log.read()

    def add_column(self, name: str) -> None:
        """Give Silver one more text column from now on; stored rows read NULL there until their runs are restated."""
        self.added_columns.append(name)
        declare(self.spark, self.silver_log.root, T.StructType([T.StructField(name, T.StringType())]))

    def restate(self, bronze: DataFrame, batch_id: int, rank: Callable[[], Column] | None = None) -> dict[str, int]:
        """Apply runs again that the lake already holds, to fill columns that were added since.

        A run's rows replace only themselves, since their rank is the same. Its rejects are waiting already and aren't written twice.
        """
        std, gathered = (valid_rows(standardize_transactions(rows, self.as_of, self.late_days, rank)) for rows in (bronze, by_transaction(bronze)))
        return self.apply_standardized(std, batch_id, gathered=gathered)

    def drain_quarantine(
        self, repair: Callable[[DataFrame], DataFrame], batch_id: int, lines: DataFrame | None = None
    ) -> dict[str, int]:
        """Repair the stored rejects and validate them again, as batch ``batch_id``.

        Rows that now pass compete for Silver with the rank of their original delivery, so a repair never changes
        which copy of a transaction is newest; their run is ``manual-reprocess``. They leave the quarantine, the
        others stay there as they were delivered, under their first reason. Draining again without new rejects changes nothing.
        ``lines`` are valid rows from messages that could not be read before, with their ``original_rank`` and ``origin``: layer, run and reason.
        """
        waiting = self.quarantine(batch_id - 1).drop("quarantined_at_utc").withColumnRenamed("delivery_rank", "original_rank")
        origin = F.struct(F.lit("silver").alias("layer"), "run_id", "quarantine_reason")
        waiting = waiting.withColumn("origin", origin).drop("quarantine_reason")
        if lines is not None:
            waiting = waiting.unionByName(lines, allowMissingColumns=True)
        std = standardize_transactions(repair(waiting), self.as_of, self.late_days, lambda: F.col("original_rank"))
        passed = F.col("quarantine_reason").isNull()
        std = std.withColumn("run_id", F.when(passed, F.lit(REPROCESS_RUN)).otherwise(F.col("run_id")))
        std = std.withColumn("quarantine_reason", F.when(~passed, F.col("origin.quarantine_reason"))).persist()
        try:
            written = self.apply_standardized(std, batch_id)
            self.rejects.drained(self._drain_account(std, batch_id), batch_id)
        finally:
            std.unpersist()
        return written

    def _drain_account(self, std: DataFrame, batch_id: int) -> DataFrame:
        """Per origin of the drained rejects: how many there were, and how many are now in Silver, beaten by another delivery, or left."""
        promoted = self.silver_log.batch(batch_id).where(~F.col(SUPERSEDED)).select("transaction_id", F.col("delivery_rank").alias("stored_rank"))
        passed = std.where("quarantine_reason IS NULL").select("transaction_id", "delivery_rank", "origin")
        same = passed.join(promoted, "transaction_id").where(F.col("delivery_rank") == F.col("stored_rank"))
        one_each = same.groupBy("transaction_id").agg(F.min("origin").alias("origin"))  # of identical records one is in Silver
        counts = std.groupBy("origin").agg(F.count(F.lit(1)).alias("stored_rows"), F.count("quarantine_reason").alias("remaining_rows"))
        counts = counts.select(F.struct("*").alias("all")).join(
            one_each.groupBy("origin").agg(F.count(F.lit(1)).alias("promoted")), F.col("all.origin").eqNullSafe(F.col("origin")), "left"
        )
        promoted_rows = F.coalesce("promoted", F.lit(0))
        return counts.select(
            "all.origin.*",
            "all.stored_rows",
            promoted_rows.alias("promoted_rows"),
            (F.col("all.stored_rows") - F.col("all.remaining_rows") - promoted_rows).alias("superseded_rows"),
            "all.remaining_rows",
        )

    def last_drain(self) -> DataFrame:
        """The account of the last drain by ``layer``, ``run_id`` and ``quarantine_reason`` of the rejects."""
        return self.rejects.last_account()

    def _held(self, std: DataFrame, batch_id: int) -> DataFrame | None:
        """Date and rank of the stored rows that share their id with a valid row of the batch; None before the first batch.

        They are written, not cached, since a batch needs them before and after it writes to the log that they come from.
        """
        if not self.silver_log.exists():
            return None
        log = self._log(batch_id - 1).select("transaction_id", "event_date", "delivery_rank", SUPERSEDED, GENERATION, BATCH)
        ids = _common_ids(log, valid_rows(std))
        try:
            same_ids = log.join(ids, "transaction_id", "left_semi")
            held = latest_per_key(same_ids, ["transaction_id"], [F.col(BATCH), ~F.col(SUPERSEDED)]).select(
                "transaction_id",
                F.when(~F.col(SUPERSEDED), F.col("event_date")).alias("stored_date"),
                F.col("delivery_rank").alias("stored_rank"),
                GENERATION,
            )
            return stored(held, "held")
        finally:
            ids.unpersist()

    def _changes(self, winners: DataFrame, stored: DataFrame | None) -> DataFrame:
        """The log rows of a batch: winners not older than the stored row, and marks on the dates they left."""
        if stored is None:
            return winners.withColumns({SUPERSEDED: F.lit(False), GENERATION: F.lit(0).cast("long")})
        newer = F.col("stored_rank").isNull() | (F.col("delivery_rank") >= F.col("stored_rank"))
        moved = F.col("stored_date") != F.col("event_date")
        marks = F.when(moved, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        return (
            winners.join(stored, "transaction_id", "left")
            .where(newer)
            .withColumn(GENERATION, F.coalesce(GENERATION, F.lit(0).cast("long")))
            .withColumn(SUPERSEDED, F.explode(marks))
            .withColumn("event_date", F.when(F.col(SUPERSEDED), F.col("stored_date")).otherwise(F.col("event_date")))
        )

    def apply_standardized(self, std: DataFrame, batch_id: int, build: str = "run_id", gathered: DataFrame | None = None) -> dict[str, int]:
        """:meth:`apply` for rows that :func:`standardize_transactions` has cleaned and validated.

        ``std`` is evaluated once for each table written from it, reading only the columns that the table needs: a copy of all its columns
        would take several times the space of the batch. ``gathered`` may hold the same rows made from :func:`by_transaction`.
        The first batch then notes all deliveries of a transaction in the log, since nothing else tells which of them each build made current.
        """
        held = self._held(std, batch_id)
        if held is not None:
            self._note_repeated(held, batch_id)
        stamp = F.current_timestamp()
        noted = held is None and gathered is not None and build in SILVER_COLUMNS
        winners = _every_delivery(valid_rows(gathered), build) if noted else latest_valid(std if gathered is None else gathered)
        self._write_silver(self._changes(winners, held), batch_id)
        rejects = rejected_rows(std).select(
            F.col("delivery_rank.payload.*"),
            "merchant_region",
            "risk_model_version",
            "run_id",
            "bronze_ingest_date",
            "bronze_ingested_at_utc",
            "source_file",
            "delivery_rank",
            "quarantine_reason",
            stamp.alias("quarantined_at_utc"),
        )
        self.rejects.write(rejects, batch_id)
        rows_written = self._refresh_marts(batch_id) if self.marts else {}
        if self.marts:
            self.results_log.write(self._build_results(std, held, batch_id, build, noted), batch_id)
        self.metrics_log.write(self._metrics(std, batch_id, noted), batch_id)
        return {ROW_COUNTS.get(name, name): rows for name, rows in rows_written.items()}

    def _write_silver(self, changes: DataFrame, batch_id: int) -> None:
        added = [F.col(c) if c in changes.columns else F.lit(None).cast("string").alias(c) for c in self.added_columns]
        self.silver_log.write(
            changes.withColumn("silver_updated_at_utc", F.current_timestamp()).select(
                *SILVER_COLUMNS,
                *added,
                "delivery_rank",
                *[c for c in changes.columns if c == DELIVERY],
                SUPERSEDED,
                GENERATION,
                self._ingest_date(batch_id).alias("silver_ingest_date"),
                event_month().alias("event_month"),
            ),
            batch_id,
        )

    def withdraw(self, ingest_date: str, remaining: DataFrame, batch_id: int, rank: Callable[[], Column] | None = None) -> dict[str, int]:
        """Undo the deliveries of one ingest date, as batch ``batch_id``; ``remaining`` is the Bronze table without them.

        A transaction whose current row came that day gets its newest valid delivery of the other days back, or leaves Silver if there is
        none. The day's rejects leave the quarantine, and the marts are rebuilt on every event date that lost or regained a transaction.
        Later deliveries are merged as usual, so a corrected day may be loaded again.
        """
        of_day = F.col("bronze_ingest_date").eqNullSafe(F.lit(ingest_date))
        current = self._newest(["transaction_id"], batch_id - 1).where(of_day)
        lost = current.select("transaction_id", F.col("event_date").alias("stored_date")).persist()
        try:
            std = standardize_transactions(remaining, self.as_of, self.late_days, rank)
            self._note_repeated(lost, batch_id)
            ids = _common_ids(valid_rows(std), lost)
            next_best = latest_valid(std.join(ids, "transaction_id", "left_semi"))
            moved = F.col("stored_date") != F.col("event_date")
            marks = F.when(F.col("event_date").isNull(), F.array(F.lit(True))).when(moved, F.array(F.lit(False), F.lit(True)))
            changes = lost.join(next_best, "transaction_id", "left").withColumn(SUPERSEDED, F.explode(F.coalesce(marks, F.array(F.lit(False)))))
            self._write_silver(
                changes.withColumns({
                    "event_date": F.when(F.col(SUPERSEDED), F.col("stored_date")).otherwise(F.col("event_date")),
                    "delivery_rank": F.when(~F.col(SUPERSEDED), F.col("delivery_rank")),
                    GENERATION: F.lit(batch_id).cast("long"),
                }),
                batch_id,
            )
            ids.unpersist()
        finally:
            lost.unpersist()
        self.rejects.restart(self.quarantine(batch_id - 1).where(~of_day), batch_id)
        return {ROW_COUNTS.get(name, name): rows for name, rows in self._refresh_marts(batch_id).items()}

    def _ingest_date(self, batch_id: int) -> Column:
        """Today, or the day of a batch's first attempt: a retry after midnight must rewrite the same partitions."""
        before = self.silver_log.batch(batch_id).agg(F.min("silver_ingest_date")).first()[0] if self.silver_log.has_batch(batch_id) else None
        return F.lit(before) if before else F.current_date().cast("string")

    def _refresh_marts(self, batch_id: int) -> dict[str, int]:
        """Recompute every mart on the event dates that the batch wrote to; returns the rows written per mart.

        Silver is dealt by ranges of a mart's own key, so that one shuffle serves its sums and gathers each date in few files.
        """
        touched = self.silver_log.batch(batch_id).select("event_date").distinct()
        dates = [row.date for row in touched.select(F.col("event_date").cast("string").alias("date")).collect()]
        fresh = self.silver_on_dates(dates, batch_id)
        dealt = {name: fresh.repartitionByRange("event_date", MART_KEYS[name]) if name in MART_KEYS else fresh for name in self.marts}
        written = {name: self.mart_logs[name].write(build(dealt[name]), batch_id) for name, build in self.marts.items()}
        self.touched_log.write(touched, batch_id)
        return written

    def _build_results(self, std: DataFrame, held: DataFrame | None, batch_id: int, build: str, noted: bool) -> DataFrame:
        """What each build of the batch wrote, from the periods in which its rows and the stored ones were current.

        If the batch ``noted`` its deliveries, they are read from the log, and only transactions that came several times are compared.
        """
        keys = {name: MART_KEYS[name] for name in self.marts if name in MART_KEYS}
        columns = ["transaction_id", "event_date", "delivery_rank", *dict.fromkeys(keys.values())]
        stored = lasting = None
        if noted:
            log = self.silver_log.batch(batch_id)
            lasting = log.where(F.col(DELIVERY).isNull()).withColumn(SINCE, since_build(build))
            several = log.where(F.col(DELIVERY).isNotNull()).select("transaction_id", f"{DELIVERY}.*")
            rows = several.withColumnsRenamed({"build": "__build", "rank": "delivery_rank"}).select("__build", *columns)
        else:
            rows = valid_rows(std).select(F.col(build).alias("__build"), *columns)
        if held is not None:
            dates = rows.select("event_date").union(held.select("stored_date")).where("event_date IS NOT NULL").distinct()
            stored = self.silver_on_dates([str(row.event_date) for row in dates.collect()], batch_id - 1).select(*columns)
            # Only a row that shares its id with one of the batch is ever compared.
            hashes = self._repeated([batch_id])
            if hashes is not None:
                lasting, stored = _apart(stored, hashes)
            stored = stored.drop("delivery_rank").join(held.select("transaction_id", F.col("stored_rank").alias("delivery_rank")), "transaction_id", "left")
        current = current_rows(rows, ["transaction_id"], "delivery_rank", "__build", stored)
        results = groups_after_builds(current, ["transaction_id"], "event_date", keys, lasting)
        builds = std.select(F.col(build).cast("string").alias("every")).distinct()
        counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("touched", *keys)]
        return builds.join(results, F.col("every").eqNullSafe(F.col("build")), "left").select(F.col("every").alias("build"), *counts)

    def _metrics(self, std: DataFrame, batch_id: int, noted: bool) -> DataFrame:
        """Silver rows written and quarantined per run; mart rows written per build. Deliveries that the batch ``noted`` are counted in the log."""
        valid = F.col("quarantine_reason").isNull()
        if noted:
            log = self.silver_log.batch(batch_id)
            several = log.where(F.col(DELIVERY).isNotNull()).select(f"{DELIVERY}.run_id", "transaction_id").distinct()
            written = log.where(F.col(DELIVERY).isNull()).select("run_id").union(several.select("run_id"))
            rows = std.select("run_id", F.lit(0).alias("written"), (~valid).cast("int").alias("rejected"))
            rows = rows.union(written.select("run_id", F.lit(1), F.lit(0)))
            counts = rows.groupBy("run_id").agg(F.sum("written").alias("rows_written"), F.sum("rejected").alias("quarantined_rows"))
        else:
            counts = std.groupBy("run_id").agg(
                F.count_distinct(F.when(valid, F.col("transaction_id"))).alias("rows_written"),
                F.count_if(~valid).alias("quarantined_rows"),
            )

        def metric(layer: str, dataset: str, name: str, value: Column) -> Column:
            return F.struct(
                F.lit(layer).alias("layer"),
                F.lit(dataset).alias("dataset"),
                F.lit(name).alias("metric_name"),
                value.cast("double").alias("metric_value"),
            )

        silver = [metric("silver", "transactions_clean", name, F.col(name)) for name in ("rows_written", "quarantined_rows")]
        metrics = counts.select("run_id", F.inline(F.array(*silver))).where("metric_name = 'rows_written' OR metric_value > 0")
        gold = [metric("gold", name, "rows_written", F.col(name)) for name in self.marts if name in MART_KEYS]
        if gold:
            results = self.results_log.batch(batch_id)
            metrics = metrics.unionByName(results.select(F.col("build").alias("run_id"), F.inline(F.array(*gold))))
        return metrics.select(
            "layer", "dataset", "run_id", "metric_name", "metric_value", F.create_map().cast("map<string,string>").alias("dimensions")
        )


# Ingest dates from here on reach a lake that holds the earlier ones.
REFRESH_FROM = "2026-03-01"


def refreshed_lake(spark: SparkSession, data_dir: str, marts: dict[str, Mart], since: str = REFRESH_FROM) -> TransactionLake:
    """A lake of the runs before ``since``, refreshed with all later runs; what each run wrote is in its build results."""
    bronze = presets.bronze_transactions(spark, data_dir)
    later = F.coalesce(F.col("bronze_ingest_date") >= F.lit(since), F.lit(True))
    lake = TransactionLake.fresh(spark, marts)
    lake.apply(bronze.where(~later), 0)
    lake.apply(bronze.where(later), 1)
    return lake


def touched_dates_per_run(std: DataFrame) -> DataFrame:
    """For each run (in run order): the winners' dates and the dates those ids held before the run.

    The Silver row a transaction held before run R is its newest delivery of
    all earlier runs, which an out-of-order delivery may not have displaced:
    a running maximum by rank over that id's per-run winners.
    """
    per_run = latest_per_key(
        std.where(F.col("quarantine_reason").isNull()).select("run_id", "transaction_id", "event_date", "delivery_rank"),
        ["run_id", "transaction_id"],
        [F.col("delivery_rank")],
    )
    earlier = Window.partitionBy("transaction_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    held = F.max(F.struct("delivery_rank", "event_date")).over(earlier)
    with_prev = per_run.withColumn("prev_date", held["event_date"])
    return (
        with_prev.select("run_id", "event_date")
        .unionByName(with_prev.where(F.col("prev_date").isNotNull()).select("run_id", F.col("prev_date").alias("event_date")))
        .distinct()
    )


# ---------------------------------------------------------------- jobs


def silver_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the whole Bronze table to Silver (with quarantine and metrics) and read Silver back."""
    lake = TransactionLake.fresh(spark, marts={})
    lake.apply(presets.bronze_transactions(spark, data_dir), 0)
    return lake.silver().select(*SILVER_COLUMNS)


def pipeline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metrics recorded by a Silver promotion: rows written and quarantined per run.

    ``quarantined_rows`` is recorded only for runs that had rejects.
    """
    lake = TransactionLake.fresh(spark, marts={})
    lake.apply(presets.bronze_transactions(spark, data_dir), 0)
    return lake.metrics_log.read().select("layer", "dataset", "run_id", "metric_name", "metric_value", "dimensions")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold customer metrics kept up to date with new runs, recomputing only touched dates."""
    lake = refreshed_lake(spark, data_dir, GOLD_MARTS)
    return lake.mart("daily_customer_metrics")


def incremental_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud-signal mart kept up to date with new runs; it always equals a full rebuild."""
    lake = refreshed_lake(spark, data_dir, FRAUD_MART)
    return lake.mart("fct_fraud_signals")


def silver_log_compaction(spark: SparkSession, data_dir: str, since: str = REFRESH_FROM) -> DataFrame:
    """Rows and amounts per table and event date, read from rebased logs and again after the later runs were applied to them."""
    bronze = presets.bronze_transactions(spark, data_dir)
    lake = TransactionLake.fresh(spark)
    lake.apply(bronze.where(F.col("bronze_ingest_date") < since), 0)
    rebased = lake.compacted(0)
    before = _rows_and_amounts(rebased, 0)
    rebased.apply(bronze.where(F.col("bronze_ingest_date") >= since), 1)
    sides = [df.withColumn("side", F.lit(side)) for df, side in ((before, "compacted"), (_rows_and_amounts(rebased, 1), "final"))]
    value = lambda column, side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))
    return sides[0].union(sides[1]).groupBy("table_name", "event_date").agg(
        *[value(c, side).cast(t).alias(f"{side}_{c}") for side in ("compacted", "final") for c, t in (("rows", "long"), ("amount", "decimal(38,2)"))]
    )


def _rows_and_amounts(lake: TransactionLake, upto: int) -> DataFrame:
    """``table_name, event_date, rows, amount`` of Silver and both Gold tables as of batch ``upto``."""
    tables = {
        "silver_transactions": (lake.silver(upto), "amount"),
        "daily_customer_metrics": (lake.mart("daily_customer_metrics", upto), "gross_amount"),
        "account_risk_metrics": (lake.mart("account_risk_metrics", upto), "chargeback_amount"),
    }
    parts = [
        df.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("decimal(38,2)").alias("amount")).select(F.lit(name).alias("table_name"), "*")
        for name, (df, amount) in tables.items()
    ]
    return parts[0].union(parts[1]).union(parts[2])


def gold_build_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest date of the Bronze history: the event dates that its build touched, and the Gold rows it wrote.

    All builds are applied as one batch. Their results are those of builds one by one, since Silver's versions tell which row was current
    after each of them.
    """
    lake = TransactionLake.fresh(spark)
    lake.apply(presets.bronze_transactions(spark, data_dir), 0, build="bronze_ingest_date")
    return lake.build_results().select(
        F.col("build").alias("bronze_ingest_date"),
        F.col("touched").alias("touched_dates"),
        *[F.col(mart).alias(name) for mart, name in ROW_COUNTS.items()],
    )


def affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the event dates whose Gold rows it can change, old dates of moved rows included."""
    return touched_dates_per_run(presets.standardized_transactions(spark, data_dir))


UPSERT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "account_id",
    "amount",
    "status",
    "event_ts_utc",
    "event_date",
    "is_late_arrival",
    "risk_score",
    "run_id",
    "bronze_ingested_at_utc",
]


def upsert(spark: SparkSession, data_dir: str, split_date: str = "2026-03-01") -> DataFrame:
    """Merge the later ingest dates' Silver rows into Silver built from the earlier ones.

    The merged table is written as a new version in place of the target and
    read back.
    """
    std = presets.standardized_transactions(spark, data_dir)
    early = F.col("bronze_ingest_date") < F.lit(split_date)
    target = silver_rows(latest_valid(std.where(early))).select(*UPSERT_COLUMNS)
    source = silver_rows(latest_valid(std.where(~early))).select(*UPSERT_COLUMNS)
    lake = Lake.fresh(spark, "upsert")
    lake.replace(target, "silver")
    merged = merge_rows(lake.read("silver"), source, ["transaction_id"])
    lake.replace(merged, "silver")
    return lake.read("silver")


REPLAY_COLUMNS = ["transaction_id", "customer_id", "account_id", "amount", "status", "event_date", "run_id", "bronze_ingested_at_utc"]


def silver_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every run's winners under a version guard, then replay them all again.

    The guard keeps a stored row unless the incoming one is not older, so the
    replay (in any order) leaves Silver unchanged.
    """
    std = presets.standardized_transactions(spark, data_dir)
    rows = valid_rows(std).select(*REPLAY_COLUMNS, "delivery_rank").repartition("transaction_id")  # one shuffle for both comparisons
    per_run = latest_per_key(rows, ["run_id", "transaction_id"], [F.col("delivery_rank")])
    version = [F.col("delivery_rank")]
    empty = per_run.limit(0)
    first = guarded_upsert(empty, per_run, ["transaction_id"], version)
    lake = Lake.fresh(spark, "replay")
    lake.replace(first, "silver", gather=False)
    replayed = guarded_upsert(lake.read("silver"), per_run, ["transaction_id"], version)
    lake.replace(replayed, "silver", gather=False)
    return lake.read("silver").select(*REPLAY_COLUMNS)


# Currency signs that a repair may strip from the front of an amount.
REPAIRABLE_SIGNS = "$€£"


def repair_amount_signs(bronze: DataFrame) -> DataFrame:
    """The quarantine repair: an amount whose trimmed text starts with a currency sign loses it."""
    trimmed = F.trim("amount")
    fixed = F.when(trimmed.rlike(f"^[{REPAIRABLE_SIGNS}]"), F.expr("substring(trim(amount), 2)")).otherwise(F.col("amount"))
    return bronze.withColumn("amount", fixed)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-promote repaired quarantined transactions into Silver; unrepairable rows stay quarantined.

    The Bronze history is applied as batch 0 and its stored rejects are drained as batch 1, which also recomputes
    Gold on the touched dates.
    """
    lake = TransactionLake.fresh(spark)
    lake.apply(presets.bronze_transactions(spark, data_dir), 0)
    lake.drain_quarantine(repair_amount_signs, 1)
    return lake.silver().where(F.col("run_id") == F.lit(REPROCESS_RUN)).select(
        "transaction_id", "customer_id", "account_id", "amount", "status", "event_date", "is_late_arrival", "run_id"
    )


def message_bronze_rows(bronze_rows: DataFrame, known_types: dict) -> DataFrame:
    """Bronze rows loaded from messages, with payload types aligned to the Bronze history."""
    return bronze_rows.select(
        *[F.col(c).try_cast(known_types[c]).alias(c) if c in known_types else F.col(c) for c in bronze_rows.columns]
    )


def backfill_range(
    spark: SparkSession, data_dir: str, first_date: str | None, last_date: str | None, marts: dict[str, Mart]
) -> TransactionLake:
    """History from Bronze, then the landed message runs of the ingest-date range as one batch."""
    bronze = presets.bronze_transactions(spark, data_dir)
    lake = TransactionLake.fresh(spark, marts)
    lake.apply(bronze, 0)
    messages = transaction_messages(spark, data_dir)
    if first_date is not None:
        messages = messages.where(F.col("ingest_date").between(first_date, last_date))
    raw = Lake(spark, f"{lake.root}/bronze")
    load_bronze(messages, raw, bronze.columns)
    types = {f.name: f.dataType for f in bronze.schema.fields}
    loaded = message_bronze_rows(raw.read("bronze_transactions"), types)
    lake.apply(loaded, 1, lambda: message_delivery_rank("run_id", "source_offset"))
    return lake


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold customer metrics after loading ingest dates 2026-03-21..25 on top of the Bronze history."""
    lake = backfill_range(spark, data_dir, "2026-03-21", "2026-03-25", {"daily_customer_metrics": daily_customer_metrics_of})
    return lake.mart("daily_customer_metrics")



# Reference SQL (DuckDB dialect), used by the tests.

UPSERT_SQL = "SELECT " + ", ".join(UPSERT_COLUMNS) + " FROM (" + _SILVER_SQL + ") s"

RUN_REPLAY_SQL = "SELECT " + ", ".join(REPLAY_COLUMNS) + " FROM (" + _SILVER_SQL + ") s"

_NEWEST_FIRST_SQL = (
    "bronze_ingested_at_utc DESC NULLS LAST, source_file DESC NULLS LAST, "
    "transaction_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST, amount DESC NULLS LAST, "
    "currency DESC NULLS LAST, merchant_name DESC NULLS LAST, merchant_category DESC NULLS LAST, event_ts DESC NULLS LAST, "
    "event_timezone DESC NULLS LAST, status DESC NULLS LAST, payment_channel DESC NULLS LAST, risk_score DESC NULLS LAST"
)

AFFECTED_DATES_SQL = (
    "WITH w AS (SELECT run_id, c_transaction_id AS tid, c_event_date AS d, "
    f"row_number() OVER (PARTITION BY run_id, c_transaction_id ORDER BY {_NEWEST_FIRST_SQL}) AS rn, "
    f"row_number() OVER (PARTITION BY c_transaction_id ORDER BY {_NEWEST_FIRST_SQL}) AS place "
    "FROM (" + _STANDARDIZED_SQL + ") s WHERE quarantine_reason IS NULL), "
    "p AS (SELECT run_id, tid, d, arg_min(d, place) OVER (PARTITION BY tid ORDER BY run_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM w WHERE rn = 1) "
    "SELECT run_id, d AS event_date FROM p UNION SELECT run_id, prev FROM p WHERE prev IS NOT NULL"
)
