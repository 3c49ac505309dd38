"""Operational and analytic reports over the transaction lake.

Run health, reconciliation and volume anomalies watch the loads; the
analytic reports (duplicates, corrections, conflicts, top risk, reach,
quantiles, calibration, segment revenue, logins) read Silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.functions.risk import is_negative_outcome, risk_band
from tallyforge.operators.asof import latest_at_or_before
from tallyforge.operators.latest import order_struct
from tallyforge.plans.customers import SEGMENT_HISTORY_SQL, customer_feed, segment_history, standardize_customers
from tallyforge.plans.events import SILVER_EVENTS_SQL, current_events, device_events, standardize_events
from tallyforge.plans.gold import MONEY_SUM_TYPE
from tallyforge.plans.marts import (
    ENRICHED_SQL,
    RISK_FLAGS_BODY_SQL,
    WITH_SILVER,
    account_dimension,
    enriched_transactions,
    flag_risk,
)
from tallyforge.plans.silver import PAYLOAD_COLUMNS, SILVER_SQL, STANDARDIZED_SQL, delivery_order

MICROS_PER_SECOND = 1_000_000


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM_TYPE)


# ---------------------------------------------------------------- load runs


def run_counts(std: DataFrame) -> DataFrame:
    """Per run: input, rejected, valid and accepted (distinct valid ids) rows and lateness."""
    valid = F.col("quarantine_reason").isNull()
    return std.groupBy("run_id").agg(
        F.max("bronze_ingest_date").alias("bronze_ingest_date"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("transaction_id"))).alias("accepted_rows"),
        F.count_if(valid & F.col("is_late_arrival")).alias("late_rows"),
        F.avg(F.when(valid, _seconds_between(F.col("bronze_ingested_at_utc"), F.col("event_ts_utc")))).alias(
            "avg_lag_seconds"
        ),
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: volume, quarantine rate, duplicate rate, late rows and mean arrival lag."""
    c = run_counts(presets.standardized_transactions(spark, data_dir))
    rows = F.col("input_rows").cast("double")
    return c.select(
        "run_id",
        "bronze_ingest_date",
        "input_rows",
        (F.col("rejected_rows") / rows).alias("quarantine_rate"),
        ((F.col("valid_rows") - F.col("accepted_rows")) / rows).alias("duplicate_rate"),
        "late_rows",
        "avg_lag_seconds",
    )


def reconcile(counts: DataFrame) -> DataFrame:
    superseded = F.col("valid_rows") - F.col("accepted_rows")
    return counts.select(
        "run_id",
        "input_rows",
        "accepted_rows",
        "rejected_rows",
        superseded.alias("superseded_rows"),
        (F.col("input_rows") == F.col("accepted_rows") + F.col("rejected_rows") + superseded).alias("balanced"),
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: input rows equal accepted plus rejected plus superseded rows."""
    return reconcile(run_counts(presets.standardized_transactions(spark, data_dir)))


def run_index(runs: DataFrame, order_col: str, block_col: str) -> DataFrame:
    """Give each run its 0-based position in ``order_col`` order without a global sort.

    Runs are grouped by the date prefix of the run id; a window over the
    (small) per-day counts gives each day's offset, and a window per day
    numbers its runs. Only the per-day table, one row per day, is ordered
    as a whole.
    """
    day = F.substring(F.col(order_col), 1, 8)
    with_day = runs.withColumn(block_col, day)
    per_day = with_day.groupBy(block_col).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_day.select(
        block_col,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    within = Window.partitionBy(block_col).orderBy(order_col)
    return (
        with_day.join(offsets, block_col)
        .withColumn("run_index", F.col("__offset") + F.row_number().over(within) - F.lit(1))
        .drop("__offset", block_col)
    )


def trailing_anomalies(
    runs: DataFrame, value: str, history: int = 96, min_history: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Compare each run's ``value`` with the mean and population std of up to ``history`` preceding runs.

    Runs are numbered, cut into blocks of ``history`` runs, and each block is
    also copied into the next one, so every run finds its whole trailing
    window inside its own partition: the window is partitioned by block
    instead of running over all runs in one task.
    """
    idx = run_index(runs, "run_id", "__day")
    block = F.floor(F.col("run_index") / F.lit(history)).cast("long")
    own = idx.withColumn("__block", block).withColumn("__own", F.lit(True))
    carried = idx.withColumn("__block", block + F.lit(1)).withColumn("__own", F.lit(False))
    w = Window.partitionBy("__block").orderBy("run_index").rowsBetween(-history, -1)
    v = F.col(value).cast("double")
    stats = own.unionByName(carried).select(
        "*",
        F.avg(v).over(w).alias("baseline_mean"),
        F.stddev_pop(v).over(w).alias("baseline_std"),
    )
    z = F.when(F.col("baseline_std") != F.lit(0.0), (v - F.col("baseline_mean")) / F.col("baseline_std"))
    return (
        stats.where(F.col("__own") & (F.col("run_index") >= F.lit(min_history)))
        .withColumn("z_score", z)
        .select(
            "run_id",
            value,
            "baseline_mean",
            "baseline_std",
            "z_score",
            F.coalesce(F.abs(F.col("z_score")) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
        )
    )


def run_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose accepted volume departs from the trailing 96 runs by more than three std."""
    counts = run_counts(presets.standardized_transactions(spark, data_dir)).select("run_id", "accepted_rows")
    return trailing_anomalies(counts, "accepted_rows")


# ---------------------------------------------------------------- table layout


def partition_cardinality(table: DataFrame, table_name: str, partition_columns: list[str]) -> DataFrame:
    """Partitions, rows and largest partition for several partition columns in one scan.

    Grouping sets compute the rows per value of every partition column from
    a single pass; NULL is its own partition.
    """
    per_value = table.groupingSets([[c] for c in partition_columns], *partition_columns).agg(
        F.count(F.lit(1)).alias("__rows"), F.grouping_id().alias("__gid")
    )
    n = len(partition_columns)
    name = F.lit(None).cast("string")
    for i, c in enumerate(partition_columns):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        name = F.when(F.col("__gid") == F.lit(gid), F.lit(c)).otherwise(name)
    stats = per_value.groupBy(name.alias("partition_column")).agg(
        F.count(F.lit(1)).alias("partition_count"),
        F.sum("__rows").alias("row_count"),
        F.max("__rows").alias("max_rows_per_partition"),
    )
    every = table.sparkSession.createDataFrame([(c,) for c in partition_columns], "partition_column string")
    return every.join(stats, "partition_column", "left").select(
        F.lit(table_name).alias("table_name"),
        "partition_column",
        F.coalesce("partition_count", F.lit(0)).cast("long").alias("partition_count"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "max_rows_per_partition",
    )


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition cardinality of the Bronze tables by ingest date (and run for transactions)."""
    return (
        partition_cardinality(
            presets.bronze_transactions(spark, data_dir), presets.TRANSACTIONS, ["bronze_ingest_date", "run_id"]
        )
        .unionByName(partition_cardinality(device_events(spark, data_dir), presets.DEVICE_EVENTS, ["bronze_ingest_date"]))
        .unionByName(partition_cardinality(customer_feed(spark, data_dir), presets.CUSTOMER_FEED, ["bronze_ingest_date"]))
    )


def file_skew(table: DataFrame, partition_col: str, file_col: str, small_below: int = 10) -> DataFrame:
    per_file = table.groupBy(partition_col, file_col).agg(F.count(F.lit(1)).alias("__rows"))
    return per_file.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("__rows").alias("row_count"),
        F.min("__rows").alias("min_rows_per_file"),
        F.max("__rows").alias("max_rows_per_file"),
        F.count_if(F.col("__rows") < F.lit(small_below)).alias("small_files"),
        (F.max("__rows") / F.avg("__rows")).alias("skew_ratio"),
    )


def file_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small landed files and skewed ingest partitions of the Bronze transaction table."""
    return file_skew(presets.bronze_transactions(spark, data_dir), "bronze_ingest_date", "source_file")


def freshness(table: DataFrame, source_name: str, arrival_col: str, as_of, limit_hours: float) -> DataFrame:
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("latest_arrival"))) / F.lit(3.6e9)
    return (
        table.agg(F.max(arrival_col).alias("latest_arrival"))
        .select(F.lit(source_name).alias("source_name"), "latest_arrival", age.alias("age_hours"))
        .withColumn("stale", F.col("age_hours") > F.lit(limit_hours))
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest arrival per input source against the as-of instant, stale beyond 24 hours."""
    from tallyforge.sources.tables import read_table

    as_of = presets.AS_OF_INSTANT
    parts = [
        freshness(presets.bronze_transactions(spark, data_dir), presets.TRANSACTIONS, "bronze_ingested_at_utc", as_of, 24),
        freshness(read_table(spark, data_dir, presets.MESSAGES), presets.MESSAGES, "broker_ts", as_of, 24),
        freshness(customer_feed(spark, data_dir), presets.CUSTOMER_FEED, "bronze_ingested_at_utc", as_of, 24),
        freshness(device_events(spark, data_dir), presets.DEVICE_EVENTS, "bronze_ingested_at_utc", as_of, 24),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- Silver analytics


def late_restatement(silver: DataFrame, close_hour: int = 2) -> DataFrame:
    """Rows of each event date that arrived after the date's daily Gold build (D+1 at ``close_hour`` UTC)."""
    close = F.timestamp_seconds(
        (F.unix_date(F.col("event_date")).cast("long") + F.lit(1)) * F.lit(86400) + F.lit(close_hour * 3600)
    )
    after = F.col("bronze_ingested_at_utc") >= close
    return (
        silver.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(after).alias("rows_after_close"),
            _money_sum(F.when(after, F.col("amount"))).alias("amount_after_close"),
        )
        .withColumn("after_close_share", F.col("rows_after_close") / F.col("transaction_count"))
    )


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each event date changed after its daily Gold build."""
    return late_restatement(presets.silver_transactions(spark, data_dir))


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    tid = F.trim("transaction_id")
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    return (
        bronze.where(tid != F.lit(""))
        .groupBy(tid.alias("transaction_id"))
        .agg(
            F.count(F.lit(1)).alias("delivery_count"),
            F.count_distinct(payload).alias("distinct_payloads"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .where(F.col("delivery_count") > F.lit(1))
    )


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once: copies, distinct payloads and runs involved."""
    return duplicate_deliveries(presets.bronze_transactions(spark, data_dir))


# Business fields compared between valid deliveries, in name order.
AUDITED_FIELDS = ["account_id", "amount", "customer_id", "event_date", "status"]


def corrections(std: DataFrame) -> DataFrame:
    """Per transaction id, the business fields that differ between valid deliveries.

    A field changed when its valid rows hold more than one distinct value,
    NULL counting as a value: min differs from max, or some but not all rows
    are NULL. Everything, first and final delivery included, is one partial
    aggregate per id.
    """
    rank = order_struct(delivery_order())

    def changed(c: str) -> Column:
        col = F.col(c)
        return (F.min(col) != F.max(col)) | ((F.count(col) > F.lit(0)) & (F.count(col) < F.count(F.lit(1))))

    agg = (
        std.where(F.col("quarantine_reason").isNull())
        .groupBy("transaction_id")
        .agg(
            F.array_compact(F.array(*[F.when(changed(c), F.lit(c)) for c in AUDITED_FIELDS])).alias(
                "changed_columns"
            ),
            F.min_by(F.col("run_id"), rank).alias("first_run_id"),
            F.max_by(F.struct("run_id", "status", "amount"), rank).alias("__final"),
        )
    )
    return agg.where(F.size("changed_columns") > F.lit(0)).select(
        "transaction_id",
        "changed_columns",
        "first_run_id",
        F.col("__final.run_id").alias("final_run_id"),
        F.col("__final.status").alias("final_status"),
        F.col("__final.amount").alias("final_amount"),
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected transactions: fields that changed between valid deliveries and the final values."""
    return corrections(presets.standardized_transactions(spark, data_dir))


def shared_accounts(silver: DataFrame) -> DataFrame:
    """Accounts linked to two or more customers, with the sorted customer ids."""
    pairs = account_dimension(silver)
    return (
        pairs.groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("customer_count") >= F.lit(2))
    )


def account_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts used by more than one customer in Silver."""
    return shared_accounts(presets.silver_transactions(spark, data_dir))


def top_accounts_by_risk(flags: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most negative outcomes (ties: more transactions, then account id).

    ``orderBy().limit(k)`` is planned as a per-task top-k merged at the end,
    so no stage sorts all accounts; ranks are numbered over the k survivors.
    """
    per_account = flags.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("is_negative_outcome")).alias("negative_outcome_count"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    order = [F.col("negative_outcome_count").desc(), F.col("transaction_count").desc(), F.col("account_id").asc()]
    top = per_account.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "account_id",
        "transaction_count",
        "negative_outcome_count",
        "avg_risk_score",
    )


def top_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 accounts by negative outcomes, with volume and mean risk."""
    return top_accounts_by_risk(flag_risk(presets.silver_transactions(spark, data_dir)))


def customer_reach(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact transactions and HLL estimates of distinct customers/accounts per date and category.

    Uses the DataSketches HLL sketch: small groups are kept as exact coupon
    lists (no register collisions), larger ones in ``2**lg_config_k``
    registers (about 0.8% relative standard error at 14), so every group
    stays well inside 5%. The sketches merge map-side, so a hot group costs
    one small sketch per task.
    """
    def estimate(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).cast("double")

    return silver.groupBy("event_date", "merchant_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        estimate("customer_id").alias("customers_estimate"),
        estimate("account_id").alias("accounts_estimate"),
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and accounts per event date and merchant category."""
    return customer_reach(presets.silver_transactions(spark, data_dir))


def amount_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of amount per category from mergeable quantile sketches.

    ``percentile_approx`` returns an actual amount whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("transaction_count"), q.alias("__q"))
        .select(
            "merchant_category",
            "transaction_count",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per merchant category."""
    return amount_percentiles(presets.silver_transactions(spark, data_dir))


def calibration(silver: DataFrame) -> DataFrame:
    banded = silver.select(
        "risk_model_version",
        risk_band(F.col("risk_score")).alias("risk_band"),
        is_negative_outcome(F.col("status")).alias("neg"),
        "risk_score",
    )
    return (
        banded.groupBy("risk_model_version", "risk_band")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if("neg").alias("negative_outcome_count"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
        .withColumn("negative_rate", F.col("negative_outcome_count") / F.col("transaction_count"))
        .select(
            "risk_model_version", "risk_band", "transaction_count", "negative_outcome_count", "negative_rate", "avg_risk_score"
        )
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed negative-outcome rate per risk band and risk model version."""
    return calibration(presets.silver_transactions(spark, data_dir))


def monthly_segment_revenue(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(
        F.trunc("event_date", "month").alias("event_month"), "customer_segment", "country_code"
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("customer_id").alias("active_customers"),
        _money_sum(F.col("amount")).alias("gross_amount"),
        _money_sum(F.when(F.col("status") == F.lit("approved"), F.col("amount"))).alias("approved_amount"),
    )


def segment_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and active customers by current segment and country."""
    return monthly_segment_revenue(enriched_transactions(spark, data_dir))


def revenue_by_segment_history(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Daily revenue by the segment valid at each transaction's instant (as-of join on the history)."""
    left = silver.select("transaction_id", "customer_id", "event_ts_utc", "event_date", "amount", "status")
    right = history.select("customer_id", "valid_from", "customer_segment")
    joined = latest_at_or_before(
        left, right, "customer_id", "event_ts_utc", "valid_from", ["customer_segment"], "version", 86_400
    )
    return joined.groupBy("event_date", F.col("version.customer_segment").alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum(F.col("amount")).alias("gross_amount"),
        _money_sum(F.when(F.col("status") == F.lit("approved"), F.col("amount"))).alias("approved_amount"),
    )


def revenue_by_historical_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue by the customer segment valid when each transaction happened."""
    history = segment_history(standardize_customers(customer_feed(spark, data_dir)))
    return revenue_by_segment_history(presets.silver_transactions(spark, data_dir), history)


def shared_devices(events: DataFrame) -> DataFrame:
    """Devices that logged in more than one customer: customer count, logins, first and last login.

    ``count_distinct`` is planned as two aggregation rounds: (device,
    customer) pairs are de-duplicated map-side first, so a device shared by
    many customers ships at most one row per customer, never its full list.
    """
    logins = events.where(F.col("event_name") == F.lit("device_login"))
    return (
        logins.groupBy("device_id")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count(F.lit(1)).alias("login_count"),
            F.min("event_ts_utc").alias("first_login_at"),
            F.max("event_ts_utc").alias("last_login_at"),
        )
        .where(F.col("customer_count") > F.lit(1))
    )


def shared_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by more than one customer, a fraud signal beside shared accounts."""
    return shared_devices(current_events(standardize_events(device_events(spark, data_dir))))


def logins_before(silver: DataFrame, events: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Each transaction's latest device login of its customer in (t - lookback, t]."""
    logins = events.where(F.col("event_name") == F.lit("device_login")).select(
        "customer_id", F.col("event_ts_utc").alias("login_at"), "device_id"
    )
    left = silver.select("transaction_id", "customer_id", "event_ts_utc")
    m = latest_at_or_before(left, logins, "customer_id", "event_ts_utc", "login_at", ["device_id"], "login")
    window_start = F.col("event_ts_utc") - F.make_dt_interval(F.lit(0), F.lit(lookback_hours))
    hit = F.col("login.login_at") > window_start
    return m.select(
        "transaction_id",
        "customer_id",
        F.when(hit, F.col("login.login_at")).alias("last_login_at"),
        F.when(hit, F.col("login.device_id")).alias("device_id"),
        F.when(hit, _seconds_between(F.col("event_ts_utc"), F.col("login.login_at"))).alias("seconds_since_login"),
    )


def login_before_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, the customer's most recent device login within the preceding 24 hours."""
    events = current_events(standardize_events(device_events(spark, data_dir)))
    return logins_before(presets.silver_transactions(spark, data_dir), events)


# Reference SQL (DuckDB dialect) for the reports, used by the tests.
_DELIVERY_ORDER_SQL = (
    "bronze_ingested_at_utc {d} NULLS {n}, source_file {d} NULLS {n}, transaction_id {d} NULLS {n}, "
    "customer_id {d} NULLS {n}, account_id {d} NULLS {n}, amount {d} NULLS {n}, currency {d} NULLS {n}, "
    "merchant_name {d} NULLS {n}, merchant_category {d} NULLS {n}, event_ts {d} NULLS {n}, "
    "event_timezone {d} NULLS {n}, status {d} NULLS {n}, payment_channel {d} NULLS {n}, risk_score {d} NULLS {n}"
)

RUN_COUNTS_SQL = (
    "SELECT run_id, max(bronze_ingest_date) AS bronze_ingest_date, count(*) AS input_rows, "
    "count(*) FILTER (WHERE quarantine_reason IS NOT NULL) AS rejected_rows, "
    "count(*) FILTER (WHERE quarantine_reason IS NULL) AS valid_rows, "
    "count(DISTINCT c_transaction_id) FILTER (WHERE quarantine_reason IS NULL) AS accepted_rows, "
    "count(*) FILTER (WHERE quarantine_reason IS NULL AND c_is_late_arrival) AS late_rows, "
    "avg(epoch_us(bronze_ingested_at_utc) - epoch_us(c_event_ts_utc)) FILTER (WHERE quarantine_reason IS NULL) / 1e6 "
    "AS avg_lag_seconds FROM (" + STANDARDIZED_SQL + ") s GROUP BY run_id"
)

RUN_HEALTH_SQL = (
    "SELECT run_id, bronze_ingest_date, input_rows, rejected_rows / input_rows AS quarantine_rate, "
    "(valid_rows - accepted_rows) / input_rows AS duplicate_rate, late_rows, avg_lag_seconds FROM ("
    + RUN_COUNTS_SQL
    + ") c"
)

RUN_RECONCILIATION_SQL = (
    "SELECT run_id, input_rows, accepted_rows, rejected_rows, valid_rows - accepted_rows AS superseded_rows, "
    "input_rows = valid_rows + rejected_rows AS balanced FROM (" + RUN_COUNTS_SQL + ") c"
)

RUN_VOLUME_ANOMALY_SQL = (
    "SELECT run_id, accepted_rows, m AS baseline_mean, sd AS baseline_std, "
    "CASE WHEN sd <> 0 THEN (accepted_rows - m) / sd END AS z_score, "
    "coalesce(abs(CASE WHEN sd <> 0 THEN (accepted_rows - m) / sd END) > 3, false) AS is_anomaly FROM ("
    "SELECT run_id, accepted_rows, avg(accepted_rows) OVER w AS m, stddev_pop(accepted_rows) OVER w AS sd, "
    "row_number() OVER (ORDER BY run_id) - 1 AS idx FROM (" + RUN_COUNTS_SQL + ") c "
    "WINDOW w AS (ORDER BY run_id ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)) a WHERE idx >= 8"
)


def _partition_sql(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS partition_column, count(*) AS partition_count, "
        f"coalesce(sum(n), 0) AS row_count, max(n) AS max_rows_per_partition "
        f"FROM (SELECT {col}, count(*) AS n FROM {table} GROUP BY {col}) p"
    )


PARTITION_STATS_SQL = " UNION ALL ".join(
    _partition_sql(t, c)
    for t, c in [
        ("txn_bronze", "bronze_ingest_date"),
        ("txn_bronze", "run_id"),
        ("device_events", "bronze_ingest_date"),
        ("customer_feed", "bronze_ingest_date"),
    ]
)

FILE_SKEW_SQL = (
    "SELECT bronze_ingest_date, count(*) AS file_count, sum(n) AS row_count, min(n) AS min_rows_per_file, "
    "max(n) AS max_rows_per_file, count(*) FILTER (WHERE n < 10) AS small_files, max(n) / avg(n) AS skew_ratio "
    "FROM (SELECT bronze_ingest_date, source_file, count(*) AS n FROM txn_bronze GROUP BY ALL) f "
    "GROUP BY bronze_ingest_date"
)

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_name, max({c}) AS latest_arrival, "
    f"(epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(max({c}))) / 3.6e9 AS age_hours, "
    f"(epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(max({c}))) / 3.6e9 > 24 AS stale FROM {t}"
    for t, c in [
        ("txn_bronze", "bronze_ingested_at_utc"),
        ("txn_messages", "broker_ts"),
        ("customer_feed", "bronze_ingested_at_utc"),
        ("device_events", "bronze_ingested_at_utc"),
    ]
)

LATE_RESTATEMENTS_SQL = (
    "WITH silver AS (" + SILVER_SQL + ") "
    "SELECT event_date, count(*) AS transaction_count, count(*) FILTER (WHERE late) AS rows_after_close, "
    "CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(28,2)) AS amount_after_close, "
    "count(*) FILTER (WHERE late) / count(*) AS after_close_share FROM ("
    "SELECT *, bronze_ingested_at_utc >= timezone('UTC', CAST(event_date + INTERVAL 1 DAY AS TIMESTAMP) "
    "+ INTERVAL 2 HOUR) AS late FROM silver) s GROUP BY event_date"
)

DUPLICATE_DELIVERIES_SQL = (
    "SELECT trim(transaction_id) AS transaction_id, count(*) AS delivery_count, "
    "count(DISTINCT (transaction_id, customer_id, account_id, amount, currency, merchant_name, merchant_category, "
    "event_ts, event_timezone, status, payment_channel, risk_score)) AS distinct_payloads, "
    "count(DISTINCT run_id) AS run_count, min(run_id) AS first_run_id, max(run_id) AS last_run_id "
    "FROM txn_bronze WHERE trim(transaction_id) <> '' GROUP BY trim(transaction_id) HAVING count(*) > 1"
)


def _changed_sql(name: str, expr: str) -> str:
    return f"CASE WHEN count(DISTINCT {expr}) + max(CASE WHEN {expr} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{name}' END"


CORRECTION_AUDIT_SQL = (
    "WITH v AS (SELECT *, row_number() OVER (PARTITION BY c_transaction_id ORDER BY "
    + _DELIVERY_ORDER_SQL.format(d="ASC", n="FIRST")
    + ") AS first_rn, row_number() OVER (PARTITION BY c_transaction_id ORDER BY "
    + _DELIVERY_ORDER_SQL.format(d="DESC", n="LAST")
    + ") AS last_rn FROM ("
    + STANDARDIZED_SQL
    + ") s WHERE quarantine_reason IS NULL), "
    "a AS (SELECT c_transaction_id AS transaction_id, list_filter(["
    + ", ".join(_changed_sql(c, f"c_{c}") for c in AUDITED_FIELDS)
    + "], lambda x: x IS NOT NULL) AS changed_columns, "
    "max(run_id) FILTER (WHERE first_rn = 1) AS first_run_id, max(run_id) FILTER (WHERE last_rn = 1) AS final_run_id, "
    "max(c_status) FILTER (WHERE last_rn = 1) AS final_status, max(c_amount) FILTER (WHERE last_rn = 1) AS final_amount "
    "FROM v GROUP BY c_transaction_id) "
    "SELECT transaction_id, changed_columns, first_run_id, final_run_id, final_status, final_amount "
    "FROM a WHERE len(changed_columns) > 0"
)

SHARED_ACCOUNTS_SQL = (
    "WITH silver AS (" + SILVER_SQL + ") SELECT account_id, count(DISTINCT customer_id) AS customer_count, "
    "list_sort(list(DISTINCT customer_id)) AS customer_ids FROM silver GROUP BY account_id "
    "HAVING count(DISTINCT customer_id) >= 2"
)

TOP_RISK_ACCOUNTS_SQL = (
    WITH_SILVER
    + "SELECT CAST(row_number() OVER (ORDER BY negative_outcome_count DESC, transaction_count DESC, account_id) "
    "AS INTEGER) AS rank, account_id, transaction_count, negative_outcome_count, avg_risk_score FROM ("
    "SELECT account_id, count(*) AS transaction_count, count(*) FILTER (WHERE is_negative_outcome) "
    "AS negative_outcome_count, avg(risk_score) AS avg_risk_score FROM (" + RISK_FLAGS_BODY_SQL + ") f "
    "GROUP BY account_id ORDER BY negative_outcome_count DESC, transaction_count DESC, account_id LIMIT 100) t"
)

RISK_CALIBRATION_SQL = (
    WITH_SILVER
    + "SELECT risk_model_version, risk_band, count(*) AS transaction_count, "
    "count(*) FILTER (WHERE is_negative_outcome) AS negative_outcome_count, "
    "count(*) FILTER (WHERE is_negative_outcome) / count(*) AS negative_rate, avg(risk_score) AS avg_risk_score "
    "FROM (SELECT risk_model_version, risk_score, CASE WHEN risk_score >= 0.85 THEN 'high' "
    "WHEN risk_score >= 0.60 THEN 'medium' ELSE 'low' END AS risk_band, "
    "coalesce(status IN ('declined', 'chargeback'), false) AS is_negative_outcome FROM silver) f "
    "GROUP BY risk_model_version, risk_band"
)

SEGMENT_COUNTRY_REVENUE_SQL = (
    WITH_SILVER
    + "SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month, customer_segment, country_code, "
    "count(*) AS transaction_count, count(DISTINCT customer_id) AS active_customers, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS gross_amount, "
    "CAST(coalesce(sum(amount) FILTER (WHERE status = 'approved'), 0) AS DECIMAL(28,2)) AS approved_amount "
    "FROM (" + ENRICHED_SQL + ") e GROUP BY ALL"
)

HISTORICAL_SEGMENT_REVENUE_SQL = (
    "WITH silver AS (" + SILVER_SQL + "), h AS (" + SEGMENT_HISTORY_SQL + ") "
    "SELECT s.event_date, h.customer_segment, count(*) AS transaction_count, "
    "CAST(coalesce(sum(s.amount), 0) AS DECIMAL(28,2)) AS gross_amount, "
    "CAST(coalesce(sum(s.amount) FILTER (WHERE s.status = 'approved'), 0) AS DECIMAL(28,2)) AS approved_amount "
    "FROM silver s LEFT JOIN h ON s.customer_id = h.customer_id AND h.valid_from <= s.event_ts_utc "
    "AND (h.valid_to IS NULL OR s.event_ts_utc < h.valid_to) GROUP BY ALL"
)

LOGIN_BEFORE_TRANSACTION_SQL = (
    "WITH silver AS (" + SILVER_SQL + "), ev AS (" + SILVER_EVENTS_SQL + "), "
    "logins AS (SELECT customer_id, event_ts_utc AS login_at, device_id FROM ev WHERE event_name = 'device_login'), "
    "c AS (SELECT s.transaction_id, s.customer_id, s.event_ts_utc, l.login_at, l.device_id, "
    "row_number() OVER (PARTITION BY s.transaction_id ORDER BY l.login_at DESC NULLS LAST, l.device_id DESC NULLS LAST) AS rn "
    "FROM silver s LEFT JOIN logins l ON l.customer_id = s.customer_id AND l.login_at <= s.event_ts_utc "
    "AND l.login_at > s.event_ts_utc - INTERVAL 24 HOUR) "
    "SELECT transaction_id, customer_id, login_at AS last_login_at, device_id, "
    "(epoch_us(event_ts_utc) - epoch_us(login_at)) / 1e6 AS seconds_since_login FROM c WHERE rn = 1"
)

SHARED_DEVICES_SQL = (
    "WITH ev AS (" + SILVER_EVENTS_SQL + ") SELECT device_id, count(DISTINCT customer_id) AS customer_count, "
    "count(*) AS login_count, min(event_ts_utc) AS first_login_at, max(event_ts_utc) AS last_login_at "
    "FROM ev WHERE event_name = 'device_login' GROUP BY device_id HAVING count(DISTINCT customer_id) > 1"
)
