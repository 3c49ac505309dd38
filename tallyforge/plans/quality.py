"""Quality jobs over the lake layers: rule suites, gates, profiles and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators import quality as Q
from tallyforge.plans.customers import customer_feed
from tallyforge.plans.events import device_events
from tallyforge.plans.gold import daily_customer_metrics_of
from tallyforge.plans.silver import SILVER_COLUMNS, SILVER_SQL, STANDARDIZED_SQL
from tallyforge.sources.tables import read_table

# Columns profiled for completeness on every Bronze load.
PROFILED_COLUMNS = ["transaction_id", "customer_id", "account_id", "amount", "event_ts", "merchant_region"]


def layer_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The table each suite applies to: Bronze as landed, Silver, and the Gold customer mart."""
    silver = presets.silver_transactions(spark, data_dir)
    return {
        "bronze": presets.bronze_transactions(spark, data_dir),
        "silver": silver,
        "gold": daily_customer_metrics_of(silver),
    }


def suite_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of every suite, each suite evaluated in one scan of its table."""
    rules = Q.rules_from_table(read_table(spark, data_dir, presets.EXPECTATIONS))
    tables = layer_tables(spark, data_dir)
    results = None
    for suite in sorted({r.suite for r in rules}):
        if suite not in tables:
            raise ValueError(f"no table is bound to suite {suite!r}")
        part = Q.evaluate_rules(tables[suite], [r for r in rules if r.suite == suite])
        results = part if results is None else results.unionByName(part)
    return results.select("rule_id", "suite", "expectation_type", "column_name", "severity", "failed_count", "passed")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and verdict for every column of the Bronze transaction table."""
    return Q.null_counts(presets.bronze_transactions(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in the key columns of the three Bronze feeds."""
    return (
        Q.uniqueness(presets.bronze_transactions(spark, data_dir), presets.TRANSACTIONS, "transaction_id")
        .unionByName(Q.uniqueness(customer_feed(spark, data_dir), presets.CUSTOMER_FEED, "record_id"))
        .unionByName(Q.uniqueness(device_events(spark, data_dir), presets.DEVICE_EVENTS, "event_id"))
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver values outside each accepted-values rule of the Silver suite, with counts."""
    rules = [
        r
        for r in Q.rules_from_table(read_table(spark, data_dir, presets.EXPECTATIONS))
        if r.suite == "silver" and r.expectation_type == "accepted_values"
    ]
    return Q.offending_values(presets.silver_transactions(spark, data_dir), rules).select(
        "rule_id", "column_name", "value", "row_count"
    )


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions with a negative amount (refunds); NULL and zero pass."""
    silver = presets.silver_transactions(spark, data_dir)
    return silver.where(F.col("amount") < F.lit(0)).select("transaction_id", "amount")


def dq_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions whose risk score lies outside [0, 1]; NULL passes."""
    silver = presets.silver_transactions(spark, data_dir)
    return silver.where((F.col("risk_score") < F.lit(0)) | (F.col("risk_score") > F.lit(1))).select(
        "transaction_id", "risk_score"
    )


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per quality rule over its layer's whole table."""
    return suite_results(spark, data_dir)


def dq_severity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layer: failed rules by severity and whether promotion halts."""
    return Q.severity_gate(suite_results(spark, data_dir))


def dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality verdict per layer run (passed flag, number of checks), appended to the metrics table."""
    from tallyforge.sinks.lake import Lake

    verdicts = Q.suite_verdicts(suite_results(spark, data_dir)).drop("blocked")
    return record_verdicts(verdicts, Lake.fresh(spark, "quality"))


class PromotionBlocked(RuntimeError):
    """Raised when a layer may not be promoted because a blocker rule failed."""


def require_unblocked(verdicts: DataFrame, layer: str) -> None:
    """Stop promotion of ``layer`` when its verdict is blocked (a failed blocker rule)."""
    row = verdicts.where(F.col("layer") == F.lit(layer)).select("blocked").first()
    if row is not None and row.blocked:
        raise PromotionBlocked(f"layer {layer!r} has failed blocker rules; promotion halted")


QUALITY_METRICS = "dq_metrics"


def record_verdicts(verdicts: DataFrame, lake) -> DataFrame:
    """Append the verdicts to the quality metrics table and return what was stored."""
    lake.append(verdicts, QUALITY_METRICS)
    return lake.read(QUALITY_METRICS)


def layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every layer with its suite, record the verdicts, and mark layers whose promotion halts."""
    from tallyforge.sinks.lake import Lake

    verdicts = Q.suite_verdicts(suite_results(spark, data_dir), "manual")
    return record_verdicts(verdicts, Lake.fresh(spark, "quality"))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and key-column NULL ratios of Bronze transactions per ingest date."""
    bronze = presets.bronze_transactions(spark, data_dir)
    return Q.profile_metrics(bronze, ["bronze_ingest_date"], PROFILED_COLUMNS)


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile metrics that moved by more than 0.1 between January and March 1-20 loads."""
    bronze = presets.bronze_transactions(spark, data_dir)
    date = F.col("bronze_ingest_date")
    baseline = Q.profile_metrics(bronze.where(date.between("2026-01-01", "2026-01-31")), [], PROFILED_COLUMNS)
    current = Q.profile_metrics(bronze.where(date.between("2026-03-01", "2026-03-20")), [], PROFILED_COLUMNS)
    return Q.metric_drift(baseline, current, 0.1)


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily validity rate and key NULL ratios of incoming transactions."""
    std = presets.standardized_transactions(spark, data_dir)
    rows = F.count(F.lit(1))
    return std.groupBy("bronze_ingest_date").agg(
        rows.alias("row_count"),
        (F.count_if(F.col("quarantine_reason").isNull()) / rows).alias("valid_ratio"),
        (F.count_if(F.col("raw_payload.transaction_id").isNull()) / rows).alias("transaction_id_null_ratio"),
        (F.count_if(F.col("raw_payload.customer_id").isNull()) / rows).alias("customer_id_null_ratio"),
    )


# Reference SQL (DuckDB dialect) for the quality jobs, used by the tests.

# Columns of the Bronze transaction table, in table order.
BRONZE_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "amount", "currency", "merchant_name", "merchant_category",
    "event_ts", "event_timezone", "status", "payment_channel", "risk_score", "merchant_region",
    "risk_model_version", "_corrupt_record", "bronze_ingest_date", "run_id", "bronze_ingested_at_utc", "source_file",
]

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM txn_bronze"
    for c in BRONZE_COLUMNS
)

UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_count, "
    f"count(*) - count(DISTINCT {c}) - max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS duplicate_rows, "
    f"count(*) = count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS passed FROM {t}"
    for t, c in [("txn_bronze", "transaction_id"), ("customer_feed", "record_id"), ("device_events", "event_id")]
)

_SILVER_TEXT_COLUMNS = [c for c in SILVER_COLUMNS if c not in ("amount", "risk_score", "event_ts_utc", "event_date",
                                                               "is_late_arrival", "bronze_ingested_at_utc",
                                                               "silver_updated_at_utc")]

OFFENDING_VALUES_SQL = (
    "WITH silver AS (" + SILVER_SQL + "), "
    "r AS (SELECT * FROM dq_expectations WHERE suite = 'silver' AND expectation_type = 'accepted_values'), "
    "v AS (SELECT r.rule_id, r.column_name, r.allowed_values, CASE r.column_name "
    + " ".join(f"WHEN '{c}' THEN s.{c}" for c in _SILVER_TEXT_COLUMNS)
    + " END AS value FROM silver s CROSS JOIN r) "
    "SELECT rule_id, column_name, value, count(*) AS row_count FROM v "
    "WHERE value IS NOT NULL AND NOT list_contains(allowed_values, value) GROUP BY rule_id, column_name, value"
)

NEGATIVE_AMOUNTS_SQL = "WITH silver AS (" + SILVER_SQL + ") SELECT transaction_id, amount FROM silver WHERE amount < 0"

RISK_OUT_OF_BOUNDS_SQL = (
    "WITH silver AS (" + SILVER_SQL + ") SELECT transaction_id, risk_score FROM silver "
    "WHERE risk_score < 0 OR risk_score > 1"
)

PROFILE_SQL = (
    "SELECT bronze_ingest_date, 'row_count' AS metric_name, CAST(count(*) AS DOUBLE) AS metric_value "
    "FROM txn_bronze GROUP BY bronze_ingest_date UNION ALL "
    + " UNION ALL ".join(
        f"SELECT bronze_ingest_date, '{c}_null_ratio', count(*) FILTER (WHERE {c} IS NULL) / greatest(count(*), 1) "
        "FROM txn_bronze GROUP BY bronze_ingest_date"
        for c in PROFILED_COLUMNS
    )
)


def _range_profile_sql(lo: str, hi: str) -> str:
    where = f"WHERE bronze_ingest_date BETWEEN '{lo}' AND '{hi}'"
    return (
        f"SELECT 'row_count' AS metric_name, CAST(count(*) AS DOUBLE) AS metric_value FROM txn_bronze {where} UNION ALL "
        + " UNION ALL ".join(
            f"SELECT '{c}_null_ratio', count(*) FILTER (WHERE {c} IS NULL) / greatest(count(*), 1) FROM txn_bronze {where}"
            for c in PROFILED_COLUMNS
        )
    )


METRIC_DRIFT_SQL = (
    "SELECT b.metric_name, b.metric_value AS baseline_value, c.metric_value AS current_value, "
    "c.metric_value - b.metric_value AS delta FROM ("
    + _range_profile_sql("2026-01-01", "2026-01-31")
    + ") b JOIN ("
    + _range_profile_sql("2026-03-01", "2026-03-20")
    + ") c ON b.metric_name = c.metric_name WHERE abs(c.metric_value - b.metric_value) > 0.1"
)

QUALITY_TREND_SQL = (
    "SELECT bronze_ingest_date, count(*) AS row_count, "
    "count(*) FILTER (WHERE quarantine_reason IS NULL) / count(*) AS valid_ratio, "
    "count(*) FILTER (WHERE transaction_id IS NULL) / count(*) AS transaction_id_null_ratio, "
    "count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS customer_id_null_ratio FROM ("
    + STANDARDIZED_SQL
    + ") s GROUP BY bronze_ingest_date"
)
