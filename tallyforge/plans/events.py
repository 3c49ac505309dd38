"""Device-event feed -> canonical device events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.functions.text import blank
from tallyforge.functions.timeparse import event_date_of, event_time_utc
from tallyforge.operators.latest import latest_per_key
from tallyforge.operators.months import ingest_months, rows_of_month
from tallyforge.operators.rules import first_failing_rule
from tallyforge.plans.silver import event_time_sql
from tallyforge.sinks.feed_table import FeedTable
from tallyforge.sinks.lake import shared_root
from tallyforge.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "event_name", "customer_id", "device_id", "event_ts_utc", "event_date", "run_id"]


def standardize_events(events: DataFrame) -> DataFrame:
    """Clean every device event; times are read as UTC unless they carry an offset."""
    raw = F.struct("event_name", "customer_id", "device_id", "event_ts").alias("raw_payload")
    df = events.select("*", raw, event_time_utc(F.col("event_ts")).alias("event_ts_utc"))
    df = df.withColumns(
        {
            "event_id": F.trim("event_id"),
            "customer_id": F.trim("customer_id"),
            "device_id": F.trim("device_id"),
            "event_name": F.lower(F.trim("event_name")),
            "event_date": event_date_of(F.col("event_ts_utc")),
        }
    )
    rules = [
        ("missing_event_id", blank(F.col("event_id"))),
        ("missing_customer_id", blank(F.col("customer_id"))),
        ("invalid_timestamp", F.col("event_ts_utc").isNull()),
    ]
    return df.withColumn("quarantine_reason", first_failing_rule(rules))


def current_events(std: DataFrame) -> DataFrame:
    """One row per event id: the newest valid delivery."""
    valid = std.where(F.col("quarantine_reason").isNull())
    order = [F.col("bronze_ingested_at_utc"), F.col("source_file"), F.col("raw_payload")]
    return latest_per_key(valid, ["event_id"], order).select(*EVENT_COLUMNS)


def staged_events(events: DataFrame) -> DataFrame:
    """Staging view: ids unchanged, event time typed as a UTC timestamp, name dropped."""
    return events.select("event_id", "customer_id", "device_id", event_time_utc(F.col("event_ts")).alias("event_ts"))


def device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, presets.DEVICE_EVENTS)


def event_table(spark: SparkSession, root: str) -> FeedTable:
    """The stored table of canonical device events under ``root``."""
    return FeedTable(spark, root, "event_id", ["bronze_ingested_at_utc", "source_file", "raw_payload"], EVENT_COLUMNS)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical device events, upserted month by month by event id; rejects quarantined."""
    std = standardize_events(device_events(spark, data_dir))
    table = event_table(spark, shared_root(spark, "events"))
    for i, month in enumerate(ingest_months(std)):
        table.merge(rows_of_month(std, month), i, ["event_id", "run_id"])
    return table.current()


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of device events with a typed event time."""
    return staged_events(device_events(spark, data_dir))


# Reference SQL (DuckDB dialect) for the device-event rules, used by the tests.
STANDARDIZED_EVENTS_SQL = (
    "SELECT *, trim(event_id) AS c_event_id, trim(customer_id) AS c_customer_id, trim(device_id) AS c_device_id, "
    "lower(trim(event_name)) AS c_event_name, CAST(timezone('UTC', c_event_ts_utc) AS DATE) AS c_event_date, "
    "CASE WHEN trim(event_id) IS NULL OR trim(event_id) = '' THEN 'missing_event_id' "
    "WHEN trim(customer_id) IS NULL OR trim(customer_id) = '' THEN 'missing_customer_id' "
    "WHEN c_event_ts_utc IS NULL THEN 'invalid_timestamp' END AS quarantine_reason FROM ("
    + event_time_sql("SELECT * FROM device_events", "'UTC'")
    + ") e"
)

SILVER_EVENTS_SQL = (
    "SELECT c_event_id AS event_id, c_event_name AS event_name, c_customer_id AS customer_id, c_device_id AS device_id, "
    "c_event_ts_utc AS event_ts_utc, c_event_date AS event_date, run_id FROM ("
    "SELECT *, row_number() OVER (PARTITION BY c_event_id ORDER BY bronze_ingested_at_utc DESC NULLS LAST, "
    "source_file DESC NULLS LAST, event_name DESC NULLS LAST, customer_id DESC NULLS LAST, "
    "device_id DESC NULLS LAST, event_ts DESC NULLS LAST) AS rn FROM ("
    + STANDARDIZED_EVENTS_SQL
    + ") s WHERE quarantine_reason IS NULL) w WHERE rn = 1"
)

STAGED_EVENTS_SQL = (
    "SELECT event_id, customer_id, device_id, c_event_ts_utc AS event_ts FROM ("
    + event_time_sql("SELECT * FROM device_events", "'UTC'")
    + ") e"
)
