"""Row-level views of each standardization rule over the Bronze table.

Each job exposes one rule (cleaning, amount parsing, zone aliasing, event
time, lateness, rejection, deduplication) on the whole table, so the rule can
be inspected and tested in isolation from the rest of the promotion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.functions.money import parse_amount
from tallyforge.functions.text import cleaned_transaction_columns
from tallyforge.functions.timeparse import event_date_of, event_time_utc, zone_name
from tallyforge.plans.silver import PAYLOAD_COLUMNS, STANDARDIZED_SQL, event_time_sql, late_flag, rejected_rows
from tallyforge.operators.latest import latest_per_key


def cleaned_fields(bronze: DataFrame) -> DataFrame:
    rules = cleaned_transaction_columns()
    return bronze.select(*[rules[c].alias(c) for c in rules], "run_id", "source_file")


def parsed_amounts(bronze: DataFrame) -> DataFrame:
    return bronze.select(F.col("amount").alias("raw_amount"), parse_amount(F.col("amount")).alias("amount"))


def zone_aliases(bronze: DataFrame) -> DataFrame:
    """One row per distinct raw zone label (NULL included) with its zone id and row count."""
    return (
        bronze.groupBy(F.col("event_timezone").alias("raw_timezone"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("raw_timezone", zone_name(F.col("raw_timezone")).alias("zone_name"), "row_count")
    )


def event_times(bronze: DataFrame) -> DataFrame:
    ts = event_time_utc(F.col("event_ts"), F.col("event_timezone"))
    return bronze.select("event_ts", "event_timezone", ts.alias("event_ts_utc")).withColumn(
        "event_date", event_date_of(F.col("event_ts_utc"))
    )


def lateness_by_date(bronze: DataFrame, as_of, late_days: int) -> DataFrame:
    return (
        event_times(bronze)
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("event_date", late_flag(F.col("event_date"), as_of, late_days).alias("is_late_arrival"), "row_count")
    )


def reject_reason_rows(std: DataFrame) -> DataFrame:
    return rejected_rows(std).select(
        F.col("raw_payload.transaction_id").alias("transaction_id"), "run_id", "source_file", "quarantine_reason"
    )


def newest_deliveries(bronze: DataFrame) -> DataFrame:
    """Newest delivery per trimmed transaction id, with the number of deliveries."""
    df = bronze.where(F.trim("transaction_id") != F.lit("")).select(
        F.trim("transaction_id").alias("tid"),
        "run_id",
        "bronze_ingested_at_utc",
        "source_file",
        F.col("amount"),
        F.col("status"),
        F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS]).alias("raw_payload"),
    )
    order = [F.col("bronze_ingested_at_utc"), F.col("source_file"), F.col("raw_payload")]
    best = latest_per_key(df, ["tid"], order, count_as="delivery_count")
    return best.select(
        F.col("tid").alias("transaction_id"),
        "run_id",
        "bronze_ingested_at_utc",
        "source_file",
        "amount",
        "status",
        "delivery_count",
    )


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text fields of every Bronze transaction row."""
    return cleaned_fields(presets.bronze_transactions(spark, data_dir))


def parse_amount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amount text next to its parsed money value for every Bronze row."""
    return parsed_amounts(presets.bronze_transactions(spark, data_dir))


def timezone_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw zone labels, the zone id each maps to, and how many rows carry it."""
    return zone_aliases(presets.bronze_transactions(spark, data_dir))


def event_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event time and zone next to the parsed UTC instant and date, per Bronze row."""
    return event_times(presets.bronze_transactions(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event date with the date's lateness flag relative to the preset as-of date."""
    return lateness_by_date(presets.bronze_transactions(spark, data_dir), presets.AS_OF, presets.LATE_DAYS)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid Bronze row with the first rule it fails."""
    return reject_reason_rows(presets.standardized_transactions(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delivery of each transaction id with a deterministic tie-break."""
    return newest_deliveries(presets.bronze_transactions(spark, data_dir))


# Reference SQL (DuckDB dialect) stating each rule independently; the tests compare the jobs with it.
CLEANED_FIELDS_SQL = """
SELECT trim(transaction_id) AS transaction_id, trim(customer_id) AS customer_id, trim(account_id) AS account_id,
  trim(merchant_name) AS merchant_name, upper(coalesce(currency, 'USD')) AS currency,
  lower(coalesce(trim(merchant_category), 'unknown')) AS merchant_category,
  lower(coalesce(status, 'unknown')) AS status, lower(coalesce(payment_channel, 'unknown')) AS payment_channel,
  CAST(risk_score AS DOUBLE) AS risk_score, run_id, source_file
FROM txn_bronze
"""

PARSED_AMOUNTS_SQL = r"""
SELECT amount AS raw_amount,
  CASE WHEN regexp_full_match(trim(replace(amount, ',', '')), '-?[0-9]+(\.[0-9]+)?')
       THEN try_cast(trim(replace(amount, ',', '')) AS DECIMAL(18,2)) END AS amount
FROM txn_bronze
"""

ZONE_ALIASES_SQL = """
SELECT event_timezone AS raw_timezone,
  CASE WHEN event_timezone IS NULL THEN 'UTC'
       WHEN lower(trim(event_timezone)) IN ('', 'z', 'utc', 'gmt') THEN 'UTC'
       WHEN lower(trim(event_timezone)) = 'est' THEN 'America/New_York'
       ELSE event_timezone END AS zone_name,
  count(*) AS row_count
FROM txn_bronze GROUP BY event_timezone
"""

EVENT_TIMES_SQL = (
    "SELECT event_ts, event_timezone, c_event_ts_utc AS event_ts_utc, "
    "CAST(timezone('UTC', c_event_ts_utc) AS DATE) AS event_date FROM ("
    + event_time_sql("SELECT * FROM txn_bronze")
    + ") e"
)

LATENESS_BY_DATE_SQL = (
    "SELECT event_date, event_date < DATE '2026-02-15' AS is_late_arrival, count(*) AS row_count FROM ("
    + EVENT_TIMES_SQL
    + ") t WHERE event_date IS NOT NULL GROUP BY event_date"
)

REJECT_REASONS_SQL = (
    "SELECT transaction_id, run_id, source_file, quarantine_reason FROM ("
    + STANDARDIZED_SQL
    + ") s WHERE quarantine_reason IS NOT NULL"
)

NEWEST_DELIVERIES_SQL = """
SELECT tid AS transaction_id, run_id, bronze_ingested_at_utc, source_file, amount, status, delivery_count
FROM (
  SELECT trim(transaction_id) AS tid, *, count(*) OVER (PARTITION BY trim(transaction_id)) AS delivery_count,
    row_number() OVER (
      PARTITION BY trim(transaction_id)
      ORDER BY bronze_ingested_at_utc DESC NULLS LAST, source_file DESC NULLS LAST,
        transaction_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
        amount DESC NULLS LAST, currency DESC NULLS LAST, merchant_name DESC NULLS LAST,
        merchant_category DESC NULLS LAST, event_ts DESC NULLS LAST, event_timezone DESC NULLS LAST,
        status DESC NULLS LAST, payment_channel DESC NULLS LAST, risk_score DESC NULLS LAST) AS rn
  FROM txn_bronze WHERE trim(transaction_id) <> ''
) d WHERE rn = 1
"""
