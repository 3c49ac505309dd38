"""Bronze transactions -> the cleaned, validated, deduplicated Silver table.

The whole promotion is one declarative plan: a projection that standardizes
every field, one ``CASE`` that names the first failing rule, and one partial
aggregate that keeps the newest valid delivery per transaction id. Invalid
rows are split off *before* deduplication, so a broken newer copy never
displaces a valid older one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.money import parse_amount
from tallyforge.functions.text import blank, cleaned_transaction_columns
from tallyforge.functions.timeparse import event_date_of, event_time_utc
from tallyforge.operators.latest import latest_per_key
from tallyforge.operators.rules import Rule, first_failing_rule

# The delivered transaction payload, in table order.
PAYLOAD_COLUMNS = [
    "transaction_id",
    "customer_id",
    "account_id",
    "amount",
    "currency",
    "merchant_name",
    "merchant_category",
    "event_ts",
    "event_timezone",
    "status",
    "payment_channel",
    "risk_score",
]

# Canonical Silver input columns: the payload plus the region drift field.
CANONICAL_COLUMNS = PAYLOAD_COLUMNS + ["merchant_region"]

SILVER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "account_id",
    "amount",
    "currency",
    "merchant_name",
    "merchant_category",
    "event_ts",
    "event_timezone",
    "status",
    "payment_channel",
    "risk_score",
    "merchant_region",
    "risk_model_version",
    "event_ts_utc",
    "event_date",
    "is_late_arrival",
    "run_id",
    "bronze_ingest_date",
    "bronze_ingested_at_utc",
    "source_file",
    "silver_updated_at_utc",
]

DEFAULT_LATE_DAYS = 45

# Bronze rows that one task sorts: about half a GB once they are standardized.
ROWS_IN_TASK = 450_000


def conform_columns(df: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Add every absent canonical column as a NULL string; extra columns are kept."""
    missing = {c: F.lit(None).cast("string") for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def transaction_rules() -> list[Rule]:
    """Validation rules of a standardized transaction, in priority order."""
    return [
        ("missing_transaction_id", blank(F.col("transaction_id"))),
        ("missing_customer_id", blank(F.col("customer_id"))),
        ("missing_account_id", blank(F.col("account_id"))),
        ("invalid_amount", F.col("amount").isNull()),
        ("invalid_timestamp", F.col("event_ts_utc").isNull()),
    ]


def late_flag(event_date: Column, as_of: dt.date, late_days: int = DEFAULT_LATE_DAYS) -> Column:
    """Strictly older than ``as_of - late_days``; rows are flagged, never dropped."""
    return event_date < F.date_sub(F.lit(as_of), late_days)


def standardize_transactions(
    bronze: DataFrame,
    as_of: dt.date,
    late_days: int = DEFAULT_LATE_DAYS,
    rank: Callable[[], Column] | None = None,
) -> DataFrame:
    """Clean, parse and validate every Bronze row (one output row per input row).

    Adds ``raw_payload`` (the delivered payload as a struct, used as the last
    dedup tie-break), the cleaned fields in place of the raw ones, ``amount``
    as ``decimal(18,2)``, ``event_ts_utc``, ``event_date``,
    ``is_late_arrival``, ``delivery_rank`` (built by ``rank``, Bronze
    ranking by default) and ``quarantine_reason`` (NULL for valid rows).
    """
    df = conform_columns(bronze, CANONICAL_COLUMNS + ["risk_model_version"])
    raw = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS]).alias("raw_payload")
    ts = event_time_utc(F.col("event_ts"), F.col("event_timezone"))
    df = df.select(
        "*",
        raw,
        parse_amount(F.col("amount")).alias("__amount"),
        ts.alias("event_ts_utc"),
    )
    cleaned = cleaned_transaction_columns()
    cleaned["amount"] = F.col("__amount")
    df = df.withColumns(cleaned).drop("__amount")
    df = df.withColumn("event_date", event_date_of(F.col("event_ts_utc")))
    df = df.withColumn("is_late_arrival", late_flag(F.col("event_date"), as_of, late_days))
    df = df.withColumn("delivery_rank", (rank or bronze_delivery_rank)())
    return df.withColumn("quarantine_reason", first_failing_rule(transaction_rules()))


def bronze_delivery_rank() -> Column:
    """Rank of a Bronze delivery: ingest instant, then landed file, then the raw payload.

    The struct has a leading tier (0 for the Bronze history) and slots for a
    run and an offset, so rows loaded later from the message topic (tier 1,
    ordered by run and offset) compare above every Bronze row.
    """
    return F.struct(
        F.lit(0).alias("tier"),
        F.col("bronze_ingested_at_utc").alias("ingested_at"),
        F.col("source_file").alias("source_file"),
        F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("long").alias("offset"),
        F.col("raw_payload").alias("payload"),
    )


def message_delivery_rank(run_col: str = "run_id", offset_col: str = "source_offset") -> Column:
    """Rank of a delivery loaded from the message topic: newer than Bronze, then run, then offset."""
    return F.struct(
        F.lit(1).alias("tier"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.lit(None).cast("string").alias("source_file"),
        F.col(run_col).alias("run_id"),
        F.col(offset_col).cast("long").alias("offset"),
        F.col("raw_payload").alias("payload"),
    )


def delivery_order() -> list[Column]:
    """Newest delivery first, as ranked by ``delivery_rank``."""
    return [F.col("delivery_rank")]


def valid_rows(std: DataFrame) -> DataFrame:
    return std.where(F.col("quarantine_reason").isNull())


def rejected_rows(std: DataFrame) -> DataFrame:
    return std.where(F.col("quarantine_reason").isNotNull())


def by_transaction(bronze: DataFrame) -> DataFrame:
    """Bronze rows gathered by their cleaned transaction id, in tasks of at most about ``ROWS_IN_TASK`` rows.

    Whatever :func:`standardize_transactions` makes of them is compared per transaction without another shuffle, so only the delivered columns
    are shuffled and not the cleaned ones beside them. A task's rows are few enough to be sorted in memory.
    """
    key, tasks = F.trim("transaction_id"), -(-bronze.count() // ROWS_IN_TASK)
    few = tasks <= int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # then Spark fits their number to the size
    return bronze.repartition(key) if few else bronze.repartition(tasks, key)


def latest_valid(std: DataFrame, order: Sequence[Column] | None = None, count_as: str | None = None) -> DataFrame:
    """The winning valid delivery per transaction id (all standardized columns kept)."""
    order = list(order) if order is not None else delivery_order()
    return latest_per_key(valid_rows(std), ["transaction_id"], order, count_as=count_as)


def silver_rows(winners: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Project deduplicated winners to the Silver schema, stamping the job's clock."""
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    return winners.withColumn("silver_updated_at_utc", stamp).select(*SILVER_COLUMNS)


def promote_silver(bronze: DataFrame, as_of: dt.date, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Silver from a Bronze table in one pass: standardize, reject, keep the newest valid copy."""
    std = standardize_transactions(bronze, as_of, late_days)
    return silver_rows(latest_valid(std))


# Reference SQL (DuckDB dialect) for the same standardization, used by the tests
# as an independent statement of the rules. DuckDB resolves a repeated autumn
# hour to the later instant, so the SQL steps back one hour when that instant
# reads the same wall time: both engines then take the earlier instant.
STANDARDIZED_TRANSACTIONS_SQL = r"""
SELECT b.*,
  CASE WHEN local_ts IS NULL THEN NULL
       WHEN tz_off = 'Z' THEN timezone('UTC', local_ts)
       WHEN tz_off <> '' THEN timezone('UTC', local_ts
            - (CASE WHEN substr(tz_off, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(tz_off, 2, 2) AS INTEGER) * 60 + CAST(substr(tz_off, 5, 2) AS INTEGER))
              * INTERVAL 1 MINUTE)
       WHEN zone IN (SELECT name FROM pg_timezone_names()) THEN
            CASE WHEN timezone(zone, timezone(zone, local_ts) - INTERVAL 1 HOUR) = local_ts
                 THEN timezone(zone, local_ts) - INTERVAL 1 HOUR
                 ELSE timezone(zone, local_ts) END
  END AS c_event_ts_utc
FROM (
  SELECT p.*,
    CASE WHEN ts_ok THEN try_strptime(
        ts_y || '-' || ts_mo || '-' || ts_d || ' '
        || CASE WHEN ts_h = '' THEN '00:00:00' ELSE ts_h || ':' || ts_mi || ':' || ts_s END || ts_f,
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END AS local_ts
  FROM (
    SELECT t.*,
      regexp_matches(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') AS ts_ok,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 1) AS ts_y,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 2) AS ts_mo,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 3) AS ts_d,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 4) AS ts_h,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 5) AS ts_mi,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 6) AS ts_s,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 7) AS ts_f,
      regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', 8) AS tz_off,
      CASE WHEN {zone_col} IS NULL THEN 'UTC'
           WHEN lower(trim({zone_col})) IN ('', 'z', 'utc', 'gmt') THEN 'UTC'
           WHEN lower(trim({zone_col})) = 'est' THEN 'America/New_York'
           ELSE {zone_col} END AS zone
    FROM ({source}) t
  ) p
) b
"""


def event_time_sql(source: str, zone_col: str = "event_timezone") -> str:
    """DuckDB query adding ``c_event_ts_utc`` to ``source`` (which has ``event_ts``)."""
    return STANDARDIZED_TRANSACTIONS_SQL.replace("{zone_col}", zone_col).replace("{source}", source)


# Cleaned, parsed and validated transactions (one row per Bronze row), DuckDB dialect.
STANDARDIZED_SQL = (
    r"""
SELECT s.*,
  CASE WHEN trim(transaction_id) IS NULL OR trim(transaction_id) = '' THEN 'missing_transaction_id'
       WHEN trim(customer_id) IS NULL OR trim(customer_id) = '' THEN 'missing_customer_id'
       WHEN trim(account_id) IS NULL OR trim(account_id) = '' THEN 'missing_account_id'
       WHEN c_amount IS NULL THEN 'invalid_amount'
       WHEN c_event_ts_utc IS NULL THEN 'invalid_timestamp' END AS quarantine_reason
FROM (
  SELECT e.*,
    CASE WHEN regexp_full_match(trim(replace(amount, ',', '')), '-?[0-9]+(\.[0-9]+)?')
         THEN try_cast(trim(replace(amount, ',', '')) AS DECIMAL(18,2)) END AS c_amount,
    CAST(timezone('UTC', c_event_ts_utc) AS DATE) AS c_event_date,
    CAST(timezone('UTC', c_event_ts_utc) AS DATE) < DATE '2026-04-01' - INTERVAL 45 DAY AS c_is_late_arrival,
    trim(transaction_id) AS c_transaction_id,
    trim(customer_id) AS c_customer_id,
    trim(account_id) AS c_account_id,
    trim(merchant_name) AS c_merchant_name,
    upper(coalesce(currency, 'USD')) AS c_currency,
    lower(coalesce(trim(merchant_category), 'unknown')) AS c_merchant_category,
    lower(coalesce(status, 'unknown')) AS c_status,
    lower(coalesce(payment_channel, 'unknown')) AS c_payment_channel
  FROM ("""
    + event_time_sql("SELECT * FROM txn_bronze")
    + r""") e
) s
"""
)

# Silver in DuckDB: the newest valid delivery per trimmed transaction id.
SILVER_SQL = (
    r"""
SELECT c_transaction_id AS transaction_id, c_customer_id AS customer_id, c_account_id AS account_id,
  c_amount AS amount, c_currency AS currency, c_merchant_name AS merchant_name,
  c_merchant_category AS merchant_category, event_ts, event_timezone, c_status AS status,
  c_payment_channel AS payment_channel, risk_score, merchant_region, risk_model_version,
  c_event_ts_utc AS event_ts_utc, c_event_date AS event_date, c_is_late_arrival AS is_late_arrival,
  run_id, bronze_ingest_date, bronze_ingested_at_utc, source_file
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY c_transaction_id
    ORDER BY bronze_ingested_at_utc DESC NULLS LAST, source_file DESC NULLS LAST,
      transaction_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST,
      amount DESC NULLS LAST, currency DESC NULLS LAST, merchant_name DESC NULLS LAST,
      merchant_category DESC NULLS LAST, event_ts DESC NULLS LAST, event_timezone DESC NULLS LAST,
      status DESC NULLS LAST, payment_channel DESC NULLS LAST, risk_score DESC NULLS LAST) AS rn
  FROM ("""
    + STANDARDIZED_SQL
    + r""") v
  WHERE quarantine_reason IS NULL
) w
WHERE rn = 1
"""
)
