"""Every version of each Silver transaction with the period it was current, so any past state of Silver and Gold can be built again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators.latest import latest_per_key
from tallyforge.operators.months import ingest_months, rows_of_month
from tallyforge.operators.periods import unchanged_periods, valid_at
from tallyforge.plans.incremental import GOLD_MARTS
from tallyforge.plans.silver import STANDARDIZED_SQL, late_flag, valid_rows
from tallyforge.sinks.batch_log import BATCH, BatchLog
from tallyforge.sinks.lake import shared_root

TRACKED = ["customer_id", "account_id", "merchant_category", "amount", "status", "event_date", "risk_score"]
_SINCE = "bronze_ingested_at_utc"


class TransactionHistory:
    """The history as a stored table, continued batch by batch.

    A batch stores its newest valid delivery per transaction and load instant, and writes the whole history of the transactions it mentions. So a
    changed version closes the one before it, and batches may come late or twice. Nothing stored is rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = presets.AS_OF, late_days: int = presets.LATE_DAYS):
        self.versions = BatchLog(spark, f"{root}/transaction_versions")
        self.periods = BatchLog(spark, f"{root}/transaction_history")
        self.as_of, self.late_days = as_of, late_days

    def merge(self, std: DataFrame, batch_id: int) -> None:
        """Add a batch of standardized transactions."""
        self.versions.write(_one_per_instant(valid_rows(std).select("transaction_id", _SINCE, *TRACKED, "delivery_rank")), batch_id)
        mentioned = self.versions.batch(batch_id).select("transaction_id").distinct()
        known = self.versions.read().where(F.col(BATCH) <= F.lit(batch_id)).join(mentioned, "transaction_id", "left_semi")
        self.periods.write(unchanged_periods(_one_per_instant(known), "transaction_id", _SINCE, TRACKED), batch_id)

    def current(self) -> DataFrame:
        """The history: each transaction's periods as written by the last batch that mentioned it."""
        newest = F.rank().over(Window.partitionBy("transaction_id").orderBy(F.desc(BATCH)))
        return self.periods.read().withColumn("__newest", newest).where("__newest = 1").drop("__newest", BATCH)

    def gold_at(self, name: str, instant: dt.datetime) -> DataFrame:
        """The Gold table ``name`` as it was at ``instant``."""
        silver = valid_at(self.current(), instant)
        return GOLD_MARTS[name](silver.withColumn("is_late_arrival", late_flag(F.col("event_date"), self.as_of, self.late_days)))


def _one_per_instant(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["transaction_id", _SINCE], [F.col("delivery_rank")])


def stored_history(spark: SparkSession, data_dir: str) -> TransactionHistory:
    """The history of the whole Bronze table, merged month by month."""
    std = presets.standardized_transactions(spark, data_dir)
    history = TransactionHistory(spark, shared_root(spark, "history"))
    for i, month in enumerate(ingest_months(std)):
        history.merge(rows_of_month(std, month), i)
    return history


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each valid transaction and the period in which it was current."""
    return stored_history(spark, data_dir).current().select("transaction_id", *TRACKED, "valid_from", "valid_to", "is_current")


# Reference SQL (DuckDB dialect), used by the tests.
TRANSACTION_HISTORY_SQL = f"""
WITH per_instant AS (
  SELECT c_transaction_id AS id, bronze_ingested_at_utc AS since, c_customer_id, c_account_id, c_merchant_category, c_amount, c_status, c_event_date, risk_score,
    row_number() OVER (PARTITION BY c_transaction_id, bronze_ingested_at_utc ORDER BY source_file DESC NULLS LAST,
      transaction_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_id DESC NULLS LAST, amount DESC NULLS LAST,
      currency DESC NULLS LAST, merchant_name DESC NULLS LAST, merchant_category DESC NULLS LAST, event_ts DESC NULLS LAST,
      event_timezone DESC NULLS LAST, status DESC NULLS LAST, payment_channel DESC NULLS LAST, risk_score DESC NULLS LAST) AS place
  FROM ({STANDARDIZED_SQL}) s WHERE quarantine_reason IS NULL
), states AS (
  SELECT *, row(c_customer_id, c_account_id, c_merchant_category, c_amount, c_status, c_event_date, risk_score) AS state FROM per_instant WHERE place = 1
), marked AS (
  SELECT *, row_number() OVER w AS k, lag(state) OVER w AS before FROM states WINDOW w AS (PARTITION BY id ORDER BY since)
)
SELECT id, c_customer_id, c_account_id, c_merchant_category, c_amount, c_status, c_event_date, risk_score, since,
  lead(since) OVER v AS until, lead(since) OVER v IS NULL
FROM marked WHERE k = 1 OR state IS DISTINCT FROM before WINDOW v AS (PARTITION BY id ORDER BY since)
"""
