"""Parameters of the bank-transaction pipeline preset.

The operators are generic; these values bind them to the transaction feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.tables import read_table

# Reference instant of the lateness flag and freshness checks.
AS_OF = dt.date(2026, 4, 1)
AS_OF_INSTANT = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Days after which an event counts as late.
LATE_DAYS = 45

TRANSACTIONS = "txn_bronze"
MESSAGES = "txn_messages"
CUSTOMER_FEED = "customer_feed"
DEVICE_EVENTS = "device_events"
API_PAGES = "api_pages"
EXPECTATIONS = "dq_expectations"


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTIONS)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built in one pass over the whole Bronze table."""
    from tallyforge.plans.silver import promote_silver

    return promote_silver(bronze_transactions(spark, data_dir), AS_OF, LATE_DAYS)


def standardized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyforge.plans.silver import standardize_transactions

    return standardize_transactions(bronze_transactions(spark, data_dir), AS_OF, LATE_DAYS)
