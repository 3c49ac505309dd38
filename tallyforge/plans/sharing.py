"""Copies of the Silver tables for analysts, without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.functions.keys import keyed_token
from tallyforge.plans.customers import current_customers, customer_feed, standardize_customers
from tallyforge.plans.events import current_events, device_events, standardize_events
from tallyforge.sinks.lake import Lake

# What identifies a person beside the customer id, which becomes a token.
PERSONAL_COLUMNS = ["full_name", "email"]

# The column that tells the rows of each shared table apart.
RECORD_KEYS = {"silver_transactions": "transaction_id", "silver_customers": "record_id", "silver_events": "event_id"}


def without_personal_data(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with ``customer_token`` in place of the customer id; all tables shared under one secret join on it."""
    return table.withColumn("customer_id", keyed_token(F.col("customer_id"), secret)).withColumnRenamed("customer_id", "customer_token").drop(*PERSONAL_COLUMNS)


def shared_tables(tables: dict[str, DataFrame], secret: str) -> Lake:
    """A new lake with the shared copy of each table."""
    lake = Lake.fresh(next(iter(tables.values())).sparkSession, "shared")
    for name, table in tables.items():
        lake.replace(without_personal_data(table, secret), name, gather=False)
    return lake


def pseudonymized_share(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The customer token of every record in the shared copies; without a ``secret`` a new one is drawn and forgotten."""
    tables = {
        "silver_transactions": presets.silver_transactions(spark, data_dir),
        "silver_customers": current_customers(standardize_customers(customer_feed(spark, data_dir))),
        "silver_events": current_events(standardize_events(device_events(spark, data_dir))),
    }
    lake = shared_tables(tables, secret or secrets.token_hex(32))
    rows = [lake.read(name).select(F.lit(name).alias("table_name"), F.col(key).alias("record_key"), "customer_token") for name, key in RECORD_KEYS.items()]
    return rows[0].union(rows[1]).union(rows[2])
