"""The customer and device-event feeds together: daily merges into their stored tables, and checks against record contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators.latest import latest_per_key
from tallyforge.plans.customers import CUSTOMER_COLUMNS, SegmentSnapshot, customer_feed, customer_table, standardize_customers
from tallyforge.plans.events import device_events, event_table, standardize_events
from tallyforge.sinks.feed_table import FeedTable
from tallyforge.sinks.lake import shared_root
from tallyforge.sources.api_pages import flatten_pages
from tallyforge.sources.contracts import CONTRACTS, missing_fields
from tallyforge.sources.json_lines import json_object
from tallyforge.sources.tables import read_table

# Ingest dates from here on are merged into tables that hold the earlier ones.
REFRESH_FROM = "2026-03-01"


class FeedRefresh:
    """The stored customers with their segment history, and the stored device events, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.customers = customer_table(spark, f"{root}/customers")
        self.history = SegmentSnapshot(spark, f"{root}/customer_history")
        self.events = event_table(spark, f"{root}/events")

    def merge(self, customers: DataFrame, events: DataFrame, batch_id: int) -> DataFrame:
        """Merge new feed rows, of one or many ingest dates, and report what each date changed in each table."""
        feeds = (
            ("silver_customers", self.customers, standardize_customers(customers), ["customer_id", "record_id", "run_id"]),
            ("silver_events", self.events, standardize_events(events), ["event_id", "run_id"]),
        )
        results = []
        for name, table, std, reject_columns in feeds:
            table.merge(std, batch_id, reject_columns)
            results.append(table.merge_results(std, batch_id, "bronze_ingest_date").select(F.lit(name).alias("table_name"), "*"))
        self.history.merge(feeds[0][2], batch_id)
        return results[0].union(results[1]).withColumnRenamed("build", "bronze_ingest_date")


def feed_refresh(spark: SparkSession, data_dir: str, since: str = REFRESH_FROM) -> DataFrame:
    """Per table and ingest date from March on: rows rejected, inserted, updated and superseded in the stored customers and events."""
    feeds = customer_feed(spark, data_dir), device_events(spark, data_dir)
    tables = FeedRefresh(spark, shared_root(spark, "feeds"))
    tables.merge(*[feed.where(F.col("bronze_ingest_date") < since) for feed in feeds], 0)
    return tables.merge(*[feed.where(F.col("bronze_ingest_date") >= since) for feed in feeds], 1)


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each page as it was fetched last; of fetches at one instant the greatest body counts."""
    return latest_per_key(pages, ["feed", "page"], [F.col("fetched_at"), F.col("body")])


def api_customer_records(pages: DataFrame) -> DataFrame:
    """The customers on fetched API pages as records of the customer feed: loaded when their page was fetched, from the file of their export."""
    records = flatten_pages(latest_pages(pages), ["fetched_at"])
    return records.withColumnsRenamed({"fetched_at": "bronze_ingested_at_utc", "feed": "source_file"}).withColumn("run_id", F.lit(None).cast("string"))


class CustomerSources:
    """The stored customers and their segment history, fed from several sources whose records may come late."""

    def __init__(self, spark: SparkSession, root: str):
        version = ["bronze_ingested_at_utc", "source_file", "record_id"]
        self.customers = FeedTable(spark, f"{root}/customers", "customer_id", version, [*CUSTOMER_COLUMNS, "source_name"])
        self.history = SegmentSnapshot(spark, f"{root}/customer_history")

    def merge(self, records: DataFrame, source: str, batch_id: int) -> None:
        std = standardize_customers(records).withColumn("source_name", F.lit(source))
        self.customers.merge(std, batch_id, ["customer_id", "record_id", "source_name"])
        self.history.merge(std, batch_id)

    def current(self) -> DataFrame:
        """Each customer's current version, where it came from, and how many rows their history has."""
        rows = self.history.current().groupBy("customer_id").agg(F.count(F.lit(1)).alias("history_rows"))
        return self.customers.current().join(rows, "customer_id").select(
            "customer_id", "full_name", "segment", "country_code", "email", "record_id", "source_name",
            F.col("bronze_ingested_at_utc").alias("updated_at_utc"), "history_rows",
        )


def customer_api_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers after the records of the API were merged into those of the feed, though many are older than what is stored."""
    sources = CustomerSources(spark, shared_root(spark, "customer-sources"))
    sources.merge(customer_feed(spark, data_dir), presets.CUSTOMER_FEED, 0)
    sources.merge(api_customer_records(read_table(spark, data_dir, presets.API_PAGES)), presets.API_PAGES, 1)
    return sources.current()


def _columns(df: DataFrame) -> dict[str, Column]:
    return {c: F.col(c) for c in df.columns}


def feed_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and contract field: how many records there are, and how many lack the field."""
    messages = read_table(spark, data_dir, presets.MESSAGES).select(json_object(F.col("value")).alias("fields")).where("fields IS NOT NULL")
    in_message = {f.name: F.try_element_at("fields", F.lit(f.name)) for f in CONTRACTS["transaction"]}
    tables = {
        presets.TRANSACTIONS: ("transaction", presets.bronze_transactions(spark, data_dir)),
        presets.CUSTOMER_FEED: ("customer", customer_feed(spark, data_dir)),
        presets.API_PAGES: ("customer", flatten_pages(latest_pages(read_table(spark, data_dir, presets.API_PAGES)))),
        presets.DEVICE_EVENTS: ("event", device_events(spark, data_dir)),
    }
    report = missing_fields(messages, presets.MESSAGES, "transaction", in_message)
    for name, (contract, df) in tables.items():
        report = report.union(missing_fields(df, name, contract, _columns(df)))
    return report


# Reference SQL (DuckDB dialect) for the sources that are tables of columns, used by the tests.
TABLE_CONTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source_name, '{field.name}' AS field_name, '{contract}' AS contract_name, {field.required} AS is_required, "
    f"count(*) AS record_count, count(*) - count({field.name}) AS missing_count FROM {table}"
    for table, contract in ((presets.TRANSACTIONS, "transaction"), (presets.CUSTOMER_FEED, "customer"), (presets.DEVICE_EVENTS, "event"))
    for field in CONTRACTS[contract]
)
