"""Customer feed -> canonical customers and their segment history (SCD type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.functions.text import blank
from tallyforge.operators.latest import latest_per_key
from tallyforge.operators.months import ingest_months, rows_of_month
from tallyforge.operators.periods import unchanged_periods
from tallyforge.operators.rules import first_failing_rule
from tallyforge.sinks.batch_log import BATCH, BatchLog
from tallyforge.sinks.feed_table import FeedTable
from tallyforge.sinks.lake import shared_root
from tallyforge.sources.tables import read_table

CUSTOMER_COLUMNS = [
    "customer_id",
    "full_name",
    "segment",
    "country_code",
    "email",
    "record_id",
    "run_id",
    "bronze_ingested_at_utc",
]


def _empty_to_null(c):
    return F.when(F.trim(c) != F.lit(""), c)


def standardize_customers(feed: DataFrame) -> DataFrame:
    """Clean every customer record and name the reject reason (NULL when valid)."""
    df = feed.withColumns(
        {
            "customer_id": F.trim("customer_id"),
            "full_name": F.trim("full_name"),
            "segment": _empty_to_null(F.lower(F.trim("segment"))),
            "country_code": _empty_to_null(F.upper(F.trim("country_code"))),
            "email": _empty_to_null(F.col("email")),
        }
    )
    return df.withColumn("quarantine_reason", first_failing_rule([("missing_customer_id", blank(F.col("customer_id")))]))


def customer_version_order():
    """Newest customer record first: ingest instant, landed file, then record id."""
    return [F.col("bronze_ingested_at_utc"), F.col("source_file"), F.col("record_id")]


def current_customers(std: DataFrame) -> DataFrame:
    """One current row per customer id among valid records."""
    valid = std.where(F.col("quarantine_reason").isNull())
    return latest_per_key(valid, ["customer_id"], customer_version_order()).select(*CUSTOMER_COLUMNS)


def segment_history(std: DataFrame) -> DataFrame:
    """Type 2 history of (segment, country_code) per customer.

    Versions sharing one ingest instant collapse to the last one first; a
    history row then starts at the first version and at every version whose
    (segment, country) differs from the previous one, NULLs equal. Intervals
    are ``[valid_from, valid_to)`` and contiguous; the open one is current.

    The window is partitioned by customer, but it runs over at most one row
    per customer and ingest instant, so its size is bounded by the number of
    load runs, not by the feed's volume.
    """
    return _history_of(_last_per_instant(std.where(F.col("quarantine_reason").isNull())))


def _last_per_instant(valid: DataFrame) -> DataFrame:
    """Of a customer's versions that share one ingest instant, the last."""
    return latest_per_key(
        valid.select("customer_id", "bronze_ingested_at_utc", "source_file", "record_id", "segment", "country_code"),
        ["customer_id", "bronze_ingested_at_utc"],
        [F.col("source_file"), F.col("record_id")],
    )


def _history_of(per_instant: DataFrame) -> DataFrame:
    periods = unchanged_periods(per_instant, "customer_id", "bronze_ingested_at_utc", ["segment", "country_code"])
    return periods.withColumnRenamed("segment", "customer_segment")


class SegmentSnapshot:
    """The segment history as a stored table, continued batch by batch.

    The versions behind it are stored too. A batch replays all versions of the customers it mentions, so one that
    arrives late gives the same history as a one-pass build; other customers' rows are neither read again nor
    rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = BatchLog(spark, f"{root}/customer_versions")
        self.history = BatchLog(spark, f"{root}/customers_snapshot")

    def merge(self, std: DataFrame, batch_id: int) -> None:
        self.versions.write(_last_per_instant(std.where(F.col("quarantine_reason").isNull())), batch_id)
        mentioned = self.versions.batch(batch_id).select("customer_id").distinct()
        known = self.versions.read().where(F.col(BATCH) <= F.lit(batch_id)).join(mentioned, "customer_id", "left_semi")
        self.history.write(_history_of(_last_per_instant(known)), batch_id)

    def current(self) -> DataFrame:
        """Each customer's history as of the last batch that mentioned them."""
        newest = F.rank().over(Window.partitionBy("customer_id").orderBy(F.desc(BATCH)))
        return self.history.read().withColumn("__newest", newest).where("__newest = 1").drop("__newest", BATCH)


def api_page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records from the landed API pages, each feed stopped at its first empty page."""
    from tallyforge.sources.api_pages import flatten_pages

    return flatten_pages(read_table(spark, data_dir, presets.API_PAGES))


def customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, presets.CUSTOMER_FEED)


def customer_table(spark: SparkSession, root: str) -> FeedTable:
    """The stored table of canonical customers under ``root``."""
    return FeedTable(spark, root, "customer_id", ["bronze_ingested_at_utc", "source_file", "record_id"], CUSTOMER_COLUMNS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical customers, upserted month by month by customer id; rejects quarantined."""
    std = standardize_customers(customer_feed(spark, data_dir))
    table = customer_table(spark, shared_root(spark, "customers"))
    for i, month in enumerate(ingest_months(std)):
        table.merge(rows_of_month(std, month), i, ["customer_id", "record_id", "run_id"])
    return table.current()


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and country history, maintained month by month in a snapshot table.

    Every month closes the open rows of customers whose segment or country changed and adds their new rows.
    """
    std = standardize_customers(customer_feed(spark, data_dir))
    snapshot = SegmentSnapshot(spark, shared_root(spark, "snapshot"))
    for i, month in enumerate(ingest_months(std)):
        snapshot.merge(rows_of_month(std, month), i)
    return snapshot.current().select("customer_id", "customer_segment", "country_code", "valid_from", "valid_to", "is_current")


# Reference SQL (DuckDB dialect) for the customer rules, used by the tests.
STANDARDIZED_CUSTOMERS_SQL = """
SELECT *, trim(customer_id) AS c_customer_id, trim(full_name) AS c_full_name,
  CASE WHEN trim(segment) <> '' THEN lower(trim(segment)) END AS c_segment,
  CASE WHEN trim(country_code) <> '' THEN upper(trim(country_code)) END AS c_country_code,
  CASE WHEN trim(email) <> '' THEN email END AS c_email,
  CASE WHEN trim(customer_id) IS NULL OR trim(customer_id) = '' THEN 'missing_customer_id' END AS quarantine_reason
FROM customer_feed
"""

SILVER_CUSTOMERS_SQL = (
    "SELECT c_customer_id AS customer_id, c_full_name AS full_name, c_segment AS segment, "
    "c_country_code AS country_code, c_email AS email, record_id, run_id, bronze_ingested_at_utc FROM ("
    "SELECT *, row_number() OVER (PARTITION BY c_customer_id ORDER BY bronze_ingested_at_utc DESC NULLS LAST, "
    "source_file DESC NULLS LAST, record_id DESC NULLS LAST) AS rn FROM ("
    + STANDARDIZED_CUSTOMERS_SQL
    + ") s WHERE quarantine_reason IS NULL) w WHERE rn = 1"
)

SEGMENT_HISTORY_SQL = (
    "WITH inst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c_customer_id, bronze_ingested_at_utc "
    "ORDER BY source_file DESC NULLS LAST, record_id DESC NULLS LAST) AS rn FROM ("
    + STANDARDIZED_CUSTOMERS_SQL
    + ") s WHERE quarantine_reason IS NULL) i WHERE rn = 1), "
    "marked AS (SELECT *, lag(c_segment) OVER w AS ps, lag(c_country_code) OVER w AS pc, row_number() OVER w AS k "
    "FROM inst WINDOW w AS (PARTITION BY c_customer_id ORDER BY bronze_ingested_at_utc)), "
    "starts AS (SELECT * FROM marked WHERE k = 1 OR ps IS DISTINCT FROM c_segment OR pc IS DISTINCT FROM c_country_code) "
    "SELECT c_customer_id AS customer_id, c_segment AS customer_segment, c_country_code AS country_code, "
    "bronze_ingested_at_utc AS valid_from, lead(bronze_ingested_at_utc) OVER v AS valid_to, "
    "lead(bronze_ingested_at_utc) OVER v IS NULL AS is_current "
    "FROM starts WINDOW v AS (PARTITION BY c_customer_id ORDER BY bronze_ingested_at_utc)"
)
