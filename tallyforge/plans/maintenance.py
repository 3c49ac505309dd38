"""Lake maintenance jobs: compaction, clustering, bloom-filtered copies and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators import layout
from tallyforge.plans.customers import customer_feed
from tallyforge.plans.events import device_events
from tallyforge.plans.silver import SILVER_SQL
from tallyforge.sinks.lake import Lake, shared_root
from tallyforge.sinks.schema_file import declare

CLUSTER_COLUMNS = ["customer_id", "event_date"]
BLOOM_COLUMNS = ["transaction_id", "account_id"]


def compact_table(df: DataFrame, out_path: str, partition_col: str, cluster_by: str | None = None) -> DataFrame:
    """Compact ``df`` into ``out_path`` (optionally sorted by ``cluster_by`` inside each partition)."""
    layout.compact(df, out_path, [partition_col], [cluster_by] if cluster_by else [])
    return df.sparkSession.read.schema(df.schema).parquet(out_path)


REPORT_SCHEMA = (
    "table_name string, row_count_before bigint, row_count_after bigint, partition_count bigint, "
    "max_rows_per_partition bigint, file_count_before bigint, file_count_after bigint"
)


def compaction_report(spark: SparkSession, before: DataFrame, out_path: str, table_name: str, partition_col: str) -> DataFrame:
    """Rows and files before and after a rewrite, with the partition cardinality of the copy.

    Each side is one aggregate returning a handful of scalars.
    """
    after = spark.read.parquet(out_path)
    path = F.col("_metadata.file_path")
    b = before.agg(F.count(F.lit(1)), F.count_distinct(path)).first()
    a = after.agg(F.count(F.lit(1)), F.count_distinct(path)).first()
    per_partition = after.groupBy(partition_col).agg(F.count(F.lit(1)).alias("n"))
    p = per_partition.agg(F.count(F.lit(1)), F.max("n")).first()
    row = (table_name, b[0], a[0], p[0], p[1], b[1], a[1])
    return spark.createDataFrame([row], REPORT_SCHEMA)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bronze table read back from a compacted copy partitioned by ingest date."""
    bronze = presets.bronze_transactions(spark, data_dir)
    lake = Lake.fresh(spark, "compact")
    out = lake.path(presets.TRANSACTIONS)
    copy = compact_table(bronze, out, "bronze_ingest_date")
    lake.append(compaction_report(spark, bronze, out, presets.TRANSACTIONS, "bronze_ingest_date"), "compaction_report")
    return copy.select(*bronze.columns)


def zorder_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver read back from a copy clustered on customer id and event date (Z-order)."""
    silver = presets.silver_transactions(spark, data_dir).select(
        "transaction_id", "customer_id", "account_id", "amount", "status", "event_date", "risk_score"
    )
    return clustered_copy(silver, Lake.fresh(spark, "zorder")).read("silver_clustered")


def clustered_copy(silver: DataFrame, lake: Lake) -> Lake:
    """Store ``silver`` once, cluster that copy into ``silver_clustered``, and record what each of its files covers in ``file_ranges``."""
    lake.append(silver, "silver")
    out = lake.path("silver_clustered")
    layout.zorder(lake.read("silver"), CLUSTER_COLUMNS).write.mode("errorifexists").parquet(out)
    declare(lake.spark, out, silver.schema)
    lake.append(layout.file_ranges(lake.spark, out, CLUSTER_COLUMNS), "file_ranges")
    return lake


def bloom_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver read back from a copy whose files carry bloom filters on transaction and account ids."""
    silver = presets.silver_transactions(spark, data_dir).select(
        "transaction_id", "customer_id", "account_id", "amount", "status", "event_date"
    )
    out = f"{shared_root(spark, 'bloom')}/silver"
    layout.write_with_bloom_filters(silver, out, BLOOM_COLUMNS)
    return spark.read.parquet(out)


def table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the three Bronze feeds (clustering transactions by customer) and report each rewrite."""
    root = shared_root(spark, "maintenance")
    tables = [
        (presets.TRANSACTIONS, presets.bronze_transactions(spark, data_dir), "customer_id"),
        (presets.CUSTOMER_FEED, customer_feed(spark, data_dir), None),
        (presets.DEVICE_EVENTS, device_events(spark, data_dir), None),
    ]
    reports = []
    for name, df, cluster_by in tables:
        out = f"{root}/{name}"
        compact_table(df, out, "bronze_ingest_date", cluster_by)
        reports.append(compaction_report(spark, df, out, name, "bronze_ingest_date"))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


# Reference SQL (DuckDB dialect): a rewrite returns exactly the rows of its source.
COMPACTED_BRONZE_SQL = "SELECT * FROM txn_bronze"

CLUSTERED_SILVER_SQL = (
    "SELECT transaction_id, customer_id, account_id, amount, status, event_date, risk_score FROM (" + SILVER_SQL + ") s"
)

BLOOM_SILVER_SQL = "SELECT transaction_id, customer_id, account_id, amount, status, event_date FROM (" + SILVER_SQL + ") s"
