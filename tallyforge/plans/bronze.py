"""Transaction messages -> the append-only Bronze table, with quarantine and load metrics.

The load lands raw lines by ingest date and run, gives every row the file
its line went to, decodes JSON objects into text columns,
appends them to Bronze with new fields as new columns, and quarantines
everything that is not one JSON object. Good and bad lines come from one
parse and never block each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans.silver import CANONICAL_COLUMNS, STANDARDIZED_SQL, standardize_transactions
from tallyforge.sinks.lake import Lake
from tallyforge.sources.json_lines import (
    CORRUPT_COLUMN,
    decode_contract,
    discovered_fields,
    is_json_object,
    new_fields_per_run,
    ordered_fields,
    parse_objects,
)
from tallyforge.sources.landing import attach_landed_files, land_lines
from tallyforge.sources.tables import read_table

# Payload fields in their preferred column order; fields never seen before follow, sorted.
PREFERRED_FIELDS = CANONICAL_COLUMNS + ["risk_model_version"]

BRONZE_TABLE = "bronze_transactions"
BRONZE_QUARANTINE = "bronze_transactions_quarantine"
LOAD_METRICS = "load_metrics"


def transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, presets.MESSAGES)


def decoded_messages(messages: DataFrame, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Every message with one text column per discovered field and ``_corrupt_record``."""
    fields = ordered_fields(discovered_fields(messages), PREFERRED_FIELDS)
    return parse_objects(messages, fields, keep=keep)


def corrupt_lines(messages: DataFrame) -> DataFrame:
    return messages.where(~is_json_object(F.col("value"))).select(
        "msg_offset", "ingest_date", "run_id", F.col("value").alias("raw_record")
    )


def conformed_messages(messages: DataFrame) -> DataFrame:
    """Object messages with all canonical columns (absent ones NULL text) and extras kept."""
    decoded = decoded_messages(messages).where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    missing = {c: F.lit(None).cast("string") for c in CANONICAL_COLUMNS if c not in decoded.columns}
    decoded = decoded.withColumns(missing) if missing else decoded
    extras = [c for c in decoded.columns if c not in CANONICAL_COLUMNS and c != "msg_offset"]
    return decoded.select("msg_offset", *CANONICAL_COLUMNS, *extras)


def objects_per_run(messages: DataFrame) -> DataFrame:
    """JSON-object messages per run, for every run present (zero when all were rejected)."""
    return messages.groupBy("run_id").agg(F.count_if(is_json_object(F.col("value"))).alias("rows_written"))


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Bronze quarantine entries: the raw line, reason ``invalid_payload``, time and run."""
    return corrupt_lines(messages).select(
        "msg_offset",
        "run_id",
        "raw_record",
        F.lit("invalid_payload").alias("quarantine_reason"),
        F.current_timestamp().alias("quarantined_at_utc"),
    )


def to_bronze_rows(decoded_landed: DataFrame) -> DataFrame:
    """Object messages as Bronze rows: payload text plus load metadata."""
    objects = decoded_landed.where(F.col(CORRUPT_COLUMN).isNull())
    payload = [c for c in objects.columns if c not in ("msg_offset", "ingest_date", "run_id", "source_file", CORRUPT_COLUMN)]
    return objects.select(
        F.col("msg_offset").alias("source_offset"),
        *payload,
        F.col("ingest_date").alias("bronze_ingest_date"),
        "run_id",
        F.current_timestamp().alias("bronze_ingested_at_utc"),
        "source_file",
    )


def land_and_decode(messages: DataFrame, lake: Lake) -> DataFrame:
    """Land the raw lines, and decode each message with the file its line went to."""
    landing = lake.path("raw/transactions")
    land_lines(messages, landing)
    with_files = attach_landed_files(messages.select("msg_offset", "ingest_date", "run_id", "value"), landing)
    fields = ordered_fields(discovered_fields(messages), PREFERRED_FIELDS)
    return parse_objects(with_files, fields, keep=["msg_offset", "ingest_date", "run_id", "source_file"])


def quarantined_metrics(quarantined: DataFrame, layer: str, dataset: str) -> DataFrame:
    """``quarantined_rows`` per run, only for runs that have rejects."""
    return quarantined.groupBy("run_id").agg(F.count(F.lit(1)).cast("double").alias("metric_value")).select(
        F.lit(layer).alias("layer"),
        F.lit(dataset).alias("dataset"),
        "run_id",
        F.lit("quarantined_rows").alias("metric_name"),
        "metric_value",
        F.create_map().cast("map<string,string>").alias("dimensions"),
    )


def bronze_metrics(written_per_run: DataFrame, quarantined: DataFrame, new_fields: DataFrame, dataset: str) -> DataFrame:
    """Per-run ``rows_written`` (with the run's new columns) and ``quarantined_rows`` (runs with rejects).

    ``written_per_run`` holds ``(run_id, rows_written)`` for every run loaded,
    so a run whose lines were all rejected still reports zero rows written.
    """
    dims = new_fields.groupBy("run_id").agg(
        F.array_join(F.sort_array(F.collect_list("field_name")), ",").alias("new_columns")
    )
    written = (
        written_per_run.select("run_id", F.col("rows_written").cast("double").alias("metric_value"))
        .join(dims, "run_id", "left")
        .select(
            F.lit("bronze").alias("layer"),
            F.lit(dataset).alias("dataset"),
            "run_id",
            F.lit("rows_written").alias("metric_name"),
            "metric_value",
            F.create_map(F.lit("new_columns"), F.coalesce("new_columns", F.lit(""))).alias("dimensions"),
        )
    )
    return written.unionByName(quarantined_metrics(quarantined, "bronze", dataset))


def silver_metrics(std: DataFrame, dataset: str) -> DataFrame:
    """Per-run Silver ``rows_written`` (distinct valid ids) and ``quarantined_rows`` (runs with rejects)."""
    valid = F.col("quarantine_reason").isNull()
    per_run = std.groupBy("run_id").agg(
        F.count_distinct(F.when(valid, F.col("transaction_id"))).cast("double").alias("rows_written"),
        F.count_if(~valid).cast("double").alias("quarantined_rows"),
    )
    empty = F.create_map().cast("map<string,string>")
    entries = F.array(
        F.struct(F.lit("rows_written").alias("metric_name"), F.col("rows_written").alias("metric_value")),
        F.struct(F.lit("quarantined_rows").alias("metric_name"), F.col("quarantined_rows").alias("metric_value")),
    )
    return (
        per_run.select("run_id", F.inline(entries))
        .where((F.col("metric_name") == F.lit("rows_written")) | (F.col("metric_value") > F.lit(0)))
        .select(
            F.lit("silver").alias("layer"),
            F.lit(dataset).alias("dataset"),
            "run_id",
            "metric_name",
            "metric_value",
            empty.alias("dimensions"),
        )
    )


def load_bronze(messages: DataFrame, lake: Lake, known_columns: Sequence[str]) -> DataFrame:
    """Land, decode, append to Bronze and quarantine; returns per-run rows written and quarantined.

    A run with no messages produces no files and no metric rows, and reports
    zero when asked for by the caller.
    """
    decoded = land_and_decode(messages, lake)
    bronze_rows = to_bronze_rows(decoded)
    lake.append(bronze_rows, BRONZE_TABLE, ["bronze_ingest_date"])
    quarantined = quarantine_rows(messages)
    lake.append(quarantined, BRONZE_QUARANTINE, ["run_id"])
    written = lake.read(BRONZE_TABLE)
    stored_quarantine = lake.read(BRONZE_QUARANTINE)
    new_fields = new_fields_per_run(messages, known_columns)
    w = written.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written"))
    q = stored_quarantine.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    per_run = w.join(q, "run_id", "full").select(
        "run_id",
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
    )
    lake.append(bronze_metrics(per_run, stored_quarantine, new_fields, "transactions"), LOAD_METRICS)
    return per_run


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction messages as JSON lines: one text column per discovered field plus the corrupt line."""
    return decoded_messages(transaction_messages(spark, data_dir))


def corrupt_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unparseable side of one pass over the messages (the good side is everything else)."""
    return corrupt_lines(transaction_messages(spark, data_dir))


def contract_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages decoded against the declared transaction contract, with missing required fields."""
    return decode_contract(transaction_messages(spark, data_dir), keep=["msg_offset"])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields new to the Bronze table, reported for the landing run where they first appear."""
    known = presets.bronze_transactions(spark, data_dir).columns
    return new_fields_per_run(transaction_messages(spark, data_dir), known)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded object messages with the full canonical column set."""
    return conformed_messages(transaction_messages(spark, data_dir))


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed object messages stamped with ingest date, run, load instant and landed file."""
    lake = Lake.fresh(spark, "ingest")
    decoded = land_and_decode(transaction_messages(spark, data_dir), lake)
    return decoded.where(F.col(CORRUPT_COLUMN).isNull()).select(
        "msg_offset",
        "transaction_id",
        F.col("ingest_date").alias("bronze_ingest_date"),
        "run_id",
        F.current_timestamp().alias("bronze_ingested_at_utc"),
        "source_file",
    )


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable messages appended to the Bronze quarantine (by run), read back from it."""
    lake = Lake.fresh(spark, "quarantine")
    messages = transaction_messages(spark, data_dir)
    lake.append(quarantine_rows(messages), BRONZE_QUARANTINE, ["run_id"])
    stored = lake.read(BRONZE_QUARANTINE)
    lake.append(quarantined_metrics(stored, "bronze", "transactions"), LOAD_METRICS)
    return stored.select("msg_offset", "run_id", "raw_record", "quarantine_reason", "quarantined_at_utc")


def append_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze plus newly parsed messages: new fields become new columns, old rows read NULL there.

    Existing columns keep their types (risk_score text becomes a double);
    the existing files are never rewritten.
    """
    lake = Lake.fresh(spark, "append")
    bronze = presets.bronze_transactions(spark, data_dir)
    lake.append(bronze, BRONZE_TABLE, ["bronze_ingest_date"])
    decoded = land_and_decode(transaction_messages(spark, data_dir), lake)
    incoming = to_bronze_rows(decoded).drop("source_offset")
    types = {f.name: f.dataType for f in bronze.schema.fields}
    aligned = incoming.select(
        *[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in incoming.columns]
    )
    lake.append(aligned, BRONZE_TABLE, ["bronze_ingest_date"])
    stored = lake.read(BRONZE_TABLE)
    order = [c for c in bronze.columns] + [c for c in stored.columns if c not in bronze.columns]
    return stored.select(*order)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows written by loading every landed run of the transaction topic once."""
    lake = Lake.fresh(spark, "bronze")
    known = presets.bronze_transactions(spark, data_dir).columns
    load_bronze(transaction_messages(spark, data_dir), lake, known)
    stored = lake.read(BRONZE_TABLE)
    first = ["source_offset"] + [c for c in PREFERRED_FIELDS if c in stored.columns]
    tail = ["bronze_ingest_date", "run_id", "bronze_ingested_at_utc", "source_file"]
    extras = [c for c in stored.columns if c not in first and c not in tail]
    return stored.select(*first, *extras, *tail)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run load metrics for Bronze (from the messages) and Silver (from the Bronze table)."""
    lake = Lake.fresh(spark, "metrics")
    bronze = presets.bronze_transactions(spark, data_dir)
    messages = transaction_messages(spark, data_dir)
    new_fields = new_fields_per_run(messages, bronze.columns)
    bronze_part = bronze_metrics(objects_per_run(messages), quarantine_rows(messages), new_fields, "transactions")
    std = standardize_transactions(bronze, presets.AS_OF, presets.LATE_DAYS)
    lake.append(bronze_part.unionByName(silver_metrics(std, "transactions_clean")), LOAD_METRICS)
    return lake.read(LOAD_METRICS)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records by layer, run and reason, to drive the quarantine drain."""
    messages = transaction_messages(spark, data_dir)
    bronze_side = corrupt_lines(messages).groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("bronze").alias("layer"), "run_id", F.lit("invalid_payload").alias("quarantine_reason"), "row_count"
    )
    std = presets.standardized_transactions(spark, data_dir)
    silver_side = (
        std.where(F.col("quarantine_reason").isNotNull())
        .groupBy("run_id", "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("silver").alias("layer"), "run_id", "quarantine_reason", "row_count")
    )
    return bronze_side.unionByName(silver_side)



# Age buckets of quarantined rows, in days since their ingest date: (label, first day, last day).
AGE_BUCKETS = [("0-1d", 0, 1), ("2-7d", 2, 7), ("8-30d", 8, 30), (">30d", 31, None)]


def age_bucket(days: Column) -> Column:
    label = F.lit(None).cast("string")
    for name, lo, hi in reversed(AGE_BUCKETS):
        cond = days >= F.lit(lo) if hi is None else days.between(lo, hi)
        label = F.when(cond, F.lit(name)).otherwise(label)
    return label


def quarantine_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records by layer, reason and age (days from ingest date to the as-of date).

    Older rejects are the ones the drain should look at first; the oldest
    ingest date per group says how far back the backlog reaches. Rows
    ingested after the as-of date have a negative age and no bucket.
    """
    messages = transaction_messages(spark, data_dir)
    bronze_side = corrupt_lines(messages).select(
        F.lit("bronze").alias("layer"),
        F.lit("invalid_payload").alias("quarantine_reason"),
        F.col("ingest_date").alias("ingest_date"),
    )
    std = presets.standardized_transactions(spark, data_dir)
    silver_side = std.where(F.col("quarantine_reason").isNotNull()).select(
        F.lit("silver").alias("layer"), "quarantine_reason", F.col("bronze_ingest_date").alias("ingest_date")
    )
    rejects = bronze_side.unionByName(silver_side)
    days = F.datediff(F.lit(presets.AS_OF), F.to_date("ingest_date"))
    return rejects.groupBy("layer", "quarantine_reason", age_bucket(days).alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("ingest_date").alias("oldest_ingest_date")
    )


QUARANTINE_AGING_SILVER_SQL = (
    "SELECT 'silver' AS layer, quarantine_reason, CASE "
    "WHEN date_diff('day', CAST(bronze_ingest_date AS DATE), DATE '2026-04-01') BETWEEN 0 AND 1 THEN '0-1d' "
    "WHEN date_diff('day', CAST(bronze_ingest_date AS DATE), DATE '2026-04-01') BETWEEN 2 AND 7 THEN '2-7d' "
    "WHEN date_diff('day', CAST(bronze_ingest_date AS DATE), DATE '2026-04-01') BETWEEN 8 AND 30 THEN '8-30d' "
    "WHEN date_diff('day', CAST(bronze_ingest_date AS DATE), DATE '2026-04-01') >= 31 THEN '>30d' END AS age_bucket, "
    "count(*) AS row_count, min(bronze_ingest_date) AS oldest_ingest_date FROM ("
    + STANDARDIZED_SQL
    + ") s WHERE quarantine_reason IS NOT NULL GROUP BY ALL"
)


def select_run(bronze: DataFrame, run_id: str) -> DataFrame:
    """Rows of one ingestion run, all columns unchanged; an absent run gives an empty result.

    The run id is a literal, so on a table partitioned by run the filter
    prunes partitions, and on Parquet it is pushed into the scan.
    """
    return bronze.where(F.col("run_id") == F.lit(run_id))


def run_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest ingestion run's Bronze rows (the greatest run id present)."""
    bronze = presets.bronze_transactions(spark, data_dir)
    latest = bronze.agg(F.max("run_id")).first()[0]
    return select_run(bronze, latest) if latest is not None else bronze.limit(0)


# Reference SQL (DuckDB dialect), used by the tests.
RUN_SLICE_SQL = "SELECT * FROM txn_bronze WHERE run_id = (SELECT max(run_id) FROM txn_bronze)"
