"""SQL-style marts over Silver: staging views, intermediate models, facts and dimensions.

Views stay lazy DataFrames; Catalyst inlines them into the facts that use
them, so a chain of models costs one plan, not one pass per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.functions.keys import surrogate_key
from tallyforge.functions.risk import is_negative_outcome, risk_band
from tallyforge.plans.customers import SILVER_CUSTOMERS_SQL, current_customers, customer_feed, standardize_customers
from tallyforge.plans.gold import MONEY_SUM_TYPE
from tallyforge.plans.silver import SILVER_SQL

ENRICHED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "customer_segment",
    "country_code",
    "account_id",
    "amount",
    "status",
    "event_date",
    "merchant_category",
    "payment_channel",
    "risk_score",
]


def staged_transactions(silver: DataFrame) -> DataFrame:
    return silver.select(
        "transaction_id",
        "customer_id",
        "account_id",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.lower("status").alias("status"),
        "event_ts_utc",
        "event_date",
        F.lower("merchant_category").alias("merchant_category"),
        F.lower("payment_channel").alias("payment_channel"),
        F.col("risk_score").cast("double").alias("risk_score"),
    )


def staged_customers(feed: DataFrame) -> DataFrame:
    return feed.select("customer_id", "full_name", "segment", "country_code", "email")


def flag_risk(silver: DataFrame) -> DataFrame:
    return silver.select(
        "transaction_id",
        "customer_id",
        "account_id",
        "event_date",
        "risk_score",
        risk_band(F.col("risk_score")).alias("risk_band"),
        is_negative_outcome(F.col("status")).alias("is_negative_outcome"),
    )


def revenue_keys(silver: DataFrame) -> DataFrame:
    return (
        silver.select("event_date", "merchant_category")
        .distinct()
        .withColumn("revenue_sk", surrogate_key(F.col("event_date"), F.col("merchant_category")))
    )


def enrich_with_customers(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join on customer id; customers hold one row per id, so no transaction repeats.

    The join strategy is left to Catalyst and AQE: a customer table under the
    broadcast threshold is broadcast (its size is checked from statistics),
    larger ones are sort-merge joined, and AQE splits the hot customer's
    partition on the transaction side.
    """
    return silver.join(customer_attributes(customers), "customer_id", "left").select(*ENRICHED_COLUMNS)


def customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("segment").alias("customer_segment"), "country_code")


def daily_revenue(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("event_date", "merchant_category")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("gross_revenue"),
            F.coalesce(F.sum(F.when(F.col("status") == F.lit("approved"), F.col("amount"))), F.lit(0))
            .cast(MONEY_SUM_TYPE)
            .alias("approved_revenue"),
        )
        .select(
            surrogate_key(F.col("event_date"), F.col("merchant_category")).alias("revenue_sk"),
            F.col("event_date").alias("revenue_date"),
            "merchant_category",
            "transaction_count",
            "gross_revenue",
            "approved_revenue",
        )
    )


def fraud_signals(flags: DataFrame) -> DataFrame:
    return (
        flags.groupBy("event_date", "account_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(F.col("is_negative_outcome")).alias("negative_outcome_count"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
        .select(
            surrogate_key(F.col("event_date"), F.col("account_id")).alias("fraud_signal_sk"),
            "event_date",
            "account_id",
            "transaction_count",
            "negative_outcome_count",
            "avg_risk_score",
        )
    )


def customer_dimension(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per transacting customer; ids are made distinct first, so the join never sees single transactions."""
    ids = silver.select("customer_id").distinct()
    return ids.join(customer_attributes(customers), "customer_id", "left").select("customer_id", "customer_segment", "country_code")


def account_dimension(silver: DataFrame) -> DataFrame:
    return silver.select("account_id", "customer_id").distinct()


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_customers(standardize_customers(customer_feed(spark, data_dir)))


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_customers(presets.silver_transactions(spark, data_dir), known_customers(spark, data_dir))


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging view of Silver transactions."""
    return staged_transactions(presets.silver_transactions(spark, data_dir))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of raw customer records, every version kept."""
    return staged_customers(customer_feed(spark, data_dir))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band and negative-outcome flag of every Silver transaction."""
    return flag_risk(presets.silver_transactions(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue surrogate key of every (event date, category) pair in Silver."""
    return revenue_keys(presets.silver_transactions(spark, data_dir))


def customer_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions with the current customer segment and country attached."""
    return enriched_transactions(spark, data_dir)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer, segment and country among customers who transacted."""
    return customer_dimension(presets.silver_transactions(spark, data_dir), known_customers(spark, data_dir))


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account and customer pairs seen in Silver."""
    return account_dimension(presets.silver_transactions(spark, data_dir))


NODE_SCHEMA = "node string, node_type string, row_count bigint"


def build_marts(silver: DataFrame, customers: DataFrame, feed: DataFrame, events: DataFrame, lake) -> DataFrame:
    """Build the staging, intermediate and mart models, then run their data tests.

    Staging and intermediate models stay views (lazy DataFrames). Facts are
    materialized by upsert on their surrogate keys and dimensions by
    rebuild, each as a new table version in ``lake``. A test fails when it
    returns rows; its row count is the number of failing rows. Silver feeds
    most models, so it is persisted for the build (a lost cache is simply
    recomputed from its lineage).
    """
    from tallyforge.operators.merge import upsert

    silver = silver.persist()
    try:
        views = {
            "stg_transactions": staged_transactions(silver),
            "stg_customers": staged_customers(feed),
            "stg_events": events,
            "int_customer_transactions": enrich_with_customers(silver, customers),
            "int_risk_flags": flag_risk(silver),
        }
        facts = {
            "fct_daily_revenue": (daily_revenue(silver), "revenue_sk"),
            "fct_fraud_signals": (fraud_signals(views["int_risk_flags"]), "fraud_signal_sk"),
        }
        dims = {
            "dim_customers": customer_dimension(silver, customers),
            "dim_accounts": account_dimension(silver),
        }
        for name, (df, key) in facts.items():
            target = lake.read(name) if lake.exists(name) else df.limit(0)
            lake.replace(upsert(target, df, [key]), name)
        for name, df in dims.items():
            lake.replace(df, name)
        built = {**views, **{n: lake.read(n) for n in list(facts) + list(dims)}}
        rows = [(name, "model", built[name].count()) for name in built]
        stg = built["stg_transactions"]
        revenue = built["fct_daily_revenue"]
        tests = {
            "not_null_stg_transactions_transaction_id": stg.where(F.col("transaction_id").isNull()),
            "not_null_stg_transactions_customer_id": stg.where(F.col("customer_id").isNull()),
            "not_null_fct_daily_revenue_revenue_date": revenue.where(F.col("revenue_date").isNull()),
            "revenue_non_negative": revenue.where(F.col("gross_revenue") < F.lit(0)),
            "risk_score_bounds": stg.where((F.col("risk_score") < F.lit(0)) | (F.col("risk_score") > F.lit(1))),
        }
        rows += [(name, "test", df.count()) for name, df in tests.items()]
    finally:
        silver.unpersist()
    return silver.sparkSession.createDataFrame(rows, NODE_SCHEMA)


def sql_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model and failing rows per data test of the SQL marts."""
    from tallyforge.plans.events import staged_events, device_events
    from tallyforge.sinks.lake import Lake

    silver = presets.silver_transactions(spark, data_dir)
    feed = customer_feed(spark, data_dir)
    customers = current_customers(standardize_customers(feed))
    return build_marts(silver, customers, feed, staged_events(device_events(spark, data_dir)), Lake.fresh(spark, "marts"))


# Reference SQL (DuckDB dialect) for the marts, used by the tests.
WITH_SILVER = "WITH silver AS (" + SILVER_SQL + "), customers AS (" + SILVER_CUSTOMERS_SQL + ") "

ENRICHED_SQL = (
    "SELECT s.transaction_id, s.customer_id, c.segment AS customer_segment, c.country_code, s.account_id, "
    "s.amount, s.status, s.event_date, s.merchant_category, s.payment_channel, s.risk_score "
    "FROM silver s LEFT JOIN customers c ON s.customer_id = c.customer_id"
)

RISK_FLAGS_BODY_SQL = (
    "SELECT transaction_id, customer_id, account_id, event_date, risk_score, "
    "CASE WHEN risk_score >= 0.85 THEN 'high' WHEN risk_score >= 0.60 THEN 'medium' ELSE 'low' END AS risk_band, "
    "coalesce(status IN ('declined', 'chargeback'), false) AS is_negative_outcome FROM silver"
)

STAGED_TRANSACTIONS_SQL = WITH_SILVER + (
    "SELECT transaction_id, customer_id, account_id, amount, lower(status) AS status, event_ts_utc, event_date, "
    "lower(merchant_category) AS merchant_category, lower(payment_channel) AS payment_channel, risk_score FROM silver"
)

STAGED_CUSTOMERS_SQL = "SELECT customer_id, full_name, segment, country_code, email FROM customer_feed"

RISK_FLAGS_SQL = WITH_SILVER + RISK_FLAGS_BODY_SQL

REVENUE_KEYS_SQL = WITH_SILVER + (
    "SELECT DISTINCT event_date, merchant_category, "
    "md5(strftime(event_date, '%Y-%m-%d') || '|' || merchant_category) AS revenue_sk FROM silver"
)

CUSTOMER_ENRICH_SQL = WITH_SILVER + ENRICHED_SQL

DAILY_REVENUE_SQL = WITH_SILVER + (
    "SELECT md5(strftime(event_date, '%Y-%m-%d') || '|' || merchant_category) AS revenue_sk, event_date AS revenue_date, "
    "merchant_category, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(28,2)) AS gross_revenue, "
    "CAST(coalesce(sum(amount) FILTER (WHERE status = 'approved'), 0) AS DECIMAL(28,2)) AS approved_revenue "
    "FROM (" + ENRICHED_SQL + ") e GROUP BY event_date, merchant_category"
)

FRAUD_SIGNALS_SQL = WITH_SILVER + (
    "SELECT md5(strftime(event_date, '%Y-%m-%d') || '|' || account_id) AS fraud_signal_sk, event_date, account_id, "
    "count(*) AS transaction_count, count(*) FILTER (WHERE is_negative_outcome) AS negative_outcome_count, "
    "avg(risk_score) AS avg_risk_score FROM (" + RISK_FLAGS_BODY_SQL + ") f GROUP BY event_date, account_id"
)

DIM_CUSTOMERS_SQL = WITH_SILVER + (
    "SELECT DISTINCT customer_id, customer_segment, country_code FROM (" + ENRICHED_SQL + ") e"
)

DIM_ACCOUNTS_SQL = WITH_SILVER + "SELECT DISTINCT account_id, customer_id FROM silver"


def _count_sql(node: str, node_type: str, sql: str) -> str:
    return f"SELECT '{node}' AS node, '{node_type}' AS node_type, count(*) AS row_count FROM ({sql}) q"


MARTS_BUILD_SQL = " UNION ALL ".join(
    [
        _count_sql("stg_transactions", "model", STAGED_TRANSACTIONS_SQL),
        _count_sql("stg_customers", "model", STAGED_CUSTOMERS_SQL),
        _count_sql("stg_events", "model", "SELECT * FROM device_events"),
        _count_sql("int_customer_transactions", "model", CUSTOMER_ENRICH_SQL),
        _count_sql("int_risk_flags", "model", RISK_FLAGS_SQL),
        _count_sql("fct_daily_revenue", "model", DAILY_REVENUE_SQL),
        _count_sql("fct_fraud_signals", "model", FRAUD_SIGNALS_SQL),
        _count_sql("dim_customers", "model", DIM_CUSTOMERS_SQL),
        _count_sql("dim_accounts", "model", DIM_ACCOUNTS_SQL),
        _count_sql("not_null_stg_transactions_transaction_id", "test", "SELECT * FROM (" + STAGED_TRANSACTIONS_SQL + ") t WHERE transaction_id IS NULL"),
        _count_sql("not_null_stg_transactions_customer_id", "test", "SELECT * FROM (" + STAGED_TRANSACTIONS_SQL + ") t WHERE customer_id IS NULL"),
        _count_sql("not_null_fct_daily_revenue_revenue_date", "test", "SELECT * FROM (" + DAILY_REVENUE_SQL + ") t WHERE revenue_date IS NULL"),
        _count_sql("revenue_non_negative", "test", "SELECT * FROM (" + DAILY_REVENUE_SQL + ") t WHERE gross_revenue < 0"),
        _count_sql("risk_score_bounds", "test", "SELECT * FROM (" + STAGED_TRANSACTIONS_SQL + ") t WHERE risk_score < 0 OR risk_score > 1"),
    ]
)
