"""Gold marts: daily metrics per customer and per account.

Both are single hash aggregates over Silver; Spark computes partial sums on
the map side, so the hot customer's rows are pre-aggregated per task before
the shuffle on ``(event_date, key)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans.silver import SILVER_SQL as _SILVER_SQL

MONEY_SUM_TYPE = "decimal(28,2)"


def _sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds, 0 (not NULL) when there are none."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0).cast(MONEY_SUM_TYPE))


def daily_customer_metrics_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date", "customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("gross_amount"),
        _sum_where(F.col("status") == F.lit("approved"), F.col("amount")).cast(MONEY_SUM_TYPE).alias("approved_amount"),
        F.max("risk_score").alias("max_risk_score"),
        F.max(F.col("is_late_arrival").cast("int")).alias("late_arrival_flag"),
    ).withColumn("late_arrival_flag", F.coalesce(F.col("late_arrival_flag"), F.lit(0)))


def account_risk_metrics_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date", "account_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _sum_where(F.col("status") == F.lit("chargeback"), F.col("amount"))
        .cast(MONEY_SUM_TYPE)
        .alias("chargeback_amount"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count_if(F.col("status") == F.lit("declined")).alias("declined_count"),
    )


def daily_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold metrics per event date and customer over the whole Silver table."""
    return daily_customer_metrics_of(presets.silver_transactions(spark, data_dir))


def account_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold risk metrics per event date and account over the whole Silver table."""
    return account_risk_metrics_of(presets.silver_transactions(spark, data_dir))


# Reference SQL (DuckDB dialect) of the two Gold marts over Silver.

DAILY_CUSTOMER_METRICS_SQL = (
    "WITH silver AS (" + _SILVER_SQL + ") "
    "SELECT event_date, customer_id, count(*) AS transaction_count, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS gross_amount, "
    "CAST(coalesce(sum(CASE WHEN status = 'approved' THEN amount END), 0) AS DECIMAL(28,2)) AS approved_amount, "
    "max(risk_score) AS max_risk_score, CAST(max(CASE WHEN is_late_arrival THEN 1 ELSE 0 END) AS INTEGER) AS late_arrival_flag "
    "FROM silver GROUP BY event_date, customer_id"
)

ACCOUNT_RISK_METRICS_SQL = (
    "WITH silver AS (" + _SILVER_SQL + ") "
    "SELECT event_date, account_id, count(*) AS transaction_count, "
    "CAST(coalesce(sum(CASE WHEN status = 'chargeback' THEN amount END), 0) AS DECIMAL(28,2)) AS chargeback_amount, "
    "avg(risk_score) AS avg_risk_score, count(*) FILTER (WHERE status = 'declined') AS declined_count "
    "FROM silver GROUP BY event_date, account_id"
)
