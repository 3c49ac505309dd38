"""Features for fraud models and customer care: how busy an account was before each transaction, and one profile per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans.customers import SILVER_CUSTOMERS_SQL, current_customers, customer_feed, standardize_customers
from tallyforge.plans.events import SILVER_EVENTS_SQL, current_events, device_events, standardize_events
from tallyforge.plans.gold import MONEY_SUM_TYPE
from tallyforge.plans.silver import SILVER_SQL

NEGATIVE_OUTCOMES = ("declined", "chargeback")
LOGIN = "device_login"

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def account_velocity_of(silver: DataFrame) -> DataFrame:
    """Per transaction, the count, amount and negative outcomes of its account's earlier transactions within an hour and a day.

    Running totals are taken at the transaction and at the start of each span; their difference is what lies between. An account's time is
    cut into days, and every transaction also counts in the running totals of the next day, so a busy account spreads over as many tasks
    as it has days and no frame is summed twice.
    """
    at = F.unix_micros("event_ts_utc")
    day = F.floor(at / F.lit(_DAY))

    def point(of_day: Column, instant: Column, span: int | None) -> Column:
        return F.struct(of_day.alias("day"), instant.alias("at"), F.lit(span).cast("long").alias("span"))

    points = F.array(point(day, at, None), point(day + 1, at, None), *[point(day, at - span, span) for span in (0, _HOUR, _DAY)])
    negative = F.col("status").isin(*NEGATIVE_OUTCOMES)
    rows = silver.select("transaction_id", "account_id", "event_ts_utc", "amount", negative.alias("negative"), F.inline(points))
    earlier = Window.partitionBy("account_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = F.col("span").isNull()
    totals = rows.select(
        "*",
        F.count(F.when(counted, 1)).over(earlier).alias("n"),
        F.coalesce(F.sum(F.when(counted, F.col("amount"))).over(earlier), F.lit(0)).alias("total"),
        F.count(F.when(counted & F.col("negative"), 1)).over(earlier).alias("bad"),
    ).where(~counted)

    def within(span: int, total: str) -> Column:
        return F.max(F.when(F.col("span") == 0, F.col(total))) - F.max(F.when(F.col("span") == span, F.col(total)))

    return totals.groupBy("account_id", "day", "transaction_id", "event_ts_utc").agg(
        within(_HOUR, "n").alias("count_1h"),
        within(_DAY, "n").alias("count_24h"),
        within(_DAY, "total").cast(MONEY_SUM_TYPE).alias("amount_24h"),
        within(_DAY, "bad").alias("negative_outcomes_24h"),
    ).select("transaction_id", "account_id", "event_ts_utc", "count_1h", "count_24h", "amount_24h", "negative_outcomes_24h")


def customer_profiles(silver: DataFrame, customers: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer of any of the three tables. Each is summed up by customer first, so joining them multiplies no row."""
    money = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM_TYPE)
    spending = silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("account_id").alias("account_count"),
        money(F.col("amount")).alias("gross_amount"),
        money(F.when(F.col("status") == "approved", F.col("amount"))).alias("approved_amount"),
        F.count_if(F.col("status").isin(*NEGATIVE_OUTCOMES)).alias("negative_outcome_count"),
        F.min("event_date").alias("first_transaction_date"),
        F.max("event_date").alias("last_transaction_date"),
    )
    is_login = F.col("event_name") == LOGIN
    logins = events.groupBy("customer_id").agg(
        F.count_if(is_login).alias("login_count"),
        F.count_distinct(F.when(is_login & (F.col("device_id") != ""), F.col("device_id"))).alias("device_count"),
        F.max(F.when(is_login, F.col("event_ts_utc"))).alias("last_login_at"),
    )
    known = customers.select("customer_id", F.lit(True).alias("is_known"), F.col("segment").alias("customer_segment"), "country_code")
    together = known.join(spending, "customer_id", "full").join(logins, "customer_id", "full")
    counts = ["transaction_count", "account_count", "negative_outcome_count", "login_count", "device_count"]
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    return together.na.fill(0, counts).na.fill(False, ["is_known"]).select(
        "customer_id", "is_known", "customer_segment", "country_code", "transaction_count", "account_count",
        F.coalesce("gross_amount", zero).alias("gross_amount"), F.coalesce("approved_amount", zero).alias("approved_amount"),
        "negative_outcome_count", "first_transaction_date", "last_transaction_date", "login_count", "device_count", "last_login_at",
    )


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much each transaction's account transacted in the hour and the day before it."""
    return account_velocity_of(presets.silver_transactions(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per customer over transactions, customer records and device logins."""
    customers = current_customers(standardize_customers(customer_feed(spark, data_dir)))
    events = current_events(standardize_events(device_events(spark, data_dir)))
    return customer_profiles(presets.silver_transactions(spark, data_dir), customers, events)


# Reference SQL (DuckDB dialect), used by the tests.

_SPAN_SQL = "(PARTITION BY account_id ORDER BY event_ts_utc RANGE BETWEEN INTERVAL {} HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"

ACCOUNT_VELOCITY_SQL = (
    "SELECT transaction_id, account_id, event_ts_utc, count(*) OVER h AS count_1h, count(*) OVER d AS count_24h, "
    "CAST(coalesce(sum(amount) OVER d, 0) AS DECIMAL(28,2)) AS amount_24h, "
    "count(CASE WHEN status IN ('declined', 'chargeback') THEN 1 END) OVER d AS negative_outcomes_24h "
    f"FROM ({SILVER_SQL}) s WINDOW h AS {_SPAN_SQL.format(1)}, d AS {_SPAN_SQL.format(24)}"
)

CUSTOMER_PROFILES_SQL = f"""
WITH s AS ({SILVER_SQL}), c AS ({SILVER_CUSTOMERS_SQL}), l AS (SELECT * FROM ({SILVER_EVENTS_SQL}) e WHERE event_name = 'device_login'),
ids AS (SELECT customer_id FROM s UNION SELECT customer_id FROM c UNION SELECT customer_id FROM ({SILVER_EVENTS_SQL}) e)
SELECT customer_id, EXISTS (SELECT 1 FROM c WHERE c.customer_id = ids.customer_id) AS is_known,
  (SELECT segment FROM c WHERE c.customer_id = ids.customer_id) AS customer_segment,
  (SELECT country_code FROM c WHERE c.customer_id = ids.customer_id) AS country_code,
  coalesce(n, 0), coalesce(accounts, 0), CAST(coalesce(gross, 0) AS DECIMAL(28,2)), CAST(coalesce(approved, 0) AS DECIMAL(28,2)),
  coalesce(bad, 0), first_date, last_date, coalesce(logins, 0), coalesce(devices, 0), last_login
FROM ids
LEFT JOIN (SELECT customer_id, count(*) AS n, count(DISTINCT account_id) AS accounts, sum(amount) AS gross,
    sum(amount) FILTER (WHERE status = 'approved') AS approved, count(*) FILTER (WHERE status IN ('declined', 'chargeback')) AS bad,
    min(event_date) AS first_date, max(event_date) AS last_date FROM s GROUP BY customer_id) t USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS logins, count(DISTINCT nullif(device_id, '')) AS devices, max(event_ts_utc) AS last_login
    FROM l GROUP BY customer_id) e USING (customer_id)
"""
