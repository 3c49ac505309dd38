"""Customers who share accounts or devices, directly or through others: possible fraud rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators.components import connected_components
from tallyforge.plans.events import current_events, device_events, standardize_events
from tallyforge.plans.profiles import LOGIN, NEGATIVE_OUTCOMES
from tallyforge.sinks.lake import Lake


def customer_rings(silver: DataFrame, events: DataFrame) -> DataFrame:
    """Each customer's group, named by its smallest customer id, with the accounts, devices and negative outcomes of the whole group.

    An account or device links all its customers with the smallest of them, so one that many share adds a link per customer, not per pair.
    """
    negative = F.col("status").isin(*NEGATIVE_OUTCOMES).cast("int")
    accounts = silver.select("customer_id", F.lit("account").alias("kind"), F.col("account_id").alias("item"), negative.alias("negative"))
    device = F.when(F.col("device_id") != "", F.col("device_id"))
    logins = events.where(F.col("event_name") == LOGIN).select("customer_id", F.lit("device"), device, F.lit(0))
    lake = Lake.fresh(silver.sparkSession, "rings")
    lake.replace(accounts.union(logins).groupBy("customer_id", "kind", "item").agg(F.sum("negative").alias("negative")), "used_items")
    used = lake.read("used_items")

    first_users = used.where("item IS NOT NULL").groupBy("kind", "item").agg(F.min("customer_id").alias("b"))
    components = connected_components(used.join(first_users, ["kind", "item"]).select(F.col("customer_id").alias("a"), "b"))
    grouped = used.join(components.withColumnRenamed("member", "customer_id"), "customer_id", "left").withColumn(
        "group_id", F.coalesce("component", "customer_id")
    )
    item_of = lambda kind: F.when(F.col("kind") == kind, F.col("item"))
    groups = grouped.groupBy("group_id").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct(item_of("account")).alias("account_count"),
        F.count_distinct(item_of("device")).alias("device_count"),
        F.sum("negative").alias("negative_outcome_count"),
    )
    return grouped.select("customer_id", "group_id").distinct().join(groups, "group_id").select("customer_id", *groups.columns)


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customers linked by shared accounts or by logins on shared devices."""
    return customer_rings(presets.silver_transactions(spark, data_dir), current_events(standardize_events(device_events(spark, data_dir))))
