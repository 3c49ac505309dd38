"""Repairs of a filled lake: drained quarantines, a payload field made a column, rebased logs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans import gold, incremental
from tallyforge.plans.silver import latest_valid, standardize_transactions

COLUMNS = ["transaction_id", "customer_id", "account_id", "amount", "status", "event_date"]


def test_identical_rejects_count_once_as_promoted(spark, small_dir):
    from tests.test_incremental import bronze_rows, delivery

    # Made-up rejects: two identical ones, one beaten by a newer valid row, one beyond repair.
    like = presets.bronze_transactions(spark, small_dir)
    rows = [{**delivery(1, "t", 3, 10), "amount": "$5"}] * 2
    rows += [{**delivery(1, "u", 3, 10), "amount": "$5"}, delivery(1, "u", 3, 11), {**delivery(1, "v", 3, 10), "amount": "none"}]
    lake = incremental.TransactionLake.fresh(spark)
    lake.apply(bronze_rows(spark, like, rows), 0)
    lake.drain_quarantine(incremental.repair_amount_signs, 1)
    assert [tuple(r) for r in lake.last_drain().collect()] == [("silver", "run-1", "invalid_amount", 4, 1, 2, 1)]


def test_rebased_logs_continue_to_the_same_tables(spark, small_dir):
    rows = incremental.silver_log_compaction(spark, small_dir).collect()
    silver = presets.silver_transactions(spark, small_dir)
    tables = {"silver_transactions": (silver, "amount"), "account_risk_metrics": (gold.account_risk_metrics_of(silver), "chargeback_amount")}
    for name, (df, amount) in tables.items():
        expected = {r.event_date: (r.n, r.total) for r in df.groupBy("event_date").agg(F.count("*").alias("n"), F.sum(amount).alias("total")).collect()}
        assert {r.event_date: (r.final_rows, r.final_amount) for r in rows if r.table_name == name and r.final_rows} == expected
    early = presets.silver_transactions(spark, small_dir).where("bronze_ingest_date < '2026-03-01'").count()
    assert sum(r.compacted_rows for r in rows if r.table_name == "silver_transactions") >= early > 0


def test_retry_after_midnight_rewrites_its_own_partition(spark, small_dir, monkeypatch):
    lake = incremental.TransactionLake.fresh(spark, {})
    bronze = presets.bronze_transactions(spark, small_dir)
    lake.apply(bronze, 0)
    monkeypatch.setattr(incremental.F, "current_date", lambda: F.lit("2031-01-01").cast("date"))
    lake.apply(bronze, 0)
    assert lake.silver_log.read().count() == lake.silver().count()
