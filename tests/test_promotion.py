"""Batches that fail a blocker rule reach neither Silver nor Gold; others do, and every gate's decision is stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators.quality import Rule
from tallyforge.plans.gold import account_risk_metrics_of
from tallyforge.plans.incremental import TransactionLake
from tallyforge.plans.promotion import GatedPromotion, gated_promotion
from tallyforge.plans.silver import promote_silver
from tests.compare import assert_same_rows
from tests.test_incremental import bronze_rows, delivery

RULES = [
    Rule(1, "bronze", "not_null", "run_id", "blocker"),
    Rule(2, "bronze", "unique", "transaction_id", "warn"),
    Rule(3, "silver", "accepted_values", "status", "blocker", ("approved", "unknown")),
    Rule(4, "silver", "not_null", "risk_score", "info"),
    Rule(5, "gold", "not_null", "event_date", "blocker"),
]


def test_each_gate_holds_back_its_batches(spark, small_dir):
    # Made-up deliveries: day 11 fails the Bronze gate, day 12 the Silver gate, day 14 has only rejects.
    like = presets.bronze_transactions(spark, small_dir)
    rows = [delivery(1, "t", 3, 10), delivery(1, "u", 3, 10), delivery(1, "u", 3, 10)]
    rows += [delivery(2, "t", 4, 11), {**delivery(2, "v", 4, 11), "run_id": None}]
    rows += [delivery(3, "u", 5, 12), {**delivery(3, "w", 5, 12), "status": "lost"}]
    rows += [{**delivery(4, "t", 6, 13), "risk_score": 0.5}, {**delivery(5, "x", 6, 14), "amount": "?"}]
    bronze = bronze_rows(spark, like, rows)
    lake = TransactionLake.fresh(spark)
    promotion = GatedPromotion(lake, RULES)
    got = {(r.bronze_ingest_date[-2:], r.layer): tuple(r[c] for c in r.__fields__ if c not in ("bronze_ingest_date", "layer")) for r in promotion.promote(bronze, 0).collect()}
    assert got == {
        ("10", "bronze"): (3, 0, 1, 0, True), ("10", "silver"): (2, 0, 0, 1, True),
        ("11", "bronze"): (2, 1, 0, 0, False),
        ("12", "bronze"): (2, 0, 0, 0, True), ("12", "silver"): (2, 1, 0, 1, False),
        ("13", "bronze"): (1, 0, 0, 0, True), ("13", "silver"): (1, 0, 0, 0, True),
        ("14", "bronze"): (1, 0, 0, 0, True), ("14", "silver"): (0, 0, 0, 0, True),
    }

    def expect(days):
        silver = promote_silver(bronze.where(F.substring("bronze_ingest_date", 9, 2).isin(days)), presets.AS_OF, presets.LATE_DAYS)
        columns = ["transaction_id", "event_date", "run_id", "status"]
        assert_same_rows(lake.silver().select(*columns), silver.select(*columns).collect())
        assert_same_rows(lake.mart("account_risk_metrics"), account_risk_metrics_of(silver).collect())

    expect(["10", "13", "14"])
    # Day 12 is promoted after its status was accepted; its older copy of t stays beaten.
    GatedPromotion(lake, RULES[:2]).promote(bronze.where("bronze_ingest_date = '2026-01-12'"), 1)
    expect(["10", "12", "13", "14"])


def test_every_day_of_the_history_is_judged(spark, small_dir):
    bronze = presets.bronze_transactions(spark, small_dir)
    got = gated_promotion(spark, small_dir).where("layer = 'bronze'").select("bronze_ingest_date", "checked_rows")
    assert_same_rows(got, bronze.groupBy("bronze_ingest_date").count().collect())
