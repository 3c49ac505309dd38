"""Stored facts after merges equal a full build, and the published changes lead from one state to the next."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans import facts, marts
from tallyforge.plans.incremental import TransactionLake
from tallyforge.plans.silver import promote_silver
from tests.compare import assert_same_rows
from tests.test_incremental import bronze_rows, delivery


def revenue_until(bronze, date):
    silver = promote_silver(bronze.where(F.col("bronze_ingest_date") <= date), presets.AS_OF, presets.LATE_DAYS)
    return {(r.revenue_date, r.merchant_category): (r.revenue_sk, r.transaction_count, r.gross_revenue, r.approved_revenue) for r in marts.daily_revenue(silver).collect()}


def test_changes_tell_every_restatement(spark, small_dir):
    # Made-up days: t moves away and empties its group, u is corrected, an equal redelivery and a reject change nothing, t returns.
    like = presets.bronze_transactions(spark, small_dir)
    rows = [delivery(1, "t", 3, 10), delivery(1, "u", 4, 10), delivery(2, "t", 5, 11), {**delivery(3, "u", 4, 12), "amount": "7", "status": "approved"}]
    rows += [{**delivery(4, "u", 4, 13), "amount": "7", "status": "approved"}, {**delivery(4, "v", 4, 13), "amount": "?"}, delivery(5, "t", 3, 14)]
    bronze = bronze_rows(spark, like, rows)
    refresh = facts.FactRefresh(TransactionLake.fresh(spark, {}))
    refresh.merge(bronze.where("bronze_ingest_date = '2026-01-10'"), 0)
    changes = refresh.publish_changes(bronze.where("bronze_ingest_date > '2026-01-10'"), 1).collect()
    assert sorted((r.bronze_ingest_date[-2:], r.revenue_date.day, r.change_type, float(r.gross_change)) for r in changes) == [
        ("11", 3, "deleted", -10.0), ("11", 5, "inserted", 10.0), ("12", 4, "updated", -3.0), ("14", 3, "inserted", 10.0), ("14", 5, "deleted", -10.0)
    ]
    state = revenue_until(bronze, "2026-01-10")
    for date in sorted({r.bronze_ingest_date for r in changes}):
        for r in changes:
            if r.bronze_ingest_date == date:
                key = r.revenue_date, r.merchant_category
                assert (key in state) == (r.change_type != "inserted")
                state[key] = (r.revenue_sk, r.transaction_count, r.gross_revenue, r.approved_revenue)
                if r.change_type == "deleted":
                    assert state.pop(key)[1:] == (0, 0, 0)
        assert state == revenue_until(bronze, date)
    stored = {(r.revenue_date, r.merchant_category): (r.revenue_sk, r.transaction_count, r.gross_revenue, r.approved_revenue) for r in refresh.revenue.current().collect()}
    assert stored == state
    assert refresh.tests.read().where("batch_id = 1").count() == 2


def test_changes_of_the_history_lead_to_the_final_revenue(spark, small_dir):
    bronze = presets.bronze_transactions(spark, small_dir)
    state = revenue_until(bronze, "2026-02-28")
    for r in sorted(facts.sql_facts_refresh(spark, small_dir).collect(), key=lambda r: r.bronze_ingest_date):
        state[r.revenue_date, r.merchant_category] = (r.revenue_sk, r.transaction_count, r.gross_revenue, r.approved_revenue)
    assert {key: row for key, row in state.items() if row[1]} == revenue_until(bronze, "2026-12-31")
