"""What many builds write, counted at once, equals what they write one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans import gold, incremental
from tallyforge.plans.silver import promote_silver
from tests.compare import assert_same_rows
from tests.test_incremental import bronze_rows, delivery


def results_of(lake, batch_id):
    rows = lake.build_results().where(F.col("batch_id") == batch_id).collect()
    return sorted((r.build, r.touched, r.daily_customer_metrics, r.account_risk_metrics) for r in rows)


def test_runs_of_one_batch_report_as_if_applied_alone(spark, data_dir):
    # Made-up runs: t moves to another day and back, an older copy comes late, u comes again unchanged, a run has only rejects.
    like = presets.bronze_transactions(spark, data_dir)
    first = [delivery(1, "t", 3, 10), delivery(1, "u", 3, 10), {**delivery(1, "v", 4, 10), "customer_id": "c2"}]
    later = [
        [delivery(2, "t", 5, 12)],
        [delivery(3, "t", 7, 11), {**delivery(3, "w", 5, 13), "customer_id": "c2"}],
        [delivery(4, "t", 3, 14), delivery(4, "u", 3, 14)],
        [{**delivery(5, "x", 3, 15), "amount": "none"}],
        [{**delivery(6, "u", 4, 16), "account_id": "a2"}],
    ]
    together = incremental.TransactionLake.fresh(spark)
    together.apply(bronze_rows(spark, like, first), 0)
    together.apply(bronze_rows(spark, like, sum(later, [])), 1)
    alone = incremental.TransactionLake.fresh(spark)
    alone.apply(bronze_rows(spark, like, first), 0)
    expected = []
    for i, run in enumerate(later, 1):
        written = alone.apply(bronze_rows(spark, like, run), i)
        one = results_of(alone, i)
        assert one[0][2:] == (written["customer_rows"], written["account_rows"])
        expected += one
    assert results_of(together, 1) == sorted(expected)
    assert [row[1] for row in expected] == [2, 1, 2, 0, 2]
    assert_same_rows(together.mart("account_risk_metrics"), alone.mart("account_risk_metrics").collect())


def test_daily_build_results_equal_full_builds(spark, data_dir):
    got = {r.bronze_ingest_date: r for r in incremental.gold_build_results(spark, data_dir).collect()}
    bronze = presets.bronze_transactions(spark, data_dir)
    assert set(got) == {r[0] for r in bronze.select("bronze_ingest_date").distinct().collect()}
    for date in ("2026-01-01", "2026-02-17", "2026-03-20"):
        silver = [
            promote_silver(bronze.where(F.col("bronze_ingest_date") < end), presets.AS_OF, presets.LATE_DAYS).select("transaction_id", "event_date", "run_id", "customer_id", "account_id", "bronze_ingest_date")
            for end in (date, date + "~")
        ]
        new = silver[1].where(F.col("bronze_ingest_date") == date)
        old = silver[0].join(new, "transaction_id", "left_semi")
        touched = new.select("event_date").union(old.select("event_date")).distinct()
        on_dates = silver[1].join(touched, "event_date")
        counts = [on_dates.select("event_date", key).distinct().count() for key in ("customer_id", "account_id")]
        assert [got[date].touched_dates, got[date].customer_rows, got[date].account_rows] == [touched.count(), *counts]


def test_gold_metrics_are_recorded_for_every_run(spark, data_dir):
    lake = incremental.refreshed_lake(spark, data_dir, incremental.GOLD_MARTS)
    runs = presets.bronze_transactions(spark, data_dir).select("run_id").distinct().count()
    recorded = lake.metrics_log.read().where("layer = 'gold' AND metric_name = 'rows_written'")
    assert recorded.groupBy("dataset").count().where(F.col("count") != runs).count() == 0
    assert_same_rows(lake.mart("account_risk_metrics"), gold.account_risk_metrics_of(presets.silver_transactions(spark, data_dir)).collect())
