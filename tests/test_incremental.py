"""Incremental maintenance equals a full rebuild; upserts and replays are idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tallyforge import presets
from tallyforge.plans import gold, incremental, marts
from tallyforge.plans.silver import SILVER_COLUMNS, latest_valid, standardize_transactions


def test_gold_refresh_equals_full_rebuild(spark, duck, data_dir):
    assert_same_rows(incremental.gold_refresh(spark, data_dir), duck.execute(gold.DAILY_CUSTOMER_METRICS_SQL).fetchall())


def test_incremental_mart_equals_full_rebuild(spark, duck, data_dir):
    assert_same_rows(incremental.incremental_mart(spark, data_dir), duck.execute(marts.FRAUD_SIGNALS_SQL).fetchall())


def test_upsert_equals_one_pass_silver(spark, duck, data_dir):
    assert_same_rows(incremental.upsert(spark, data_dir), duck.execute(incremental.UPSERT_SQL).fetchall())


def test_run_replay_never_overwrites_newer_rows(spark, duck, data_dir):
    assert_same_rows(incremental.silver_run_replay(spark, data_dir), duck.execute(incremental.RUN_REPLAY_SQL).fetchall())


def test_silver_promote_equals_one_pass_and_replay_changes_nothing(spark, data_dir):
    bronze = presets.bronze_transactions(spark, data_dir)
    lake = incremental.TransactionLake.fresh(spark, marts={})
    lake.apply(bronze, 0)
    first = lake.silver().select(*[c for c in SILVER_COLUMNS if c != "silver_updated_at_utc"])
    expected = presets.silver_transactions(spark, data_dir).drop("silver_updated_at_utc")
    assert_same_rows(first, expected.collect())
    # Replaying the oldest month again (as a later batch) must not displace newer rows.
    lake.apply(bronze.where(F.col("bronze_ingest_date") < "2026-02-01"), 1)
    again = lake.silver().select(*[c for c in SILVER_COLUMNS if c != "silver_updated_at_utc"])
    assert_same_rows(again, expected.collect())


def test_moved_rows_empty_their_old_dates(spark, data_dir):
    bronze = presets.bronze_transactions(spark, data_dir)
    lake = incremental.TransactionLake.fresh(spark, marts=incremental.GOLD_MARTS)
    split = F.col("bronze_ingest_date") < "2026-02-15"
    lake.apply(bronze.where(split), 0)
    lake.apply(bronze.where(~split), 1)
    full = gold.account_risk_metrics_of(presets.silver_transactions(spark, data_dir))
    assert_same_rows(lake.mart("account_risk_metrics"), full.collect())


def repaired_winners(std):
    """Transactions whose newest delivery, repaired ones included, is a repaired reject: the rule in one pass."""
    rejected = std.where("quarantine_reason IS NOT NULL").select(
        "raw_payload.*", "merchant_region", "risk_model_version", "bronze_ingest_date", F.col("delivery_rank").alias("rank")
    )
    repaired = standardize_transactions(
        incremental.repair_amount_signs(rejected), presets.AS_OF, presets.LATE_DAYS, lambda: F.col("rank")
    ).withColumn("run_id", F.lit("manual-reprocess"))
    both = std.unionByName(repaired, allowMissingColumns=True)
    return latest_valid(both).where("run_id = 'manual-reprocess'")


def test_quarantine_replay_promotes_repaired_newest_deliveries(spark, data_dir):
    job = incremental.quarantine_replay(spark, data_dir)
    expected = repaired_winners(presets.standardized_transactions(spark, data_dir)).select(*job.columns)
    assert_same_rows(job, expected.collect())
    assert job.count() > 0


def test_compacted_lake_continues_identically(spark, data_dir):
    bronze = presets.bronze_transactions(spark, data_dir)
    first = F.col("bronze_ingest_date") < "2026-02-15"
    lake = incremental.TransactionLake.fresh(spark, marts=incremental.GOLD_MARTS)
    lake.apply(bronze.where(first), 0)
    compact = lake.compacted(0)
    compact.apply(bronze.where(~first), 1)
    lake.apply(bronze.where(~first), 1)
    cols = ["transaction_id", "amount", "status", "event_date", "run_id"]
    assert_same_rows(compact.silver().select(*cols), lake.silver().select(*cols).collect())
    assert_same_rows(compact.mart("daily_customer_metrics"), lake.mart("daily_customer_metrics").collect())
    assert compact.silver_log.read().select("batch_id").distinct().count() == 2


def test_pipeline_metrics_match_silver_load_metrics(spark, data_dir):
    from tallyforge.plans.bronze import load_metrics

    recorded = incremental.pipeline_metrics(spark, data_dir)
    expected = load_metrics(spark, data_dir).where("layer = 'silver'")
    assert_same_rows(recorded, expected.collect())


def test_draining_the_quarantine_twice_changes_nothing(spark, data_dir):
    lake = incremental.TransactionLake.fresh(spark)
    lake.apply(presets.bronze_transactions(spark, data_dir), 0)
    before = lake.quarantine().count()
    lake.drain_quarantine(incremental.repair_amount_signs, 1)
    silver = lake.silver().select("transaction_id", "amount", "run_id").collect()
    left = lake.quarantine().drop("quarantined_at_utc").collect()
    assert 0 < len(left) < before
    assert lake.drain_quarantine(incremental.repair_amount_signs, 2) == {"customer_rows": 0, "account_rows": 0}
    assert_same_rows(lake.silver().select("transaction_id", "amount", "run_id"), silver)
    assert_same_rows(lake.quarantine().drop("quarantined_at_utc"), left)
    assert_same_rows(lake.mart("daily_customer_metrics"), gold.daily_customer_metrics_of(lake.silver()).collect())


def delivery(run: int, transaction: str, day: int, delivered: int) -> dict:
    """A made-up transaction row, delivered on a day of January by the given run."""
    return {
        "transaction_id": transaction,
        "customer_id": "c1",
        "account_id": "a1",
        "amount": "10.00",
        "event_ts": f"2026-01-{day:02d}T10:00:00Z",
        "run_id": f"run-{run}",
        "bronze_ingest_date": f"2026-01-{delivered:02d}",
        "bronze_ingested_at_utc": dt.datetime(2026, 1, delivered),
        "source_file": "f",
    }


def bronze_rows(spark, like, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in like.columns) for row in rows], like.schema)


def test_marts_follow_a_row_that_moves_there_and_back(spark, data_dir):
    like = presets.bronze_transactions(spark, data_dir)
    lake = incremental.TransactionLake.fresh(spark)

    def days():
        return [(r.event_date.day, r.transaction_count) for r in lake.mart("daily_customer_metrics").orderBy("event_date").collect()]

    one = lake.apply(bronze_rows(spark, like, [delivery(1, "t", 3, 10), delivery(1, "u", 3, 10)]), 0)
    assert one == {"customer_rows": 1, "account_rows": 1} and days() == [(3, 2)]
    two = lake.apply(bronze_rows(spark, like, [delivery(2, "t", 5, 20)]), 1)
    assert two == {"customer_rows": 2, "account_rows": 2} and days() == [(3, 1), (5, 1)]
    stale = lake.apply(bronze_rows(spark, like, [delivery(3, "t", 7, 15)]), 2)
    assert stale == {"customer_rows": 0, "account_rows": 0} and days() == [(3, 1), (5, 1)]
    lake.apply(bronze_rows(spark, like, [delivery(4, "t", 3, 25)]), 3)
    assert days() == [(3, 2)]
    recorded = lake.metrics_log.read().where("layer = 'gold' AND dataset = 'daily_customer_metrics'").orderBy("run_id")
    assert [(r.run_id, r.metric_value) for r in recorded.collect()] == [("run-1", 1.0), ("run-2", 2.0), ("run-3", 0.0), ("run-4", 1.0)]


def test_marts_read_only_the_partitions_of_their_dates(spark, data_dir):
    lake = incremental.TransactionLake.fresh(spark, marts={})
    lake.apply(presets.bronze_transactions(spark, data_dir), 0)
    rows = lake.silver_on_dates(["2026-02-01"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "event_month" in plan.split("PartitionFilters: [")[1].split("], ")[0]
    assert "event_date" in plan.split("PushedFilters: [")[1].split("], ")[0]
    expected = lake.silver().where("event_date = DATE'2026-02-01'")
    assert_same_rows(rows.select("transaction_id"), expected.select("transaction_id").collect())


def test_affected_dates_after_an_out_of_order_delivery(spark, data_dir):
    """Run 2 delivers an older copy, so Silver still holds run 1's date when run 3 arrives."""
    like = presets.bronze_transactions(spark, data_dir)
    rows = bronze_rows(spark, like, [delivery(1, "t", 3, 20), delivery(2, "t", 5, 10), delivery(3, "t", 7, 25)])
    dates = incremental.touched_dates_per_run(standardize_transactions(rows, presets.AS_OF, presets.LATE_DAYS))
    assert sorted((r.run_id, r.event_date.day) for r in dates.collect()) == [
        ("run-1", 3), ("run-2", 3), ("run-2", 5), ("run-3", 3), ("run-3", 7)
    ]


def test_batches_are_stored_compactly(spark, tmp_path):
    incremental.BatchLog(spark, str(tmp_path)).write(spark.range(3), 0)
    files = [path.name for path in tmp_path.rglob("*.parquet") if path.is_file()]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_unpartitioned_batches_are_written_by_many_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        incremental.BatchLog(spark, str(tmp_path)).write(spark.range(1000), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([path for path in tmp_path.rglob("*.parquet") if path.is_file()]) > 1


def test_only_ids_of_several_batches_are_compared(spark, data_dir, monkeypatch):
    like = presets.bronze_transactions(spark, data_dir)
    lake = incremental.TransactionLake.fresh(spark, marts={})
    lake.apply(bronze_rows(spark, like, [delivery(1, "t", 3, 10), delivery(1, "u", 3, 10)]), 0)
    lake.apply(bronze_rows(spark, like, [delivery(2, "t", 5, 12), delivery(2, "v", 5, 12)]), 1)
    compared, newest = [], incremental.latest_per_key

    def watched(rows, *args):
        compared.append(sorted(r.transaction_id for r in rows.collect()))
        return newest(rows, *args)

    monkeypatch.setattr(incremental, "latest_per_key", watched)
    current = [("t", 5), ("u", 3), ("v", 5)]
    assert sorted((r.transaction_id, r.event_date.day) for r in lake.silver().collect()) == current
    assert compared == [["t", "t", "t"]]  # both deliveries and the mark on the day that it left
    monkeypatch.setattr(incremental, "HASHES_IN_TASK", 0)
    assert sorted((r.transaction_id, r.event_date.day) for r in lake.silver().collect()) == current
    assert compared[1] == ["t", "t", "t", "u", "v"]


def test_older_deliveries_of_the_first_batch_are_noted_in_short_rows(spark, data_dir):
    # Made-up runs: t comes three times, on three days; u comes once.
    like = presets.bronze_transactions(spark, data_dir)
    lake = incremental.TransactionLake.fresh(spark)
    lake.apply(bronze_rows(spark, like, [delivery(1, "t", 3, 10), delivery(2, "t", 5, 12), delivery(3, "t", 7, 11), delivery(3, "u", 7, 11)]), 0)
    noted = lake.silver_log.batch(0).select("transaction_id", "amount", "delivery.run_id", "delivery.event_date", "delivery.rank", "delivery.outdated")
    rows = {(r.transaction_id, r.run_id, r.event_date and r.event_date.day, r.rank, r.outdated, r.amount is None) for r in noted.collect()}
    assert rows == {("t", "run-1", 3, -3, True, True), ("t", "run-2", 5, -1, False, False), ("t", "run-3", 7, -2, True, True), ("u", None, None, None, None, False)}
    assert sorted((r.transaction_id, r.event_date.day) for r in lake.silver().collect()) == [("t", 5), ("u", 7)]
    results = [(r.build, r.touched, r.daily_customer_metrics) for r in lake.build_results().orderBy("build").collect()]
    assert results == [("run-1", 1, 1), ("run-2", 2, 1), ("run-3", 1, 1)]


def test_marts_are_summed_and_gathered_by_one_shuffle(spark, data_dir, monkeypatch):
    plans, write = [], incremental.BatchLog.write

    def watched(log, rows, batch_id):
        if "/gold/" in log.root and log.partition_by:
            hinted = rows.hint("rebalance", *log.partition_by) if log.gather else rows
            plans.append(hinted._jdf.queryExecution().executedPlan().toString().count("Exchange"))
        return write(log, rows, batch_id)

    monkeypatch.setattr(incremental.BatchLog, "write", watched)
    incremental.TransactionLake.fresh(spark).apply(presets.bronze_transactions(spark, data_dir), 0)
    assert plans == [1, 1]
