"""Physical-plan checks: the work stays in the JVM and uses the intended operators."""

from __future__ import annotations

import re

import pytest

from tallyforge import presets
from tallyforge.operators.quality import Rule, evaluate_rules
from tallyforge.operators.versions import current_rows, groups_after_builds
from tallyforge.plans import bronze, field_checks, gold, incremental, marts, quality, reports, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_revenue(spark, data_dir):
    return marts.daily_revenue(presets.silver_transactions(spark, data_dir))


@pytest.mark.parametrize(
    "job",
    [
        gold.daily_customer_metrics,
        full_revenue,
        reports.login_before_transaction,
        reports.revenue_by_historical_segment,
        reports.correction_audit,
        reports.run_volume_anomaly,
        bronze.json_ingest,
        bronze.contract_decode,
        field_checks.event_time_report,
        quality.dq_suite,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_runs_a_partial_top1_before_the_shuffle(spark, data_dir):
    plan = _plan(presets.silver_transactions(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_a_suite_scans_its_table_once(spark, data_dir):
    rules = [Rule(i, "bronze", "not_null", c, "info") for i, c in enumerate(["run_id", "amount", "status"])]
    rules.append(Rule(9, "bronze", "unique", "transaction_id", "warn"))
    plan = _plan(evaluate_rules(presets.bronze_transactions(spark, data_dir), rules))
    assert plan.count("FileScan parquet") == 1


def test_run_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(bronze.select_run(presets.bronze_transactions(spark, data_dir), "20260101000000"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,20260101000000)]" in plan



def test_cleaned_transactions_compile_to_native_code(spark, data_dir, capsys):
    """The JVM only compiles methods of up to 8000 bytes; longer ones are interpreted, which is several times slower."""
    std = presets.standardized_transactions(spark, data_dir)
    std.where("quarantine_reason IS NULL").select("event_date", "transaction_id").explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_builds_are_compared_after_one_shuffle(spark):
    rows = spark.createDataFrame([("t", "run-1", 1), ("t", "run-2", 2)], "id string, run string, rank int")
    assert _plan(current_rows(rows, ["id"], "rank", "run")).count("Exchange hashpartitioning") == 1


def test_groups_after_builds_need_one_shuffle_by_group(spark):
    rows = spark.createDataFrame([("t", "run-1", 1, "d", "c"), ("t", "run-2", 2, "d", "c")], "id string, run string, rank int, day string, customer string")
    plan = _plan(groups_after_builds(current_rows(rows, ["id"], "rank", "run"), ["id"], "day", {"customers": "customer"}))
    by_group = re.findall(r"Exchange hashpartitioning\(area#\d+, kind#\d+, value#\d+", plan)
    assert len(by_group) == 1


def test_transactions_are_gathered_as_delivered_in_tasks_of_bounded_size(spark, small_dir, monkeypatch):
    table = presets.bronze_transactions(spark, small_dir)
    monkeypatch.setattr(silver, "ROWS_IN_TASK", 40)
    gathered = silver.by_transaction(table)
    assert gathered.rdd.getNumPartitions() == -(-table.count() // 40) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = _plan(silver.latest_valid(silver.standardize_transactions(gathered, presets.AS_OF)))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.index("WindowGroupLimit")


def test_silver_of_a_single_batch_is_read_without_a_shuffle(spark, small_dir):
    lake = incremental.TransactionLake.fresh(spark, marts={})
    lake.apply(presets.bronze_transactions(spark, small_dir), 0)
    assert "Exchange" not in _plan(lake.silver())
    assert lake.silver().count() == presets.silver_transactions(spark, small_dir).count()
