"""Each job against an independent DuckDB statement of the same rules, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tallyforge.plans import customers, events, facts, field_checks, gold, marts, quality, reports

CASES = [
    (field_checks.clean_fields, field_checks.CLEANED_FIELDS_SQL),
    (field_checks.parse_amount_report, field_checks.PARSED_AMOUNTS_SQL),
    (field_checks.timezone_alias, field_checks.ZONE_ALIASES_SQL),
    (field_checks.event_time_report, field_checks.EVENT_TIMES_SQL),
    (field_checks.late_arrivals, field_checks.LATENESS_BY_DATE_SQL),
    (field_checks.reject_reasons, field_checks.REJECT_REASONS_SQL),
    (field_checks.dedup_latest, field_checks.NEWEST_DELIVERIES_SQL),
    (gold.daily_customer_metrics, gold.DAILY_CUSTOMER_METRICS_SQL),
    (gold.account_risk_metrics, gold.ACCOUNT_RISK_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, data_dir, job, sql):
    result = job(spark, data_dir)
    expected = duck.execute(sql).fetchall()
    assert_same_rows(result, expected)


MORE = [
    (customers.silver_customers, customers.SILVER_CUSTOMERS_SQL),
    (customers.scd2_snapshot, customers.SEGMENT_HISTORY_SQL),
    (events.silver_events, events.SILVER_EVENTS_SQL),
    (events.stg_events, events.STAGED_EVENTS_SQL),
    (marts.stg_transactions, marts.STAGED_TRANSACTIONS_SQL),
    (marts.stg_customers, marts.STAGED_CUSTOMERS_SQL),
    (marts.risk_flags, marts.RISK_FLAGS_SQL),
    (marts.surrogate_keys, marts.REVENUE_KEYS_SQL),
    (marts.customer_enrich, marts.CUSTOMER_ENRICH_SQL),
    (facts.fct_daily_revenue, marts.DAILY_REVENUE_SQL),
    (facts.fct_fraud_signals, marts.FRAUD_SIGNALS_SQL),
    (marts.dim_customers, marts.DIM_CUSTOMERS_SQL),
    (marts.dim_accounts, marts.DIM_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_model_matches_reference_sql(spark, duck, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql).fetchall())


QUALITY = [
    (quality.dq_not_null, quality.NULL_COUNTS_SQL),
    (quality.dq_unique, quality.UNIQUENESS_SQL),
    (quality.dq_accepted_values, quality.OFFENDING_VALUES_SQL),
    (quality.dq_non_negative, quality.NEGATIVE_AMOUNTS_SQL),
    (quality.dq_bounds, quality.RISK_OUT_OF_BOUNDS_SQL),
    (quality.profile, quality.PROFILE_SQL),
    (quality.metric_drift, quality.METRIC_DRIFT_SQL),
    (quality.dq_trend, quality.QUALITY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", QUALITY, ids=[c[0].__name__ for c in QUALITY])
def test_quality_job_matches_reference_sql(spark, duck, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql).fetchall())


REPORTS = [
    (reports.run_health, reports.RUN_HEALTH_SQL),
    (reports.run_reconciliation, reports.RUN_RECONCILIATION_SQL),
    (reports.run_volume_anomaly, reports.RUN_VOLUME_ANOMALY_SQL),
    (reports.partition_stats, reports.PARTITION_STATS_SQL),
    (reports.file_skew_report, reports.FILE_SKEW_SQL),
    (reports.source_freshness, reports.SOURCE_FRESHNESS_SQL),
    (reports.late_restatements, reports.LATE_RESTATEMENTS_SQL),
    (reports.duplicate_delivery_report, reports.DUPLICATE_DELIVERIES_SQL),
    (reports.correction_audit, reports.CORRECTION_AUDIT_SQL),
    (reports.account_customer_conflicts, reports.SHARED_ACCOUNTS_SQL),
    (reports.top_risk_accounts, reports.TOP_RISK_ACCOUNTS_SQL),
    (reports.risk_calibration, reports.RISK_CALIBRATION_SQL),
    (reports.segment_country_revenue, reports.SEGMENT_COUNTRY_REVENUE_SQL),
    (reports.revenue_by_historical_segment, reports.HISTORICAL_SEGMENT_REVENUE_SQL),
    (reports.login_before_transaction, reports.LOGIN_BEFORE_TRANSACTION_SQL),
    (reports.shared_device_report, reports.SHARED_DEVICES_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[c[0].__name__ for c in REPORTS])
def test_report_matches_reference_sql(spark, duck, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql).fetchall())


def test_sql_marts_build_matches_reference_sql(spark, duck, data_dir):
    assert_same_rows(marts.sql_marts_build(spark, data_dir), duck.execute(marts.MARTS_BUILD_SQL).fetchall())


def test_layer_validation_verdicts(spark, data_dir):
    rules = {r.rule_id: r for r in quality.dq_suite(spark, data_dir).collect()}
    verdicts = {r.layer: r for r in quality.layer_validation(spark, data_dir).collect()}
    for layer, v in verdicts.items():
        mine = [r for r in rules.values() if r.suite == layer]
        assert v.result_count == len(mine)
        assert v.passed == all(r.passed for r in mine)
        assert v.blocked == any((not r.passed) and r.severity == "blocker" for r in mine)
        assert v.run_id == "manual"


def test_dq_suite_failed_counts(spark, duck, data_dir):
    from tallyforge.plans.silver import SILVER_SQL

    tables = {"bronze": "txn_bronze", "silver": f"({SILVER_SQL})", "gold": f"({gold.DAILY_CUSTOMER_METRICS_SQL})"}
    results = quality.dq_suite(spark, data_dir).collect()
    assert len(results) == duck.execute("SELECT count(*) FROM dq_expectations").fetchall()[0][0]
    for r in results:
        table, c = tables[r.suite], r.column_name
        if r.expectation_type == "not_null":
            sql = f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {table} t"
        elif r.expectation_type == "unique":
            sql = f"SELECT count(*) - count(DISTINCT {c}) - max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) FROM {table} t"
        elif r.expectation_type == "non_negative":
            sql = f"SELECT count(*) FILTER (WHERE {c} < 0) FROM {table} t"
        else:
            sql = (
                f"SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND NOT list_contains("
                f"(SELECT allowed_values FROM dq_expectations WHERE rule_id = {r.rule_id}), {c})) FROM {table} t"
            )
        assert r.failed_count == duck.execute(sql).fetchall()[0][0], r
        assert r.passed == (r.failed_count == 0)


def test_run_slice_and_affected_dates(spark, duck, data_dir):
    from tallyforge.plans import bronze, incremental

    assert_same_rows(bronze.run_slice(spark, data_dir), duck.execute(bronze.RUN_SLICE_SQL).fetchall())
    assert_same_rows(incremental.affected_dates(spark, data_dir), duck.execute(incremental.AFFECTED_DATES_SQL).fetchall())
    assert bronze.select_run(bronze.presets.bronze_transactions(spark, data_dir), "no-such-run").count() == 0


ODD = CASES + MORE + QUALITY + REPORTS


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, odd_dir, job, sql):
    # The odd tables repeat rows and keys and hold NULLs where the regular tables have values.
    assert_same_rows(job(spark, odd_dir), duck_odd.execute(sql).fetchall())
