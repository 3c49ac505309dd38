"""Severity gate: failed blockers halt promotion, warnings and info only report."""

from __future__ import annotations

import pytest

from tallyforge.operators.quality import Rule, evaluate_rules, severity_gate, suite_verdicts
from tallyforge.plans import quality


def test_gate_counts_failures_by_severity_and_blocks_on_blockers(spark):
    # Made-up table and rules for the test.
    table = spark.createDataFrame([("a", -1), (None, 2), ("a", None)], "k string, v int")
    rules = [
        Rule(1, "silver", "not_null", "k", "blocker"),
        Rule(2, "silver", "unique", "k", "warn"),
        Rule(3, "silver", "non_negative", "v", "info"),
        Rule(4, "silver", "accepted_values", "k", "blocker", ("a",)),
    ]
    results = evaluate_rules(table, rules)
    assert {r.rule_id: r.failed_count for r in results.collect()} == {1: 1, 2: 1, 3: 1, 4: 0}
    gate = severity_gate(results).first()
    assert (gate.blocker_failures, gate.warn_failures, gate.info_failures, gate.blocked) == (1, 1, 1, True)
    verdict = suite_verdicts(results).first()
    assert (verdict.layer, verdict.passed, verdict.result_count, verdict.blocked) == ("silver", False, 4, True)
    with pytest.raises(quality.PromotionBlocked):
        quality.require_unblocked(suite_verdicts(results), "silver")


def test_passing_layer_is_not_blocked(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    rules = [Rule(1, "gold", "not_null", "k", "blocker"), Rule(2, "gold", "non_negative", "v", "warn")]
    verdicts = suite_verdicts(evaluate_rules(table, rules))
    quality.require_unblocked(verdicts, "gold")
    assert verdicts.first().passed is True


def test_severity_gate_job_agrees_with_suite(spark, data_dir):
    rules = quality.dq_suite(spark, data_dir).collect()
    for g in quality.dq_severity_gate(spark, data_dir).collect():
        mine = [r for r in rules if r.suite == g.suite and not r.passed]
        assert g.blocker_failures == sum(r.severity == "blocker" for r in mine)
        assert g.warn_failures == sum(r.severity == "warn" for r in mine)
        assert g.info_failures == sum(r.severity == "info" for r in mine)
        assert g.blocked == (g.blocker_failures > 0)
