"""Data-quality checks as aggregate Columns, evaluated in one scan per table.

A suite is a list of rules; each rule becomes one aggregate expression that
counts failing rows. All rules of one table are evaluated by a single
``agg`` and the one-row result is turned into one row per rule with
``inline``, so a suite costs one pass over its table however many rules it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_EXPECTATIONS = ("not_null", "unique", "accepted_values", "non_negative")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    suite: str
    expectation_type: str
    column_name: str
    severity: str
    allowed_values: Sequence[str] = field(default_factory=tuple)


def distinct_with_null(c: Column) -> Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def failed_count(rule: Rule) -> Column:
    """Aggregate expression counting the rows that fail ``rule``; unknown types raise."""
    c = F.col(rule.column_name)
    kind = rule.expectation_type
    if kind == "not_null":
        return F.count_if(c.isNull())
    if kind == "unique":
        return F.count(F.lit(1)) - distinct_with_null(c)
    if kind == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.cast("string").isin(*rule.allowed_values))
    if kind == "non_negative":
        return F.count_if(c < F.lit(0))
    raise ValueError(f"unknown expectation type {kind!r} in rule {rule.rule_id}")


def evaluate_rules(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: its metadata, ``failed_count`` and ``passed``, from one scan of ``table``."""
    if not rules:
        raise ValueError("a suite needs at least one rule")
    aggs = [failed_count(r).cast("long").alias(f"r{i}") for i, r in enumerate(rules)]
    one_row = table.agg(*aggs)
    entries = [
        F.struct(
            F.lit(r.rule_id).cast("long").alias("rule_id"),
            F.lit(r.suite).alias("suite"),
            F.lit(r.expectation_type).alias("expectation_type"),
            F.lit(r.column_name).alias("column_name"),
            F.lit(r.severity).alias("severity"),
            F.col(f"r{i}").alias("failed_count"),
        )
        for i, r in enumerate(rules)
    ]
    return one_row.select(F.inline(F.array(*entries))).withColumn("passed", F.col("failed_count") == F.lit(0))


def failures_by_severity(table: DataFrame, rules: Sequence[Rule], by: str) -> DataFrame:
    """Per value of ``by``: the rows checked, and how many rules of each severity failed within them, from one scan."""
    aggs = [failed_count(r).alias(f"r{i}") for i, r in enumerate(rules)]
    counts = table.groupBy(by).agg(F.count(F.lit(1)).alias("checked_rows"), *aggs)

    def failures(severity: str) -> Column:
        return sum(((F.col(f"r{i}") > 0).cast("long") for i, r in enumerate(rules) if r.severity == severity), F.lit(0).cast("long"))

    return counts.select(by, "checked_rows", *[failures(s).alias(f"{s}_failures") for s in ("blocker", "warn", "info")])


def rules_from_table(expectations: DataFrame) -> list[Rule]:
    """Read a rule table into :class:`Rule` objects.

    Rules are configuration: they come to the driver because the aggregate
    expressions are built from them.
    """
    rows = expectations.select(
        "rule_id", "suite", "rule_order", "expectation_type", "column_name", "allowed_values", "severity"
    ).collect()
    rows.sort(key=lambda r: (r.suite, r.rule_order, r.rule_id))
    return [
        Rule(r.rule_id, r.suite, r.expectation_type, r.column_name, r.severity, tuple(r.allowed_values or ()))
        for r in rows
    ]


def null_counts(table: DataFrame) -> DataFrame:
    """NULL count of every column in one scan; a column passes when it has none."""
    cols = table.columns
    one_row = table.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, c in enumerate(cols)]
    return one_row.select(F.inline(F.array(*entries))).withColumn("passed", F.col("null_count") == F.lit(0))


def uniqueness(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """Row count, distinct values (NULL as one) and duplicate rows of one column."""
    c = F.col(column)
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        distinct_with_null(c).cast("long").alias("distinct_count"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "row_count",
        "distinct_count",
        (F.col("row_count") - F.col("distinct_count")).alias("duplicate_rows"),
        (F.col("row_count") == F.col("distinct_count")).alias("passed"),
    )


def offending_values(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per accepted-values rule, each non-NULL value outside the allowed list with its row count.

    All rules are checked in one scan: every row is expanded into one
    (rule, value) entry per rule, failing entries are kept and counted.
    """
    entries = [
        F.struct(
            F.lit(r.rule_id).cast("long").alias("rule_id"),
            F.lit(r.column_name).alias("column_name"),
            F.col(r.column_name).cast("string").alias("value"),
            F.lit(list(r.allowed_values)).cast("array<string>").alias("allowed"),
        )
        for r in rules
    ]
    exploded = table.select(F.inline(F.array(*entries)))
    failing = exploded.where(F.col("value").isNotNull() & ~F.array_contains(F.col("allowed"), F.col("value")))
    return failing.groupBy("rule_id", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def severity_gate(results: DataFrame) -> DataFrame:
    """Per suite: failed rules by severity, and whether promotion must halt."""
    failed = ~F.col("passed")
    return results.groupBy("suite").agg(
        F.count_if(failed & (F.col("severity") == F.lit("blocker"))).alias("blocker_failures"),
        F.count_if(failed & (F.col("severity") == F.lit("warn"))).alias("warn_failures"),
        F.count_if(failed & (F.col("severity") == F.lit("info"))).alias("info_failures"),
    ).withColumn("blocked", F.col("blocker_failures") > F.lit(0))


def suite_verdicts(results: DataFrame, run_id: str = "manual") -> DataFrame:
    """One verdict per suite: all rules passed, number of rules, whether a blocker failed."""
    return results.groupBy(F.col("suite").alias("layer")).agg(
        F.bool_and("passed").alias("passed"),
        F.count(F.lit(1)).alias("result_count"),
        F.bool_or(~F.col("passed") & (F.col("severity") == F.lit("blocker"))).alias("blocked"),
    ).select("layer", F.lit(run_id).alias("run_id"), "passed", "result_count", "blocked")


def profile_metrics(table: DataFrame, group_cols: Sequence[str], key_columns: Sequence[str]) -> DataFrame:
    """``row_count`` and ``<col>_null_ratio`` per group, one row per (group, metric).

    Ratios divide by ``max(row_count, 1)``; empty strings are not NULL.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(key_columns)
    ]
    grouped = table.groupBy(*group_cols).agg(*aggs) if group_cols else table.agg(*aggs)
    denom = F.greatest(F.col("__rows"), F.lit(1)).cast("double")
    entries = [F.struct(F.lit("row_count").alias("metric_name"), F.col("__rows").cast("double").alias("metric_value"))]
    entries += [
        F.struct(F.lit(f"{c}_null_ratio").alias("metric_name"), (F.col(f"__n{i}") / denom).alias("metric_value"))
        for i, c in enumerate(key_columns)
    ]
    return grouped.select(*group_cols, F.inline(F.array(*entries)))


def metric_drift(
    baseline: DataFrame, current: DataFrame, tolerance: float = 0.1, per_metric: dict[str, float] | None = None
) -> DataFrame:
    """Metrics present on both sides whose absolute change exceeds their tolerance (strictly).

    One absolute ``tolerance`` applies to every metric unless ``per_metric``
    names its own (useful for counts, where any absolute tolerance on a
    ratio scale would flag every change).
    """
    b = baseline.select("metric_name", F.col("metric_value").alias("baseline_value"))
    c = current.select("metric_name", F.col("metric_value").alias("current_value"))
    limit = F.lit(float(tolerance))
    if per_metric:
        pairs = [x for k, v in per_metric.items() for x in (F.lit(k), F.lit(float(v)))]
        limit = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("metric_name")), limit)
    return (
        b.join(c, "metric_name", "inner")
        .withColumn("delta", F.col("current_value") - F.col("baseline_value"))
        .where(F.abs(F.col("delta")) > limit)
    )
