"""Edge cases of each standardization rule, on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tallyforge.functions.keys import surrogate_key
from tallyforge.functions.money import parse_amount
from tallyforge.functions.risk import is_negative_outcome, risk_band
from tallyforge.functions.timeparse import event_time_utc, zone_name
from tallyforge.operators.quality import Rule, evaluate_rules
from tallyforge.plans.silver import late_flag, promote_silver
from tallyforge.sources.json_lines import new_fields_per_run

D = decimal.Decimal
UTC = dt.timezone.utc


def test_parse_amount(spark):
    cases = {
        "125.80": D("125.80"), "1,234.50": D("1234.50"), "1.005": D("1.01"), "12.5": D("12.50"),
        "-45.00": D("-45.00"), " 42.10 ": D("42.10"), "abc": None, "N/A": None, "": None, "$42.10": None,
        "12..50": None, "1 000.00": None, "12345678901234567890.00": None, "9999999999999999.99": D("9999999999999999.99"),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r.raw: r.amount for r in df.select("raw", parse_amount(F.col("raw")).alias("amount")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_zone_aliases(spark):
    cases = {"utc": "UTC", " utc ": "UTC", "EST": "America/New_York", "est": "America/New_York", "Z": "UTC",
             "GMT": "UTC", "": "UTC", "Europe/London": "Europe/London", "Mars/Olympus": "Mars/Olympus"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "z string")
    got = {r.z: r.zone for r in df.select("z", zone_name(F.col("z")).alias("zone")).collect()}
    assert got.pop(None) == "UTC"
    assert got == cases


def test_event_time_rules(spark):
    rows = [
        ("2026-01-01T10:30:00Z", "America/New_York", dt.datetime(2026, 1, 1, 10, 30, tzinfo=UTC)),
        ("2026-01-01T10:30:00-05:00", "UTC", dt.datetime(2026, 1, 1, 15, 30, tzinfo=UTC)),
        ("2026-01-01 10:30:00", "EST", dt.datetime(2026, 1, 1, 15, 30, tzinfo=UTC)),
        ("2026-01-01", "Europe/London", dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC)),
        ("2026-01-01T10:30:00.123456", None, dt.datetime(2026, 1, 1, 10, 30, 0, 123456, tzinfo=UTC)),
        # Repeated autumn hour: the earlier instant (still daylight time).
        ("2025-11-02 01:30:00", "America/New_York", dt.datetime(2025, 11, 2, 5, 30, tzinfo=UTC)),
        # Spring gap: moved forward by the gap.
        ("2026-03-08 02:30:00", "America/New_York", dt.datetime(2026, 3, 8, 7, 30, tzinfo=UTC)),
        ("2026-03-29 01:30:00", "Europe/London", dt.datetime(2026, 3, 29, 1, 30, tzinfo=UTC)),
        ("2026-13-45T99:00:00", "UTC", None),
        ("2026-02-30", "UTC", None),
        ("2026-01-01 10:00:60", "UTC", None),
        ("2026-01-01 10:00:00", "Mars/Olympus", None),
        ("05/01/2026 10:30", "UTC", None),
        ("yesterday", "UTC", None),
        ("", "UTC", None),
        (None, "UTC", None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "ts string, z string")
    got = [r.u for r in df.select(event_time_utc(F.col("ts"), F.col("z")).alias("u")).collect()]
    want = [w.astimezone(UTC).replace(tzinfo=None) if w else None for _, _, w in rows]
    assert [g.replace(tzinfo=None) if g else None for g in got] == want


def test_lateness_boundary(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 2, 14),), (dt.date(2026, 2, 15),), (dt.date(2026, 2, 16),)], "d date")
    got = [r.late for r in df.select(late_flag(F.col("d"), dt.date(2026, 4, 1), 45).alias("late")).collect()]
    assert got == [True, True, False, False]
    df = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 2, 15),)], "d date")
    got = [r.late for r in df.select(late_flag(F.col("d"), dt.date(2026, 3, 1), 30).alias("late")).collect()]
    assert got == [True, False]


def test_risk_bands_and_outcomes(spark):
    df = spark.createDataFrame([(0.85, "declined"), (0.6, "chargeback"), (0.5999, "approved"), (None, None), (-0.05, " declined"), (1.25, "Declined")], "r double, s string")
    got = [(r.band, r.neg) for r in df.select(risk_band(F.col("r")).alias("band"), is_negative_outcome(F.col("s")).alias("neg")).collect()]
    assert got == [("high", True), ("medium", True), ("low", False), ("low", False), ("low", False), ("high", False)]


def test_surrogate_key_propagates_null(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 5), ""), (dt.date(2026, 1, 5), None)], "d date, c string")
    got = [r.k for r in df.select(surrogate_key(F.col("d"), F.col("c")).alias("k")).collect()]
    assert got == ["8094dce88fc4797d5f86944a9fd1546c", None]


def _bronze(spark, rows):
    cols = ("transaction_id customer_id account_id amount currency merchant_name merchant_category event_ts "
            "event_timezone status payment_channel risk_score run_id bronze_ingest_date bronze_ingested_at_utc source_file").split()
    schema = ", ".join(f"{c} {'double' if c == 'risk_score' else 'timestamp' if c == 'bronze_ingested_at_utc' else 'string'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def _row(tid, amount, ts, status, at, file="f1", cust="cust_1"):
    return (tid, cust, "acct_1", amount, None, " Shop ", " Grocery ", ts, None, status, None, None, "r", "2026-01-01", at, file)


def test_dedup_newest_valid_copy_wins(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0)
    rows = [
        _row("t1", "10.00", "2026-01-01T00:00:00Z", "approved", t0),
        _row("t1", "11.00", "2026-01-01T01:00:00Z", "approved", t0 + dt.timedelta(hours=1)),
        _row("t2", "12.00", "2026-01-01T00:30:00Z", "approved", t0),
        # An invalid newer copy must not displace the valid one.
        _row("t2", "abc", "2026-01-01T00:30:00Z", "chargeback", t0 + dt.timedelta(hours=2)),
        # Tied copies (same instant and file) resolve on the payload: 'declined' > 'approved'.
        _row(" t3 ", "5.00", "2026-01-02", "approved", t0),
        _row("t3", "5.00", "2026-01-02", "declined", t0),
    ]
    silver = {r.transaction_id: r for r in promote_silver(_bronze(spark, rows), dt.date(2026, 4, 1)).collect()}
    assert set(silver) == {"t1", "t2", "t3"}
    assert silver["t1"].amount == D("11.00")
    assert silver["t2"].amount == D("12.00") and silver["t2"].status == "approved"
    assert silver["t3"].status == "declined" and silver["t3"].merchant_category == "grocery"
    assert silver["t3"].merchant_name == "Shop" and silver["t3"].currency == "USD" and silver["t3"].payment_channel == "unknown"


def test_new_columns_are_reported_once(spark):
    msgs = spark.createDataFrame(
        [(1, "r1", '{"a": 1, "b": 2, "c": 3}'), (2, "r1", '{"c": null}'), (3, "r2", '{"c": 1, "d": 4}'), (4, "r2", "not json")],
        "msg_offset long, run_id string, value string",
    )
    got = sorted(tuple(r) for r in new_fields_per_run(msgs, ["a", "b"]).collect())
    assert got == [("r1", "c", 2), ("r2", "d", 1)]


def test_unique_counts_null_as_one_value(spark):
    rules = [Rule(1, "s", "unique", "k", "blocker"), Rule(2, "s", "not_null", "k", "warn")]
    one = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    two = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    assert [r.passed for r in evaluate_rules(one, rules).collect()] == [True, False]
    assert [r.failed_count for r in evaluate_rules(two, rules).collect()] == [1, 2]


def test_unknown_rule_type_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        evaluate_rules(spark.createDataFrame([("a",)], "k string"), [Rule(1, "s", "freshness", "k", "info")])


def test_asof_join_against_brute_force(spark):
    from tallyforge.operators.asof import latest_at_or_before

    t = lambda h, m=0: dt.datetime(2026, 1, 1, 0, 0) + dt.timedelta(hours=h, minutes=m)
    # Made-up events: logins per customer and transactions, spread over several hour buckets.
    logins = [("a", t(0), "d1"), ("a", t(0, 30), "d2"), ("a", t(0, 30), "d0"), ("a", t(5), "d3"), ("b", t(2), "d9"), (None, t(1), "dx")]
    txns = [("x1", "a", t(0, 30)), ("x2", "a", t(4)), ("x3", "a", t(5)), ("x4", "a", t(0, 10)), ("x5", "b", t(1)), ("x6", "c", t(3)), ("x7", None, t(3)), ("x8", "a", None)]
    left = spark.createDataFrame(txns, "tid string, cust string, ts timestamp")
    right = spark.createDataFrame(logins, "cust string, at timestamp, device string")
    got = {r.tid: (r.m.at, r.m.device) if r.m else None for r in latest_at_or_before(left, right, "cust", "ts", "at", ["device"], "m", 3600).collect()}
    want = {}
    for tid, cust, ts in txns:
        cands = [(at, d) for c, at, d in logins if c == cust and cust is not None and ts is not None and at <= ts]
        want[tid] = max(cands) if cands else None
    assert got == want


def test_metric_drift_with_per_metric_tolerance(spark):
    from tallyforge.operators.quality import metric_drift

    base = spark.createDataFrame([("row_count", 100.0), ("a_null_ratio", 0.30), ("b_null_ratio", 0.1), ("gone", 1.0)], "metric_name string, metric_value double")
    cur = spark.createDataFrame([("row_count", 130.0), ("a_null_ratio", 0.45), ("b_null_ratio", 0.2), ("new", 1.0)], "metric_name string, metric_value double")
    # One absolute tolerance: row_count and a drift; b moves by exactly the tolerance, which is not drift.
    default = {r.metric_name for r in metric_drift(base, cur, 0.1).collect()}
    assert {"row_count", "a_null_ratio"} <= default and "gone" not in default and "new" not in default
    tuned = {r.metric_name: r.delta for r in metric_drift(base, cur, 0.1, {"row_count": 50.0}).collect()}
    assert "row_count" not in tuned and abs(tuned["a_null_ratio"] - 0.15) < 1e-9
