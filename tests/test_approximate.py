"""Approximate reports stay inside their stated error on every group."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans import reports


def test_customer_reach_within_five_percent(spark, data_dir):
    silver = presets.silver_transactions(spark, data_dir)
    exact = silver.groupBy("event_date", "merchant_category").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"), F.count_distinct("account_id").alias("a")
    )
    got = reports.customer_reach(silver).join(exact, ["event_date", "merchant_category"], "full").collect()
    assert got
    for r in got:
        assert r.transaction_count == r.n
        assert abs(r.customers_estimate - r.c) <= 0.05 * r.c
        assert abs(r.accounts_estimate - r.a) <= 0.05 * r.a


def test_amount_quantiles_within_rank_error(spark, data_dir):
    silver = presets.silver_transactions(spark, data_dir)
    amounts = {}
    for r in silver.select("merchant_category", "amount").collect():
        amounts.setdefault(r.merchant_category, []).append(float(r.amount))
    got = reports.amount_percentiles(silver).collect()
    assert {r.merchant_category for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.merchant_category])
        n = len(values)
        assert r.transaction_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
