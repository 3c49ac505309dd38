"""Property tests: laws that must hold for any input, checked on generated rows."""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyforge.functions.money import parse_amount
from tallyforge.functions.text import cleaned_transaction_columns

TEXT = st.one_of(st.none(), st.text(alphabet=" abcXYZ\tÉß-_", max_size=8))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=20))
def test_cleaning_twice_changes_nothing(spark, rows):
    cols = ["transaction_id", "customer_id", "account_id", "merchant_name", "currency", "merchant_category", "status", "payment_channel"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).withColumn("risk_score", F.lit(0.5))
    rules = cleaned_transaction_columns()
    once = df.select(*[rules[c].alias(c) for c in rules])
    twice = once.select(*[rules[c].alias(c) for c in rules])
    assert once.collect() == twice.collect()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.decimals(min_value=-10**15, max_value=10**15, places=4, allow_nan=False), min_size=1, max_size=20))
def test_amounts_round_half_up(spark, values):
    texts = [format(v, "f") for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r.a for r in df.select(parse_amount(F.col("raw")).alias("a")).collect()]
    want = [decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP) for t in texts]
    assert got == want
