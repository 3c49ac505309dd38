"""Account features, customer profiles and the transaction history against independent SQL and earlier states."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators.periods import valid_at
from tallyforge.plans import history, profiles
from tallyforge.plans.incremental import GOLD_MARTS
from tallyforge.plans.silver import promote_silver
from tests.compare import assert_same_rows

JOBS = [
    (profiles.account_velocity, profiles.ACCOUNT_VELOCITY_SQL),
    (profiles.customer_360, profiles.CUSTOMER_PROFILES_SQL),
    (history.transaction_history, history.TRANSACTION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[c[0].__name__ for c in JOBS])
def test_job_matches_reference_sql(spark, duck, duck_odd, data_dir, odd_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql).fetchall())
    assert_same_rows(job(spark, odd_dir), duck_odd.execute(sql).fetchall())


def test_velocity_counts_span_edges(spark):
    # Made-up transactions: exactly an hour and a day apart, two at one instant, across midnight.
    day = dt.datetime(2026, 1, 2, 0, 0, 0)
    times = [day - dt.timedelta(days=1), day - dt.timedelta(hours=1), day, day, day + dt.timedelta(microseconds=1)]
    rows = [(str(i), "a", t, i + 1, "declined" if i == 1 else "approved") for i, t in enumerate(times)] + [("other", "A", day, 9, "declined")]
    silver = spark.createDataFrame(rows, "transaction_id string, account_id string, event_ts_utc timestamp, amount int, status string")
    silver = silver.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {r.transaction_id: tuple(map(int, r[3:])) for r in profiles.account_velocity_of(silver).collect()}
    assert got == {"0": (0, 0, 0, 0), "1": (0, 1, 1, 0), "2": (1, 2, 3, 1), "3": (1, 2, 3, 1), "4": (2, 3, 9, 1), "other": (0, 0, 0, 0)}


def test_past_states_are_built_from_the_history(spark, data_dir):
    stored = history.stored_history(spark, data_dir)
    instant = dt.datetime(2026, 2, 10, 12, 0, 0, tzinfo=dt.timezone.utc)
    bronze = presets.bronze_transactions(spark, data_dir)
    then = promote_silver(bronze.where(F.col("bronze_ingested_at_utc") <= F.lit(instant)), presets.AS_OF, presets.LATE_DAYS)
    columns = ["transaction_id", *history.TRACKED]
    assert_same_rows(valid_at(stored.current(), instant).select(*columns), then.select(*columns).collect())
    for name, build in GOLD_MARTS.items():
        assert_same_rows(stored.gold_at(name, instant), build(then).collect())
    # An old month that comes again changes nothing.
    before = stored.current().collect()
    stored.merge(presets.standardized_transactions(spark, data_dir).where("bronze_ingest_date < '2026-02-01'"), 9)
    assert_same_rows(stored.current(), before)
