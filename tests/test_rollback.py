"""After a day is withdrawn, every layer equals a build without it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.plans.incremental import GOLD_MARTS, TransactionLake
from tallyforge.plans.rollback import FAULTY_DATE, StoredBronze, ingest_rollback, withdraw_date
from tallyforge.plans.silver import promote_silver, rejected_rows, standardize_transactions
from tests.compare import assert_same_rows
from tests.test_incremental import bronze_rows, delivery

COLUMNS = ["transaction_id", "customer_id", "amount", "status", "event_date", "run_id", "bronze_ingest_date"]


def assert_built_from(lake, bronze):
    silver = promote_silver(bronze, presets.AS_OF, presets.LATE_DAYS)
    assert_same_rows(lake.silver().select(*COLUMNS), silver.select(*COLUMNS).collect())
    for name, build in GOLD_MARTS.items():
        assert_same_rows(lake.mart(name), build(silver).collect())
    rejects = rejected_rows(standardize_transactions(bronze, presets.AS_OF, presets.LATE_DAYS)).select("run_id", "quarantine_reason")
    assert_same_rows(lake.quarantine().select("run_id", "quarantine_reason"), rejects.collect())


def test_withdrawn_day_leaves_no_trace(spark, small_dir):
    # Made-up deliveries: t moves away and on, u moves, v only comes on the bad day, w is corrected later, x is rejected on that day.
    like = presets.bronze_transactions(spark, small_dir)
    first = [delivery(1, "t", 3, 10), delivery(1, "u", 3, 10), delivery(1, "w", 3, 10), {**delivery(1, "y", 3, 10), "amount": "?"}]
    bad = [delivery(2, "t", 4, 11), delivery(2, "u", 5, 11), delivery(2, "v", 6, 11), delivery(2, "w", 4, 11), {**delivery(2, "x", 4, 11), "amount": "?"}]
    last = [delivery(3, "w", 7, 12), delivery(3, "z", 7, 12)]
    days = [bronze_rows(spark, like, rows) for rows in (first, bad, last)]
    whole = days[0].union(days[1]).union(days[2])
    for batches in ([whole], days):
        lake = TransactionLake.fresh(spark)
        bronze = StoredBronze(spark, lake.root)
        for i, batch in enumerate(batches):
            bronze.load(batch, i)
            lake.apply(batch, i)
        n = len(batches)
        got = {r.transaction_id: r.outcome for r in withdraw_date(lake, bronze, "2026-01-11", n).collect()}
        assert got == {"t": "restored", "u": "restored", "v": "removed", "w": "unchanged"}
        left = days[0].union(days[2])
        assert_same_rows(bronze.rows().select("run_id", "transaction_id"), left.select("run_id", "transaction_id").collect())
        assert_built_from(lake, left)
        # Withdrawing again and replaying other days change nothing; a corrected day can be loaded again.
        assert withdraw_date(lake, bronze, "2026-01-11", n + 1).count() == 0
        lake.apply(days[0].where("amount <> '?'"), n + 2)
        assert_built_from(lake, left)
        mended = bronze_rows(spark, like, [delivery(2, "t", 8, 11), delivery(2, "v", 6, 11)])
        bronze.load(mended, n + 3)
        lake.apply(mended, n + 3)
        assert_built_from(lake, left.union(mended))
        assert bronze.rows().count() == left.count() + 2


def test_history_without_the_faulty_day(spark, data_dir):
    bronze = presets.bronze_transactions(spark, data_dir)
    rest = promote_silver(bronze.where(F.col("bronze_ingest_date") != FAULTY_DATE), presets.AS_OF, presets.LATE_DAYS)
    whole = promote_silver(bronze, presets.AS_OF, presets.LATE_DAYS)
    got = ingest_rollback(spark, data_dir)
    counts = dict(got.groupBy("outcome").count().collect())
    taken = whole.where(F.col("bronze_ingest_date") == FAULTY_DATE)
    assert counts["removed"] == taken.join(rest, "transaction_id", "left_anti").count()
    assert counts["restored"] == taken.join(rest, "transaction_id", "left_semi").count()
    values = ["transaction_id", "amount", "status", "event_date", "bronze_ingested_at_utc"]
    assert_same_rows(got.where("outcome <> 'removed'").select(*values), rest.join(got, "transaction_id", "left_semi").select(*values).collect())
