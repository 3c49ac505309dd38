"""Customer tables continued batch by batch equal a one-pass build, late versions included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tallyforge.plans import customers, events, feeds
from tallyforge.sources.api_pages import flatten_pages
from tallyforge.sources.contracts import missing_fields
from tests.compare import assert_same_rows

SCHEMA = (
    "record_id string, customer_id string, full_name string, segment string, country_code string, email string, "
    "run_id string, bronze_ingest_date string, bronze_ingested_at_utc timestamp, source_file string"
)


def versions(spark, rows):
    """Standardized records of made-up customers, given as (customer, day of January, segment)."""
    return customers.standardize_customers(
        spark.createDataFrame(
            [
                (f"r{day}", customer, "Made Up", segment, "de", None, f"run-{day}", f"2026-01-{day:02d}", dt.datetime(2026, 1, day), "f")
                for customer, day, segment in rows
            ],
            SCHEMA,
        )
    )


BATCHES = [
    [("c1", 1, "a"), ("c1", 9, "a"), ("c2", 1, "x"), (" ", 2, "x")],
    [("c1", 5, "b")],  # late: the segment was b only until day 9
    [("c3", 12, None)],
    [("c1", 9, "a")],  # delivered again
]


def test_late_customer_version_gives_the_one_pass_history(spark, scratch_dir):
    snapshot = customers.SegmentSnapshot(spark, f"{scratch_dir}/late-history")
    for i, batch in enumerate(BATCHES):
        snapshot.merge(versions(spark, batch), i)
    rows = snapshot.current()
    first = rows.where("customer_id = 'c1'").orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.customer_segment, r.is_current) for r in first] == [(1, "a", False), (5, "b", False), (9, "a", True)]
    one_pass = customers.segment_history(versions(spark, sum(BATCHES, [])))
    assert_same_rows(rows.select(*one_pass.columns), one_pass.collect())


def test_late_customer_record_never_displaces_a_newer_one(spark, scratch_dir):
    table = customers.customer_table(spark, f"{scratch_dir}/late-customers")
    for i, batch in enumerate(BATCHES):
        table.merge(versions(spark, batch), i, ["customer_id", "record_id", "run_id"])
    assert sorted((r.customer_id, r.record_id, r.segment) for r in table.current().collect()) == [
        ("c1", "r9", "a"), ("c2", "r1", "x"), ("c3", "r12", None)
    ]
    assert [r.record_id for r in table.quarantine.read().collect()] == ["r2"]


def _latest_first(value):
    """A sort key in which nulls come first."""
    return tuple((v is not None, _latest_first(v) if isinstance(v, tuple) else v) for v in value) if isinstance(value, tuple) else value


def merged_one_by_one(rows, key, version, since):
    """The report of daily merges, by plain dictionaries."""
    stored, report = {}, {}
    for date in sorted({r.bronze_ingest_date for r in rows}):
        day = [r for r in rows if r.bronze_ingest_date == date]
        best = {}
        for r in day:
            rank = _latest_first(tuple(tuple(r[c]) if isinstance(r[c], tuple) else r[c] for c in version))
            if r.quarantine_reason is None and (r[key] not in best or rank > best[r[key]]):
                best[r[key]] = rank
        inserted = sum(k not in stored for k in best)
        updated = sum(k in stored and rank > stored[k] for k, rank in best.items())
        rejected = sum(r.quarantine_reason is not None for r in day)
        stored.update({k: rank for k, rank in best.items() if k not in stored or rank > stored[k]})
        if date >= since:
            report[date] = (len(day), rejected, inserted, updated, len(day) - rejected - inserted - updated)
    return report


def test_feed_refresh_reports_what_daily_merges_change(spark, small_dir):
    got = {(r.table_name, r.bronze_ingest_date): tuple(r[2:]) for r in feeds.feed_refresh(spark, small_dir).collect()}
    stds = {
        "silver_customers": (customers.standardize_customers(customers.customer_feed(spark, small_dir)), "customer_id", ["bronze_ingested_at_utc", "source_file", "record_id"]),
        "silver_events": (events.standardize_events(events.device_events(spark, small_dir)), "event_id", ["bronze_ingested_at_utc", "source_file", "raw_payload"]),
    }
    expected = {}
    for name, (std, key, version) in stds.items():
        for date, counts in merged_one_by_one(std.collect(), key, version, feeds.REFRESH_FROM).items():
            expected[name, date] = counts
    assert got == expected


def test_refreshed_feeds_equal_one_pass_tables(spark, small_dir, scratch_dir):
    both = customers.customer_feed(spark, small_dir), events.device_events(spark, small_dir)
    tables = feeds.FeedRefresh(spark, f"{scratch_dir}/refreshed")
    early = "bronze_ingest_date < '2026-02-01'"
    for i, condition in enumerate((early, f"NOT {early}", f"NOT {early}")):  # the last batch is merged again
        tables.merge(*[feed.where(condition) for feed in both], i)
    std = customers.standardize_customers(both[0])
    assert_same_rows(tables.customers.current(), customers.current_customers(std).collect())
    assert_same_rows(tables.events.current(), events.current_events(events.standardize_events(both[1])).collect())
    history = customers.segment_history(std)
    assert_same_rows(tables.history.current().select(*history.columns), history.collect())


def test_contract_report_counts_missing_fields(spark, duck, data_dir):
    report = feeds.feed_contract_report(spark, data_dir)
    from_columns = F.col("source_name").isin("txn_bronze", "customer_feed", "device_events")
    assert_same_rows(report.where(from_columns), duck.execute(feeds.TABLE_CONTRACTS_SQL).fetchall())
    objects = []
    for (value,) in duck.execute("SELECT value FROM txn_messages").fetchall():
        try:
            found = json.loads(value)
        except ValueError:
            continue
        objects += [found] if isinstance(found, dict) else []
    got = {r.field_name: (r.record_count, r.missing_count) for r in report.where("source_name = 'txn_messages'").collect()}
    assert got == {name: (len(objects), sum(o.get(name) is None for o in objects)) for name in got} and len(got) == 12


def test_contract_report_of_api_pages_takes_the_latest_fetch(spark):
    # Made-up pages: the second fetch of page 1 has one record without an email, and a source without records has zeros.
    page = '{"data": [%s]}'
    rows = [("f", 1, dt.datetime(2026, 1, 1), page % '{"customer_id": "a", "email": "x"}, {}'), ("f", 1, dt.datetime(2026, 1, 2), page % '{"customer_id": 7, "full_name": ""}')]
    pages = spark.createDataFrame(rows, "feed string, page int, fetched_at timestamp, body string")
    for df, expected in ((pages, {"customer_id": (1, 0), "full_name": (1, 0), "email": (1, 1)}), (pages.limit(0), {"email": (0, 0)})):
        flat = flatten_pages(feeds.latest_pages(df))
        got = {r.field_name: (r.record_count, r.missing_count) for r in missing_fields(flat, "api_pages", "customer", {c: F.col(c) for c in flat.columns}).collect()}
        assert expected.items() <= got.items() and len(got) == 6
