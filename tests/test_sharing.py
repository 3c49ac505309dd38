"""Customer groups against a plain union-find, shared copies without personal data, and API records merged into the customer feed."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict

from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators.components import connected_components
from tallyforge.plans import customers, events, feeds, rings, sharing
from tallyforge.sinks.lake import shared_root
from tallyforge.sources.tables import read_table
from tests.compare import assert_same_rows


def groups_of(pairs):
    """The smallest id of each id's component, by union-find."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components_of_chains_stars_and_circles(spark):
    chain = [(f"c{i:03d}", f"c{i * 37 % 101:03d}") for i in range(0, 101, 2)] + [(f"d{i:02d}", f"d{i + 1:02d}") for i in range(60)]
    pairs = chain + [("hub", f"s{i}") for i in range(50)] + [("x", "y"), ("y", "z"), ("z", "x"), ("x", "y"), ("alone", "alone")]
    got = {r.member: r.component for r in connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert got == {x: low for x, low in groups_of(pairs).items() if x != low}


def test_linked_customers_match_union_find(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        silver = presets.silver_transactions(spark, folder).select("customer_id", "account_id", "status").collect()
        logins = events.current_events(events.standardize_events(events.device_events(spark, folder))).where("event_name = 'device_login'")
        used = [(r.customer_id, ("account", r.account_id)) for r in silver]
        used += [(r.customer_id, ("device", r.device_id) if r.device_id else None) for r in logins.collect()]
        first, pairs, totals = {}, [], defaultdict(lambda: (set(), set(), set(), []))
        for customer, item in used:
            pairs.append((customer, first.setdefault(item, customer) if item else customer))
        group = groups_of(pairs)
        for customer, item in used:
            members, accounts, devices, _ = totals[group[customer]]
            members.add(customer)
            if item:
                (accounts if item[0] == "account" else devices).add(item[1])
        for r in silver:
            if r.status in ("declined", "chargeback"):
                totals[group[r.customer_id]][3].append(1)
        assert_same_rows(rings.linked_customers(spark, folder), [(c, g, *map(len, totals[g])) for c, g in group.items()])


def test_shared_copies_join_by_token_only(spark, odd_dir):
    # The secrets are made up for the test.
    feed = customers.current_customers(customers.standardize_customers(customers.customer_feed(spark, odd_dir)))
    silver = presets.silver_transactions(spark, odd_dir).drop("silver_updated_at_utc")
    lake = sharing.shared_tables({"silver_customers": feed, "silver_transactions": silver}, "first")
    shared = lake.read("silver_customers")
    assert set(feed.columns) - set(shared.columns) == {"customer_id", "full_name", "email"}
    key = hashlib.sha256(b"first").digest()
    token = lambda customer: hmac.new(key, customer.encode(), hashlib.sha256).hexdigest()
    expected = [(token(r.customer_id), *r[1:]) for r in feed.drop("full_name", "email").collect()]
    assert_same_rows(shared, expected)
    matches = silver.join(feed, "customer_id").select("transaction_id", "record_id")
    assert_same_rows(lake.read("silver_transactions").join(shared, "customer_token").select("transaction_id", "record_id"), matches.collect())
    tokens = [{r.customer_token for r in sharing.pseudonymized_share(spark, odd_dir, secret).collect()} for secret in ("first", "second")]
    assert None not in tokens[0] | tokens[1] and not tokens[0] & tokens[1] and len(tokens[0]) == len(tokens[1])


def test_api_records_merge_as_if_built_together(spark, small_dir):
    columns = ["customer_id", "full_name", "segment", "country_code", "email", "record_id", "run_id", "bronze_ingested_at_utc", "source_file"]
    feed = customers.customer_feed(spark, small_dir).select(*columns)
    api = feeds.api_customer_records(read_table(spark, small_dir, presets.API_PAGES)).select(*columns)
    std = customers.standardize_customers(feed.unionByName(api))
    periods = customers.segment_history(std).groupBy("customer_id").count()
    got = feeds.customer_api_merge(spark, small_dir)
    values = ["customer_id", "full_name", "segment", "country_code", "email", "record_id"]
    together = customers.current_customers(std).join(periods, "customer_id").select(*values, "bronze_ingested_at_utc", "count")
    assert_same_rows(got.select(*values, "updated_at_utc", "history_rows"), together.collect())
    assert {r.source_name for r in got.select("source_name").distinct().collect()} == {"customer_feed", "api_pages"}
    # Merged in the other order and once more, the result is the same.
    again = feeds.CustomerSources(spark, shared_root(spark, "test-sources"))
    for i, (name, records) in enumerate([("api_pages", api), ("customer_feed", feed), ("api_pages", api)]):
        again.merge(records, name, i)
    assert_same_rows(again.current(), got.collect())
