"""Loads on input without corrupt lines or without any rows, and the exact limits of single rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyforge.functions.money import parse_amount
from tallyforge.functions.timeparse import event_time_utc
from tallyforge.plans import bronze
from tallyforge.sinks.lake import Lake
from tallyforge.sources.api_pages import flatten_pages
from tallyforge.sources.json_lines import decode_contract, discovered_fields, parse_objects

MESSAGES = "msg_offset long, ingest_date string, run_id string, value string"


def _messages(spark, values):
    return spark.createDataFrame([(i, "2026-03-21", "20260321000000", v) for i, v in enumerate(values)], MESSAGES)


@pytest.mark.parametrize("values, written, rejected", [(['{"transaction_id":"a"}'], 1, 0), (["PING"], 0, 1), ([], 0, 0)])
def test_bronze_load_without_rows_on_one_side(spark, values, written, rejected):
    lake = Lake.fresh(spark, "clean")
    counts = bronze.load_bronze(_messages(spark, values), lake, ["transaction_id"]).collect()
    assert [(r.rows_written, r.rows_quarantined) for r in counts] == ([(written, rejected)] if values else [])
    assert lake.read(bronze.BRONZE_QUARANTINE).count() == rejected
    assert lake.read(bronze.BRONZE_TABLE).count() == written


def test_quarantine_of_clean_messages_is_empty(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "clean-messages")
    _messages(spark, ['{"a":1}']).write.parquet(f"{folder}/txn_messages.parquet")
    assert bronze.quarantine_sink(spark, folder).count() == 0


def test_only_one_whole_object_is_accepted(spark):
    good = ['{"a":1}', ' {"A":"x","a":null} ', "{}", '{"a":"]}"}', '{"a":[1]}']
    bad = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1}]', "[]", "", "null", None, '{"a":1},']
    messages = _messages(spark, good + bad)
    flags = [r.is_object for r in decode_contract(messages, keep=["msg_offset"]).sort("msg_offset").collect()]
    assert flags == [True] * len(good) + [False] * len(bad)
    assert sorted(discovered_fields(messages)) == ["A", "a"]
    rows = parse_objects(messages, ["A"], keep=["msg_offset"]).sort("msg_offset").collect()
    assert rows[1].A == "x" and rows[0].A is None


def test_rule_limits(spark):
    amounts = spark.createDataFrame([("12.5",), ("12.5\n",), (" 12.5 ",)], "v string").select(parse_amount(F.col("v")).cast("string").alias("v"))
    assert [r.v for r in amounts.collect()] == ["12.50", None, "12.50"]
    zones = ["UTC", "America/New_York", "PST", "+05:00", "GMT+3", "Mars/Olympus"]
    times = spark.createDataFrame([("2026-01-01T00:00:00", z) for z in zones], "t string, z string")
    assert [r.t is not None for r in times.select(event_time_utc(F.col("t"), F.col("z")).alias("t")).collect()] == [True, True, False, False, False, False]


def test_api_pages_start_at_one(spark):
    body = '{"page": 1, "data": [{"customer_id": "c"}], "has_more": true}'
    pages = spark.createDataFrame([("f", 0, None, body), ("f", 1, None, body)], "feed string, page int, fetched_at timestamp, body string")
    assert [r.page for r in flatten_pages(pages).collect()] == [1]
