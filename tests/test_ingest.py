"""JSON-lines ingestion checked against Python's own JSON decoder on the sf0.01 messages."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tallyforge import presets
from tallyforge.plans import bronze
from tallyforge.plans.silver import CANONICAL_COLUMNS, STANDARDIZED_SQL
from tallyforge.sources.json_lines import CONTRACT_ORDER, CONTRACT_REQUIRED
from tests.compare import assert_same_rows


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v)


def _decode(value):
    text = (value or "").strip(" ")
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.fixture(scope="module")
def messages(data_dir):
    return pq.read_table(f"{data_dir}/txn_messages.parquet").to_pylist()


def test_json_ingest_matches_python_decoder(spark, data_dir, messages):
    rows = {r.msg_offset: r.asDict() for r in bronze.json_ingest(spark, data_dir).collect()}
    assert len(rows) == len(messages)
    seen_fields = set()
    for m in messages:
        got = rows[m["msg_offset"]]
        obj = _decode(m["value"])
        if obj is None:
            assert got["_corrupt_record"] == m["value"]
            assert all(v is None for k, v in got.items() if k not in ("msg_offset", "_corrupt_record"))
            continue
        seen_fields |= set(obj)
        assert got["_corrupt_record"] is None
        for k in got:
            if k in ("msg_offset", "_corrupt_record", "geo"):
                continue
            assert got[k] == _as_text(obj.get(k)), (m["msg_offset"], k)
    assert seen_fields <= set(rows[messages[0]["msg_offset"]])


def test_corrupt_split_is_exactly_the_non_objects(spark, data_dir, messages):
    bad = {r.msg_offset: r.raw_record for r in bronze.corrupt_split(spark, data_dir).collect()}
    expected = {m["msg_offset"]: m["value"] for m in messages if _decode(m["value"]) is None}
    assert bad == expected
    assert len(expected) > 0


def test_contract_decode(spark, data_dir, messages):
    rows = {r.msg_offset: r.asDict() for r in bronze.contract_decode(spark, data_dir).collect()}
    for m in messages:
        got = rows[m["msg_offset"]]
        obj = _decode(m["value"])
        if obj is None:
            assert got["is_object"] is False and got["missing_required"] is None
            continue
        assert got["is_object"] is True
        assert got["missing_required"] == [f for f in CONTRACT_REQUIRED if obj.get(f) is None]
        for f in CONTRACT_ORDER:
            if f == "risk_score":
                raw = obj.get(f)
                try:
                    want = None if raw is None or isinstance(raw, bool) else float(raw)
                except (TypeError, ValueError):
                    want = None
                assert got[f] == want, (m["msg_offset"], raw)
            else:
                assert got[f] == _as_text(obj.get(f))


def test_schema_drift_reports_first_run_of_each_new_field(spark, data_dir, messages):
    known = set(pq.read_schema(f"{data_dir}/txn_bronze.parquet").names)
    expected = {}
    for m in sorted(messages, key=lambda m: m["run_id"]):
        obj = _decode(m["value"])
        if obj is None:
            continue
        for k in obj:
            if k in known:
                continue
            run, count = expected.get(k, (m["run_id"], 0))
            if run == m["run_id"]:
                expected[k] = (run, count + 1)
    got = {r.field_name: (r.run_id, r.row_count) for r in bronze.schema_drift(spark, data_dir).collect()}
    assert got == expected


def test_bronze_load_writes_every_object_once_with_its_landed_file(spark, data_dir, messages):
    rows = bronze.bronze_load(spark, data_dir).collect()
    objects = {m["msg_offset"]: m for m in messages if _decode(m["value"]) is not None}
    assert sorted(r.source_offset for r in rows) == sorted(objects)
    for r in rows:
        m = objects[r.source_offset]
        assert r.run_id == m["run_id"] and r.bronze_ingest_date == m["ingest_date"]
        assert f"ingest_date={m['ingest_date']}/run_id={m['run_id']}/" in r.source_file
        assert r.transaction_id == _as_text(_decode(m["value"]).get("transaction_id"))
    assert len({r.bronze_ingested_at_utc for r in rows}) == 1


def test_append_evolve_keeps_old_rows_and_adds_columns(spark, data_dir, messages):
    old = pq.read_table(f"{data_dir}/txn_bronze.parquet")
    out = bronze.append_evolve(spark, data_dir)
    n_objects = sum(1 for m in messages if _decode(m["value"]) is not None)
    assert out.count() == old.num_rows + n_objects
    assert dict(out.dtypes)["risk_score"] == "double"
    assert "device_fingerprint" in out.columns
    assert out.where("source_file like 'file:///lake/%' and device_fingerprint is not null").count() == 0


def test_load_metrics_per_run(spark, data_dir, messages):
    rows = bronze.load_metrics(spark, data_dir).where("layer = 'bronze'").collect()
    written = {r.run_id: r for r in rows if r.metric_name == "rows_written"}
    quarantined = {r.run_id: r.metric_value for r in rows if r.metric_name == "quarantined_rows"}
    runs = {m["run_id"] for m in messages}
    assert set(written) == runs
    for run in runs:
        mine = [m for m in messages if m["run_id"] == run]
        good = sum(1 for m in mine if _decode(m["value"]) is not None)
        assert written[run].metric_value == good
        assert quarantined.get(run, 0) == len(mine) - good
        assert set(written[run].dimensions) == {"new_columns"}
    assert all(v > 0 for v in quarantined.values())


def test_quarantine_aging(spark, duck, data_dir, messages):
    from tests.compare import assert_same_rows

    out = bronze.quarantine_aging(spark, data_dir)
    assert_same_rows(out.where("layer = 'silver'"), duck.execute(bronze.QUARANTINE_AGING_SILVER_SQL).fetchall())
    bad = [m for m in messages if _decode(m["value"]) is None]
    got = out.where("layer = 'bronze'").collect()
    assert sum(r.row_count for r in got) == len(bad)
    assert min(r.oldest_ingest_date for r in got) == min(m["ingest_date"] for m in bad)


def test_conformed_messages_have_every_canonical_column(spark):
    # Made-up messages: an absent field reads NULL, an extra one is kept, a line that is no object is left out.
    values = ['{"transaction_id": "t", "amount": 5, "extra": true}', "PING", '{"transaction_id": null}']
    messages = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    rows = {r.msg_offset: r.asDict() for r in bronze.conformed_messages(messages).collect()}
    assert set(rows) == {0, 2} and list(rows[0]) == ["msg_offset", *CANONICAL_COLUMNS, "extra"]
    assert {k: v for k, v in rows[0].items() if v is not None} == {"msg_offset": 0, "transaction_id": "t", "amount": "5", "extra": "true"}
    assert {k for k, v in rows[2].items() if v is not None} == {"msg_offset"}


def test_quarantine_summary_counts_every_reject(spark, duck, data_dir):
    got = {(r.layer, r.run_id, r.quarantine_reason): r.row_count for r in bronze.quarantine_summary(spark, data_dir).collect()}
    want = {}
    for run, value in duck.execute("SELECT run_id, value FROM txn_messages").fetchall():
        try:
            readable = isinstance(json.loads(value), dict)
        except ValueError:
            readable = False
        if not readable:
            want["bronze", run, "invalid_payload"] = want.get(("bronze", run, "invalid_payload"), 0) + 1
    silver = f"SELECT run_id, quarantine_reason, count(*) FROM ({STANDARDIZED_SQL}) s WHERE quarantine_reason IS NOT NULL GROUP BY ALL"
    want.update({("silver", run, reason): n for run, reason, n in duck.execute(silver).fetchall()})
    assert got == want


def test_quality_metrics_agree_with_the_suites(spark, small_dir):
    from tallyforge.plans import quality

    rules = quality.dq_suite(spark, small_dir).collect()
    got = {r.layer: (r.run_id, r.passed, r.result_count) for r in quality.dq_metrics(spark, small_dir).collect()}
    assert got == {s: ("manual", all(r.passed for r in rules if r.suite == s), sum(r.suite == s for r in rules)) for s in {r.suite for r in rules}}
