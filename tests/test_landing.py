"""Every message is given the landed file that holds its line."""

from __future__ import annotations

from tallyforge.plans import bronze


def test_ingest_metadata_names_the_run_folder(spark, data_dir):
    rows = bronze.ingest_metadata(spark, data_dir).collect()
    assert len({r.msg_offset for r in rows}) == len(rows) > 0
    assert all(f"/ingest_date={r.bronze_ingest_date}/run_id={r.run_id}/" in r.source_file for r in rows)
