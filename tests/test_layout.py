"""Layout rewrites keep every row and improve the file layout they promise."""

from __future__ import annotations

import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from tallyforge import presets
from tallyforge.operators import layout
from tallyforge.plans import maintenance


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compact_keeps_rows_and_types(spark, data_dir):
    bronze = presets.bronze_transactions(spark, data_dir)
    copy = maintenance.compact_bronze(spark, data_dir)
    assert copy.dtypes == bronze.dtypes
    _same_multiset(copy, bronze)
    files = copy.groupBy("bronze_ingest_date").agg(F.count_distinct(F.col("_metadata.file_path")).alias("n"))
    assert files.agg(F.max("n")).first()[0] <= 2


def test_zorder_narrows_file_ranges(spark, data_dir, scratch_dir):
    silver = presets.silver_transactions(spark, data_dir).select("transaction_id", "customer_id", "event_date")
    clustered = os.path.join(scratch_dir, "zorder-clustered")
    scattered = os.path.join(scratch_dir, "zorder-scattered")
    layout.zorder(silver, ["customer_id", "event_date"], 8).write.parquet(clustered)
    silver.repartition(8).write.parquet(scattered)
    _same_multiset(spark.read.parquet(clustered), silver)

    ranks = {c: i for i, c in enumerate(sorted(r.customer_id for r in silver.select("customer_id").distinct().collect()))}

    def mean_widths(path):
        rows = layout.file_ranges(spark, path, ["customer_id", "event_date"]).toPandas()
        cust = (rows["max_customer_id"].map(ranks) - rows["min_customer_id"].map(ranks)).mean()
        days = (pd.to_datetime(rows["max_event_date"]) - pd.to_datetime(rows["min_event_date"])).dt.days.mean()
        return cust, days

    c_cust, c_days = mean_widths(clustered)
    s_cust, s_days = mean_widths(scattered)
    assert c_cust < s_cust and c_days < s_days


def _bloom_columns(spark, path):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for f in glob.glob(os.path.join(path, "*.parquet")):
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(f), conf)
        )
        try:
            cols = set()
            for block in reader.getFooter().getBlocks():
                for col in block.getColumns():
                    if reader.readBloomFilter(col) is not None:
                        cols.add(col.getPath().toDotString())
            found.append(cols)
        finally:
            reader.close()
    return found


def test_bloom_filters_in_every_file_and_point_lookups(spark, data_dir, scratch_dir):
    silver = presets.silver_transactions(spark, data_dir).select("transaction_id", "account_id", "amount")
    out = os.path.join(scratch_dir, "bloom")
    layout.write_with_bloom_filters(silver, out, ["transaction_id", "account_id"], files=4)
    per_file = _bloom_columns(spark, out)
    assert per_file and all({"transaction_id", "account_id"} <= cols for cols in per_file)
    copy = spark.read.parquet(out)
    _same_multiset(copy, silver)
    some = silver.first()
    hit = copy.where(F.col("transaction_id") == some.transaction_id).collect()
    assert len(hit) == 1 and hit[0].amount == some.amount
    assert copy.where(F.col("transaction_id") == "no-such-transaction").count() == 0


def test_table_maintenance_changes_no_row(spark, data_dir):
    report = {r.table_name: r for r in maintenance.table_maintenance(spark, data_dir).collect()}
    assert set(report) == {"txn_bronze", "customer_feed", "device_events"}
    for r in report.values():
        assert r.row_count_before == r.row_count_after
        assert r.file_count_after <= 2 * r.partition_count


def test_zorder_job_records_file_ranges(spark, data_dir):
    from tallyforge.sinks.lake import Lake

    silver = presets.silver_transactions(spark, data_dir).select("transaction_id", "customer_id", "event_date")
    lake = maintenance.clustered_copy(silver, Lake.fresh(spark, "zorder-test"))
    _same_multiset(lake.read("silver_clustered"), silver)
    ranges = lake.read("file_ranges")
    assert ranges.agg(F.sum("row_count")).first()[0] == silver.count()
    assert ranges.where("min_customer_id > max_customer_id OR min_event_date > max_event_date").count() == 0


def test_range_bounds_cut_columns_evenly(spark):
    df = spark.range(40_000).select(F.col("id").alias("a"), F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("b"), F.lit(None).cast("int").alias("c"))
    bounds = layout.range_bounds(df, ["a", "b", "c"], 8)
    assert len(bounds["a"]) == 7 and all(abs(x - 5000 * (i + 1)) < 800 for i, x in enumerate(bounds["a"]))
    assert 3 <= len(bounds["b"]) <= 5 and "hot" in bounds["b"] and bounds["c"] == []


def test_bloom_filters_keep_their_rate_in_files_of_any_size(spark, scratch_dir):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    sizes = []
    for rows in (2000, 200_000):
        out = os.path.join(scratch_dir, f"bloom-{rows}")
        keys = spark.range(rows).select(F.sha1(F.col("id").cast("string")).alias("k")).coalesce(1)
        layout.write_with_bloom_filters(keys, out, ["k"])
        (file,) = glob.glob(os.path.join(out, "*.parquet"))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        )
        try:
            bloom = reader.readBloomFilter(reader.getFooter().getBlocks().get(0).getColumns().get(0))
            absent = [bloom.hash(jvm.org.apache.parquet.io.api.Binary.fromString(f"absent-{i}")) for i in range(1500)]
            assert sum(bloom.findHash(h) for h in absent) < 0.03 * len(absent)
            sizes.append(bloom.getBitsetSize())
        finally:
            reader.close()
    assert sizes[0] * 16 < sizes[1] <= 1 << 20


def test_only_partitions_with_many_small_files_are_rewritten(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "crowded"), os.path.join(scratch_dir, "crowded-copy")
    days = spark.range(600).select("id", F.when(F.col("id") < 500, "2026-01-01").otherwise("2026-01-02").alias("day"))
    for i in range(5):
        days.where((F.col("id") % 5 == i) & (F.col("day") == "2026-01-01")).coalesce(1).write.mode("append").partitionBy("day").parquet(root)
    days.where("day = '2026-01-02'").coalesce(1).write.mode("append").partitionBy("day").parquet(root)
    report = layout.compact_small_files(spark, root, out, "day").collect()
    assert [tuple(r) for r in report] == [("2026-01-01", 5, 1)]
    _same_multiset(spark.read.parquet(out).select("id"), days.where("day = '2026-01-01'").select("id"))
    assert layout.compact_small_files(spark, root, f"{out}-none", "day", least_files=9).count() == 0
