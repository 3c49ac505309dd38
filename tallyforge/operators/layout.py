"""File layout rewrites: compaction, Z-order clustering and bloom-filtered writes.

Each rewrite goes to a new location and never touches the source files.
Only the layout changes; the rows are the same multiset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def compact(
    df: DataFrame, out_path: str, partition_by: Sequence[str], cluster_by: Sequence[str] = (), max_records_per_file: int = 5_000_000
) -> None:
    """Rewrite ``df`` partitioned by ``partition_by`` into few, large files per partition.

    ``rebalance`` on the partition columns sends each partition's rows to
    as few writers as AQE's advisory size allows (splitting an oversized
    partition, merging tiny ones), so a partition gets one or a few files
    instead of one per input task; ``maxRecordsPerFile`` caps file size.
    Each file is sorted by ``cluster_by``: the sort follows the one exchange.
    """
    rows = df.hint("rebalance", *partition_by)
    if cluster_by:
        rows = rows.sortWithinPartitions(*partition_by, *cluster_by)
    (
        rows.write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_by)
        .parquet(out_path)
    )


def partition_files(spark: SparkSession, root: str, partition_col: str) -> DataFrame:
    """Each partition of a stored table with its number of files and their mean size, from the list of files alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    name = F.url_decode(F.replace(F.regexp_extract("path", f"/{partition_col}=([^/]+)/", 1), F.lit("+"), F.lit("%2B")))
    return files.groupBy(name.alias(partition_col)).agg(F.count(F.lit(1)).alias("files"), F.avg("length").alias("mean_bytes"))


def compact_small_files(
    spark: SparkSession, root: str, out_path: str, partition_col: str, small_bytes: int = 64 << 20, least_files: int = 4
) -> DataFrame:
    """Rewrite only the partitions that have ``least_files`` or more files of less than ``small_bytes`` on average.

    The rewritten partitions go to ``out_path`` and ``root`` stays as it is. Returns each rewritten partition with its files before and after;
    a reader takes these partitions from ``out_path`` and all others from ``root``.
    """
    files = partition_files(spark, root, partition_col)
    crowded = files.where((F.col("files") >= least_files) & (F.col("mean_bytes") < small_bytes)).select(partition_col, F.col("files").alias("files_before"))
    names = [row[0] for row in crowded.select(partition_col).collect()]  # one name for each partition to rewrite
    table = spark.read.option("spark.sql.sources.partitionColumnTypeInference.enabled", "false").parquet(root)
    compact(table.where(F.col(partition_col).cast("string").isin(names)), out_path, [partition_col])
    if not names:
        return crowded.withColumn("files_after", F.lit(0).cast("long"))
    after = partition_files(spark, out_path, partition_col).select(partition_col, F.col("files").alias("files_after"))
    return crowded.join(after, partition_col)


def file_counts(spark: SparkSession, path: str, partition_col: str | None = None) -> DataFrame:
    """Number of data files (per partition when ``partition_col`` is given), from file metadata."""
    files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file_path"), *([partition_col] if partition_col else []))
    if partition_col:
        return files.groupBy(partition_col).agg(F.count_distinct("file_path").alias("file_count"))
    return files.agg(F.count_distinct("file_path").alias("file_count"))


#: Rows that range boundaries are taken from.
SAMPLED = 20_000


def range_bounds(df: DataFrame, columns: Sequence[str], buckets: int, sampled: int = SAMPLED) -> dict[str, list]:
    """Values that cut each column into up to ``buckets`` ranges of about as many rows, from one pass for all columns.

    Every task keeps its rows with the smallest random numbers, and the smallest of all are an even sample of the table. Only these
    ``sampled`` rows reach the driver, however large the table is.
    """
    rows = df.select(*columns).orderBy(F.rand(7)).limit(sampled).collect()
    bounds = {}
    for c in columns:
        values = sorted(row[c] for row in rows if row[c] is not None)
        bounds[c] = sorted({values[i * len(values) // buckets] for i in range(1, buckets)}) if values else []
    return bounds


def _range_of(column: Column, bounds: Sequence) -> Column:
    """The number of ``bounds`` that are not above ``column``, found by halving; 0 for NULL."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def interleave_bits(columns: Sequence[Column], bits: int) -> Column:
    """Z-value: bit ``b`` of column ``i`` goes to position ``b * n + (n - 1 - i)``."""
    n = len(columns)
    terms = []
    for b in range(bits):
        for i, c in enumerate(columns):
            bit = F.shiftright(c.cast("long"), b).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(bit, b * n + (n - 1 - i)))
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def zorder(df: DataFrame, columns: Sequence[str], files: int | None = None, bits: int = 6) -> DataFrame:
    """Cluster rows so that each output partition covers narrow ranges of every column.

    Each column is mapped to a balanced range bucket (``2**bits`` buckets),
    the bucket ids are bit-interleaved into a Z-value so no column
    dominates, and one exchange range-partitions and sorts the rows on it.
    Without ``files`` the output is cut by size. ``df`` is read three times, so it should be a stored table.
    """
    bounds = range_bounds(df, columns, 1 << bits)
    zvalue = interleave_bits([_range_of(F.col(c), bounds[c]) for c in columns], bits)
    ranged = df.withColumn("__zvalue", zvalue).repartitionByRange(*([files] if files else []), "__zvalue", *columns)
    return ranged.sortWithinPartitions("__zvalue", *columns).drop("__zvalue")


def file_ranges(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Per data file: row count and min/max of each column, from one scan of the copy."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)


#: Bytes of a filter for some seven million keys, more than a row group of text keys holds.
LARGEST_FILTER = 8 << 20


def write_with_bloom_filters(
    df: DataFrame, out_path: str, columns: Sequence[str], fpp: float = 0.01, files: int | None = None
) -> None:
    """Write Parquet with a bloom filter on each of ``columns`` in every file.

    Parquet writes a bloom filter only for columns that are not dictionary
    encoded, so dictionary encoding is switched off for exactly these
    columns. While a row group is written, filters of several sizes fill up
    side by side, and the smallest that keeps ``fpp`` for the keys of that
    row group is stored.
    """
    writer = df.repartition(files) if files else df
    w = writer.write.mode("errorifexists").option("parquet.bloom.filter.max.bytes", str(LARGEST_FILTER))
    w = w.option("parquet.bloom.filter.adaptive.enabled", "true")
    for c in columns:
        w = (
            w.option(f"parquet.bloom.filter.enabled#{c}", "true")
            .option(f"parquet.bloom.filter.candidates.number#{c}", "12")
            .option(f"parquet.bloom.filter.fpp#{c}", str(fpp))
            .option(f"parquet.enable.dictionary#{c}", "false")
        )
    w.parquet(out_path)
