"""Tables kept as a log of batches: idempotent, append-only, restart-safe.

Each load batch writes only its own ``batch_id=N`` partition with dynamic
partition overwrite, so retrying or replaying a batch rewrites exactly the
files of that batch and nothing else; no file is ever deleted. The current
state is a query over the log:

* a keyed table (Silver) is the newest version of each key across batches;
* a date-partitioned mart (Gold) is, for each date, the rows written by the
  last batch that recomputed that date. A date recomputed to no rows has no
  rows in that batch, so it disappears without a delete.

The log can be compacted by writing the current state as one new batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.operators.latest import latest_per_key
from tallyforge.sinks.schema_file import declare, declared

BATCH = "batch_id"


class BatchLog:
    """One table stored as ``<root>/batch_id=N/[<partition>=v/]`` Parquet folders.

    The rows of a partition are gathered into few files before a write; those of a table without partitions are dealt evenly to its tasks. Without ``gather`` every task writes its own files, which spares a
    shuffle of all rows where they come from a shuffle anyway and the partitions are few.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        partition_types: dict[str, T.DataType] | None = None,
        sort_by: Sequence[str] = (),
        gather: bool = True,
    ):
        self.spark = spark
        self.root = root
        self.partition_by = tuple(partition_by)
        self.partition_types = dict(partition_types or {})
        self.sort_by = tuple(sort_by)
        self.gather = gather

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Write (or rewrite, on retry) the rows of one batch; returns their number, counted while they are written."""
        out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        cols = [BATCH, *self.partition_by]
        gathered = out.hint("rebalance", *self.partition_by) if self.gather else out
        written = Observation()
        (
            (gathered.sortWithinPartitions(*cols, *self.sort_by) if self.sort_by else gathered)
            .observe(written, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*cols)
            .parquet(self.root)
        )
        declare(self.spark, self.root, out.schema, [c for c in self.partition_by if c not in self.partition_types])
        return written.get["rows"]

    def exists(self) -> bool:
        return self._has(self.root)

    def _has(self, folder: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath))

    def batches(self) -> list[int]:
        """The ids of the batches that have written rows."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{BATCH}=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return [int(folder.getPath().getName().split("=")[1]) for folder in found or ()]

    def has_batch(self, batch_id: int) -> bool:
        """Whether a batch has written rows; one without rows has no folder."""
        return self._has(f"{self.root}/{BATCH}={batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch; only its own folder is listed."""
        folder = f"{self.root}/{BATCH}={batch_id}"
        schema = declared(self.spark, self.root)
        if not schema or not self.has_batch(batch_id):
            return self.read().where(F.col(BATCH) == F.lit(batch_id))
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(folder)

    def read(self) -> DataFrame:
        """All batches; partition values are read as their declared types (text by default)."""
        schema = declared(self.spark, self.root)
        if schema:
            return self.spark.read.schema(schema).parquet(self.root)
        inferred = self.spark.read.option("mergeSchema", "true").parquet(self.root).schema
        fields = []
        for f in inferred.fields:
            if f.name == BATCH:
                fields.append(T.StructField(BATCH, T.LongType(), True))
            elif f.name in self.partition_by:
                fields.append(T.StructField(f.name, self.partition_types.get(f.name, T.StringType()), True))
            else:
                fields.append(f)
        return self.spark.read.schema(T.StructType(fields)).option("mergeSchema", "true").parquet(self.root)


def current_versions(log: DataFrame, keys: Sequence[str], version: Sequence[Column]) -> DataFrame:
    """The newest row per key across batches (ties go to the later batch)."""
    return latest_per_key(log, keys, [*version, F.col(BATCH)])


def current_by_date(rows: DataFrame, touched: DataFrame, date_col: str) -> DataFrame:
    """Rows of the last batch that recomputed each date.

    ``touched`` holds one row per (date, batch) recomputation. Its per-date
    maximum has one row per calendar date, a size bounded by the time span
    covered; AQE broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    latest = touched.groupBy(date_col).agg(F.max(BATCH).alias(BATCH))
    return rows.join(latest, [date_col, BATCH], "left_semi")
