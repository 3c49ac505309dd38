"""Lake tables stored as partitioned Parquet folders under one root.

Tables are plain Parquet: appends add files, schema evolution is by
addition (readers merge schemas, older files read NULL for new columns),
and keyed tables are replaced by writing a new version to a fresh folder.
There is no transaction log: a single writer per table is assumed, and a
failed write leaves the previous version untouched because a new version is
never written over the old one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyforge.sinks.schema_file import declare, declared


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the shared folder for lake tables and lineage cuts.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Only when it is unset *and* Spark runs in local mode, where every
    executor thread shares the machine, a fresh temporary folder is set; on
    a cluster an unset directory is an error, because a machine-local folder
    would not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tallyforge-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_root(spark: SparkSession, name: str = "lake") -> str:
    """A fresh folder for one job's tables under the session's checkpoint directory."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tallyforge-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder beside the session's checkpoints and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several consumers share one computation. A cached table would be computed again
    after each write to a folder that it was read from.
    """
    path = shared_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Gather rows of each output partition into few files (AQE splits oversized ones)."""
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


@dataclass
class Lake:
    """Table locations under ``root`` and the read/write conventions for them."""

    spark: SparkSession
    root: str
    partitions: dict[str, Sequence[str]] = field(default_factory=dict)
    versions: dict[str, int] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lake") -> "Lake":
        return cls(spark, shared_root(spark, name))

    def path(self, table: str) -> str:
        version = self.versions.get(table)
        suffix = f"/v{version:05d}" if version is not None else ""
        return f"{self.root}/{table}{suffix}"

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath))

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Append rows; new columns are simply written, old files read NULL for them."""
        self.partitions[table] = tuple(partition_by)
        _balanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(self.path(table))
        declare(self.spark, self.path(table), df.schema, partition_by)

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
        """Write a complete new version of a keyed table to a fresh folder and switch to it.

        The old version stays in place until the caller discards the lake, so
        a failure mid-write never leaves a half-replaced table. Without
        ``gather`` every task writes its own files: rows that come from a
        shuffle needn't be shuffled again.
        """
        self.partitions[table] = tuple(partition_by)
        self.versions[table] = self.versions.get(table, -1) + 1
        (_balanced(df, partition_by) if gather else df).write.mode("errorifexists").partitionBy(*partition_by).parquet(self.path(table))
        declare(self.spark, self.path(table), df.schema, partition_by)

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema; partition columns keep their text values."""
        path = self.path(table)
        schema = declared(self.spark, path)
        if schema:
            return self.spark.read.schema(schema).parquet(path)
        parts = self.partitions.get(table, ())
        reader = self.spark.read.option("mergeSchema", "true")
        if not parts:
            return reader.parquet(path)
        inferred = reader.parquet(path).schema
        fixed = T.StructType(
            [T.StructField(f.name, T.StringType(), True) if f.name in parts else f for f in inferred.fields]
        )
        return self.spark.read.schema(fixed).option("mergeSchema", "true").parquet(path)
