"""Reading the lake's landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The read is lazy: filters and projections applied later are pushed into
    the Parquet scan by Catalyst.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
