"""Reading embedding tables: one finite vector for each id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.tables import read_table


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def finite(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def usable_vectors(df: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the finite vectors; of rows that repeat an id the smallest vector stays."""
    rows = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & finite("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def common_width(vectors: DataFrame) -> int:
    """The number of components that most vectors of a ``vector`` column have, the larger one on a tie; 0 without rows."""
    widths = vectors.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    return most["width"] if most else 0


def within(vector: str | Column, size: float) -> Column:
    """Whether all components of a finite vector are smaller than ``size``, signs aside."""
    return F.forall(vector, lambda x: F.abs(x) < F.lit(size))
