"""Whitening vectors: uncorrelated components of equal variance, from exact sums of squares.

No products of two dimensions are summed. The variance of each dimension, and of the sum of each two dimensions, gives every covariance as
half of what the sum varies more than its parts. All sums are of whole numbers, centred before they are squared, so nothing is rounded
until the covariances are finished.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.staging import list_column, stored
from tallyforge.llm.vectors import common_width, embeddings, finite, within

COMPONENTS = 16
SCALE = 64
SHIFT = 1_000_000
#: Components from this size on take no part: their squares could exceed the 38 digits of the sums.
LARGEST = float(1 << 40)
#: A component counts if its variance is at least this share of the largest; less can't be told from rounding.
FLAT = 1e-11

_LONG = 1 << 62


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat, sizes = list_column(pa.Table.from_batches([batch]), "x")
    return flat.reshape(len(sizes), -1)


def _roomy(values: np.ndarray, bound: int) -> np.ndarray:
    """Whole numbers that can grow up to ``bound`` in what follows: Python's own where that doesn't fit a long."""
    return values.astype(object) if bound >= _LONG else values


def _largest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _summed(rows: DataFrame, each: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sums of ``each(x)`` over all batches: every task adds up its own before they meet, ``kind`` being their SQL type."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = each(_matrix(batch))
                part = part if kind == "double" else part.astype(object)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array(total) if kind == "double" else pa.array([Decimal(n) for n in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values], ["place", "part"])

    sums = rows.select("x").mapInArrow(run, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return [row["total"] if kind == "double" else int(row["total"]) for row in sorted(sums.collect(), key=lambda row: row["place"])]


def covariance(fit: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors ``x``: their number, the whole part of each mean, what the sums exceed it by, and the covariances."""
    n, *sums = _summed(fit, lambda x: np.r_[len(x), _roomy(x, len(x) * _largest(x)).sum(axis=0)], "decimal(38,0)")
    middle = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s % n for s in sums]

    def squares(x: np.ndarray) -> np.ndarray:
        x = x - middle
        x = _roomy(x, 4 * len(x) * _largest(x) ** 2)
        pairs = [((x[:, i : i + 1] + x[:, i + 1 :]) ** 2).sum(axis=0) for i in range(width)]
        return np.concatenate([(x**2).sum(axis=0), *pairs])

    total = _summed(fit, squares, "decimal(38,0)")
    # n * n times the variances; the means' fractions, left out before squaring, are taken into account exactly.
    alone = [n * total[i] - rest[i] ** 2 for i in range(width)]
    matrix = np.diag([v / (n * n) for v in alone])
    place = width
    for i in range(width):
        for j in range(i + 1, width):
            both = n * total[place] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - alone[i] - alone[j]) / (2 * n * n)
            place += 1
    return n, middle, np.array(rest, dtype=np.int64), matrix


def whitened_vectors(df: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The vectors in ``embedding`` along the axes on which they vary most, each axis scaled to a variance of 1.

    A component c counts as the whole number x = floor(64 * c) + 1000000. Means and covariances come from the distinct vectors x, so copies
    don't weigh. Returns a row for each vector and each of up to ``components`` axes, numbered from 1 by falling variance:
    ``vec_id, component, n`` (distinct vectors), ``deviation`` (the squared length of n * x minus the sum of all x; null if no long holds
    it), ``whitened`` (the vector's place on the axis), ``explained`` (the axis' share of the whole variance) and ``identity_error`` (how far
    the covariances of all ``whitened``, measured again, are from those of uncorrelated components at most).

    Vectors that are null, empty or hold null or non-finite components take no part, nor do those with a component of 2**40 or more in size or
    with another number of components than most. Axes without variance are left out: equal vectors alone give no rows. Repeated rows
    are returned each; other columns are not read.
    """
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(finite("vector") & within("vector", LARGEST))
    width = common_width(rows)
    rows = rows.filter(F.size("vector") == width).select("vec_id", F.transform("vector", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return df.sparkSession.createDataFrame([], schema)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, middle, rest, matrix = covariance(fit, width)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1], axes[:, ::-1]
    count = int((values[:components] > FLAT * values[0]).sum()) if values[0] > 0 else 0
    if not count:
        return df.sparkSession.createDataFrame([], schema)
    scaled = axes[:, :count] / np.sqrt(values[:count])

    def placed(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - rest / n) @ scaled

    def products(x: np.ndarray) -> np.ndarray:
        w = placed(x)
        return np.r_[w.sum(axis=0), (w.T @ w).ravel()]

    total = np.array(_summed(fit, products, "double")) / n
    measured = total[count:].reshape(count, count) - np.outer(total[:count], total[:count])
    error = float(np.abs(measured - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            away = x - middle
            away = _roomy(away, width * (n * (_largest(away) + 1)) ** 2) * n - rest
            deviation = pa.array([d if d < 1 << 63 else None for d in (away**2).sum(axis=1).tolist()], pa.int64())
            which = pa.array(np.repeat(np.arange(batch.num_rows), count))
            component = np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)
            columns = [batch.column("vec_id").take(which), pa.array(component), deviation.take(which), pa.array(placed(x).ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    shares = F.lit((values[:count] / np.trace(matrix)).tolist())
    result = rows.mapInArrow(run, "vec_id long, component int, deviation long, whitened double")
    return result.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened along the sixteen axes on which they vary most."""
    return whitened_vectors(embeddings(spark, data_dir))
