"""Intermediate tables in the cluster's shared folder, streamed groups, and gapless positions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sinks.lake import stored
from tallyforge.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def positioned(df: DataFrame, keys: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` in the global order of ``keys`` with each row's gapless position from 0.

    One range exchange sorts the rows; the ordinal inside a partition is stored with them and
    the partitions' row counts, one small row each, turn it into the global position.
    """
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(ordered.withColumn(name, F.monotonically_increasing_id()), "ordered")
    counts = {r["part"]: r["n"] for r in rows.groupBy(F.shiftright(name, 33).alias("part")).agg(F.count("*").alias("n")).collect()}
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0)
    within = F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    offset = F.element_at(F.lit(np.array(offsets or [0], dtype="int64")), (F.shiftright(name, 33) + 1).cast("int"))
    return rows.withColumn(name, offset + within)


def streamed_chunks(
    df: DataFrame, keys: Sequence[str], each: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str, within: Sequence[str] = ()
) -> DataFrame:
    """Apply ``each(rows)`` to pieces of ``df`` that hold all rows of each of their keys, sorted by ``keys`` and ``within``.

    A task holds one Arrow batch and the group it ends in at a time, so the caller bounds memory by
    bounding its groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        open_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = [batch.column(batch.schema.get_field_index(k))[batch.num_rows - 1].as_py() for k in keys]
            start = int(group_starts(batch, keys)[-1])  # of the group that may go on in the next batch
            if start or ends != open_key:
                if start:
                    held.append(batch.slice(0, start))
                if held:
                    yield from each(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start))
            open_key = ends
        if held:
            yield from each(pa.Table.from_batches(held))

    return df.repartition(*keys).sortWithinPartitions(*keys, *within).mapInArrow(run, schema)


def streamed_groups(
    df: DataFrame, keys: Sequence[str], each: Callable[[tuple, pa.Table], Iterator[pa.RecordBatch]], schema: str, within: Sequence[str] = ()
) -> DataFrame:
    """Apply ``each(key, rows)`` to the rows of every key, many keys in one task."""

    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = [*group_starts(rows, keys).tolist(), rows.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield from each(tuple(rows.column(k)[start].as_py() for k in keys), rows.slice(start, end - start))

    return streamed_chunks(df, keys, run, schema, within)


def group_starts(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """First row of each run of equal ``keys``; the keys hold no nulls."""
    change = np.zeros(rows.num_rows, dtype=bool)
    change[:1] = True
    for k in keys:
        column = rows.column(k).to_numpy() if isinstance(rows, pa.Table) else rows.column(rows.schema.get_field_index(k)).to_numpy(zero_copy_only=False)
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


def list_column(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of a list column and the length of each row's list."""
    column = table.column(name).combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
