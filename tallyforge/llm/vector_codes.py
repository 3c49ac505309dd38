"""Compressing vectors to short codes: each part of a vector is named by its nearest codebook entry.

The codebooks come from rounds of k-means in whole numbers, so results are exact and the same on any cluster. Every part remembers by how
much its entry was nearer than any other, and in which round that was measured. All earlier codebooks are kept, so a later round knows how
far the entries have really moved since then; that net way is never longer than the sum of their steps. Only parts whose lead could be
used up are compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyforge.llm.staging import list_column, stored
from tallyforge.llm.vectors import common_width, embeddings, finite, within

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Components from this size on take no part: squared distances of up to 512 of them would not fit a long.
LARGEST = 16384.0

#: Share by which a lead must exceed the entries' ways, so that rounding never spares a needed comparison.
_SLACK = 1e-5


def _leads(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``x``, and by how much it is nearer than the second nearest."""
    away = x[:, None, :] - book[None, :, :]
    squares = np.einsum("ijk,ijk->ij", away, away)
    nearest = squares.argmin(axis=1)
    if len(book) == 1:
        return nearest, np.full(len(x), np.inf)
    first, second = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(float)).T
    return nearest, second - first


def _ways(history: Sequence[np.ndarray]) -> np.ndarray:
    """For each earlier round, part and entry: the lead that its parts can have lost since, at most.

    That is the net way of the entry itself and the longest net way of any other.
    """
    now = history[-1]
    net = np.sqrt(((np.array(history, dtype=np.int64) - now) ** 2).sum(axis=3).astype(float))
    if net.shape[2] == 1:
        return net
    top = np.sort(net, axis=2)[:, :, -2:]
    return net + np.where(net == top[:, :, 1:], top[:, :, :1], top[:, :, 1:])


def _assigned(rows: DataFrame, history: Sequence[np.ndarray], carried: Sequence[T.StructField]) -> DataFrame:
    """Every part's entry in the newest codebook, and one more row for each task with what moved between the entries.

    ``rows`` hold ``x`` as an array in the first round, and what this function returned in later ones.
    """
    turn = len(history) - 1
    parts, entries, width = history[-1].shape
    names = [f.name for f in carried]
    fields = [("x", T.BinaryType()), ("code", T.BinaryType()), ("stamp", T.BinaryType()), ("lead", T.BinaryType()), ("error", T.LongType())]
    schema = T.StructType([*carried, *(T.StructField(n, t) for n, t in fields), T.StructField("change", T.ArrayType(T.LongType()))])

    def matrix(batch: pa.RecordBatch, name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).reshape(batch.num_rows, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, ways = history[-1], _ways(history)
        change = np.zeros((parts, entries, width + 1), dtype=np.int64)
        arrow = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            if turn:
                x = matrix(batch, "x", "<i4")
                code, stamp, lead = (matrix(batch, name, kind).copy() for name, kind in (("code", "u1"), ("stamp", "u1"), ("lead", "<f4")))
            else:
                flat, sizes = list_column(pa.Table.from_batches([batch]), "x")
                x = np.zeros((n, parts * width), dtype="<i4")
                x[:, : sizes[0]] = flat.reshape(n, -1)
                code, stamp, lead = np.zeros((n, parts), "u1"), np.zeros((n, parts), "u1"), np.full((n, parts), -1, "<f4")
            cut = x.reshape(n, parts, width).astype(np.int64)
            error = np.zeros(n, dtype=np.int64)
            for p in range(parts):
                before = code[:, p].copy()
                open_ = np.flatnonzero(lead[:, p] * (1 - _SLACK) <= ways[stamp[:, p], p, before]) if turn else np.arange(n)
                code[open_, p], lead[open_, p] = _leads(cut[open_, p], book[p])
                stamp[open_, p] = turn
                error += ((cut[:, p] - book[p][code[:, p]]) ** 2).sum(axis=1)
                moved = np.flatnonzero(code[:, p] != before) if turn else open_
                own = np.c_[cut[moved, p], np.ones(len(moved), dtype=np.int64)]
                np.add.at(change[p], code[moved, p], own)
                if turn:
                    np.subtract.at(change[p], before[moved], own)
            listed = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (x, code, stamp, lead)]
            none = pa.nulls(n, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *listed, pa.array(error), none], schema.names)
            arrow = [batch.column(c).type for c in names]
        if arrow is not None and change.any():
            empty = [pa.nulls(1, t) for t in (*arrow, pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([change.ravel()], pa.list_(pa.int64()))], schema.names)

    return stored(rows.mapInArrow(run, schema), "vector-codes")


def _changes(rows: DataFrame, shape: tuple[int, int, int]) -> np.ndarray:
    """What all tasks moved, added up: as many sums as the codebooks have numbers."""
    moved = rows.filter("change IS NOT NULL").select(F.posexplode("change").alias("place", "n"))
    total = np.zeros(int(np.prod(shape)), dtype=object)
    for place, n in moved.groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)"))).collect():
        total[place] = int(n)
    return total.reshape(shape)


def vector_codes(df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, carry: Sequence[str] = ()) -> DataFrame:
    """Codes of the vectors in ``embedding``: ``vec_id``, ``code`` (two hexadecimal digits for each part), ``error`` and ``codebooks_sha256``.

    Each component x counts as floor(4096 * x), and a vector is cut into ``parts`` equal pieces. The codebook of a place starts with the
    pieces of the ``entries`` smallest vec_ids; each of ``rounds`` rounds gives every piece to its nearest entry, ties to the first, and
    moves each entry to the floor of its pieces' mean. ``error`` is a vector's squared distance from its entries in the end. The digest
    covers all final entries as decimal numbers with commas between them. ``carry`` names columns to keep beside the codes.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do those with a component of 16,384 or more
    in size or with another number of components than most. If ``parts`` doesn't divide that number, zeros fill the last piece.
    Repeated rows are coded each; fewer rows than ``entries`` give smaller codebooks.
    """
    vector = F.col("embedding").cast("array<double>")
    named = [F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)]  # numbered, so that names can't clash
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), *named, vector.alias("vector"))
    rows = rows.filter(finite("vector") & within("vector", LARGEST))
    size = common_width(rows)
    rows = rows.filter(F.size("vector") == size).withColumn("x", F.transform("vector", lambda c: F.floor(c * SCALE).cast("int"))).drop("vector")
    smallest = rows.select("vec_id", "x").orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()
    width = max(1, -(-size // parts))
    start = np.zeros((len(smallest), parts * width), dtype=np.int64)
    for place, row in enumerate(smallest):
        start[place, :size] = row["x"]
    if not smallest:
        start = np.zeros((1, parts * width), dtype=np.int64)

    history = [np.ascontiguousarray(start.reshape(-1, parts, width).transpose(1, 0, 2))]
    carried = [T.StructField(f.name, f.dataType) for f in rows.schema if f.name != "x"]
    coded = _assigned(rows, history, carried)
    total = _changes(coded, (parts, len(start), width + 1))
    for _ in range(rounds):
        counts = total[:, :, width:]
        means = total[:, :, :width] // np.where(counts == 0, 1, counts)
        history.append(np.where(counts == 0, history[-1], means).astype(np.int64))
        coded = _assigned(coded.filter("change IS NULL").drop("change", "error"), history, carried)
        total = total + _changes(coded, total.shape)
    digest = hashlib.sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    kept = [F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)]
    return coded.filter("change IS NULL").select("vec_id", F.lower(F.hex("code")).alias("code"), "error", F.lit(digest).alias("codebooks_sha256"), *kept)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, beside the error of all embeddings that share its label."""
    codes = vector_codes(embeddings(spark, data_dir), carry=["label"])
    sums = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(sums, F.col("label").eqNullSafe(F.col("group")))
    return joined.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
