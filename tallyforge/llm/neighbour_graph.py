"""Approximate nearest neighbours by cosine: a neighbour graph built by NN-descent, searched greedily.

Neighbours of a common neighbour are likely neighbours themselves. Each turn joins every vector's
neighbours with their vectors, compares them among each other and keeps each one's nearest. The first
graph comes from small blocks of vectors that random projections put close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.llm.staging import group_starts, list_column, positioned, stored, streamed_chunks
from tallyforge.llm.vectors import embeddings, usable_vectors

BEST = 5
QUERY_EVERY = 50
#: Neighbours kept for each vector.
NEIGHBOURS = 40
#: Random orders that the first graph comes from, and the vectors compared in each of their blocks.
ORDERS = 8
BLOCK = 2048
SIGNS = 8
#: Neighbours of one vector that are compared at once; more are split at random, anew in each turn.
MEETING = 96
#: The graph is ready when a turn replaces less than this part of it.
SETTLED = 0.03
TURNS = 8
#: Nearest vectors known to a query while it walks the graph. They double until the walk finds ``RECALL`` of the true neighbours of ``TRIED``
#: queries, measured on the table itself.
BEAM = 16
LARGEST_BEAM = 1024
RECALL = 0.95
TRIED = 200

_EDGES = "node long, near long, cosine float"


def _blocks(units: DataFrame, seed: int) -> DataFrame:
    """Each vector once per random order, with a key that puts vectors of like direction side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.array([len(v.as_py()) for v in batch.column(1)])
            for width in np.unique(sizes):
                rows = np.flatnonzero(sizes == width)
                part = batch.take(pa.array(rows))
                matrix = _decoded(part.column(1), int(width))
                for order in range(ORDERS):
                    planes = np.random.default_rng((seed, order, int(width))).standard_normal((int(width), SIGNS + 1))
                    along = matrix @ planes
                    sign = (along[:, :SIGNS] > 0) @ (1 << np.arange(SIGNS))
                    gray = sign ^ (sign >> 1)
                    key = np.full(len(rows), order, dtype=np.int32), np.full(len(rows), width, dtype=np.int32), gray.astype(np.int32), along[:, SIGNS]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, key), *part.columns], ["turn", "width", "sign", "along", "vec_id", "unit"])

    return units.mapInArrow(run, "turn int, width int, sign int, along double, vec_id long, unit binary")


def _decoded(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors from their 8-bit components."""
    matrix = np.frombuffer(b"".join(column.to_pylist()), dtype=np.int8).reshape(-1, width).astype(np.float32)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1), 1e-9)[:, None]


def _encoded(vectors: DataFrame) -> DataFrame:
    """Vectors as 8-bit components: enough to build the graph at an eighth of the size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch.column(1):
                x = np.asarray(vector.as_py(), dtype=np.float64)
                units.append(np.rint(x * (127 / np.abs(x).max())).astype(np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["vec_id", "unit"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, unit binary")


def _edges(node: np.ndarray, near: np.ndarray, cosine: np.ndarray, neighbours: int) -> Iterator[pa.RecordBatch]:
    """The nearest ``neighbours`` of each node among the given pairs; equal cosines in an order of their own for each node."""
    order = np.lexsort((near, node))
    node, near, cosine = node[order], near[order], cosine[order]
    once = np.ones(len(node), dtype=bool)
    once[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
    node, near, cosine = node[once], near[once], cosine[once]
    order = np.lexsort(((near ^ node) * 0x9E3779B1 & 0xFFFFFFFF, -cosine, node))
    node, near, cosine = node[order], near[order], cosine[order]
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else np.empty(0, dtype=int)
    rank = np.arange(len(node)) - np.repeat(starts, np.diff(np.r_[starts, len(node)]))
    keep = rank < neighbours
    yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(near[keep]), pa.array(cosine[keep].astype(np.float32))], ["node", "near", "cosine"])


def _compared(keys: list[str], neighbours: int):
    """Compare the vectors of each group with each other; pairs that don't beat a vector's known neighbours stay out."""

    def each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = [*group_starts(rows, keys).tolist(), rows.num_rows]
        ids, least = rows.column("vec_id").to_numpy(), rows.column("least").to_numpy()
        units = rows.column("unit")
        found: list[tuple[np.ndarray, ...]] = []
        held = 0
        for start, end in zip(starts, starts[1:]):
            if end - start < 2:
                continue
            part = units.slice(start, end - start)
            own, matrix = ids[start:end], _decoded(part, len(part[0].as_py()))
            cosine = matrix @ matrix.T
            cosine[own[:, None] == own[None, :]] = -2
            if end - start > neighbours + 1:
                enough = np.partition(cosine, end - start - neighbours, axis=1)[:, end - start - neighbours]
                better = cosine >= np.maximum(enough, least[start:end])[:, None]
            else:
                better = cosine > np.maximum(least[start:end], -1.5)[:, None]
            better &= cosine > -1.5
            i, j = np.nonzero(better)
            found.append((own[i], own[j], cosine[i, j]))
            held += len(i)
            if held > 500_000:
                yield from _edges(*map(np.concatenate, zip(*found)), neighbours)
                found, held = [], 0
        if found:
            yield from _edges(*map(np.concatenate, zip(*found)), neighbours)

    return each


def _nearest(pairs: DataFrame, neighbours: int) -> DataFrame:
    def each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from _edges(*(rows.column(c).to_numpy() for c in ("node", "near", "cosine")), neighbours)

    return streamed_chunks(pairs, ["node"], each, _EDGES)


def neighbour_graph(vectors: DataFrame, neighbours: int = NEIGHBOURS, seed: int = 11) -> DataFrame:
    """Edges ``node, near, cosine`` from each vector (``vec_id, vector``, non-zero) to about its nearest ``neighbours``."""
    units = stored(_encoded(vectors), "units")
    near = positioned(_blocks(units, seed), ["turn", "width", "sign", "along", "vec_id"])
    near = near.select("turn", "width", F.floor(F.col("position") / BLOCK).alias("block"), "vec_id", "unit", F.lit(-2.0).cast("float").alias("least"))
    blocks = ["turn", "width", "block"]
    graph = stored(_nearest(streamed_chunks(near, blocks, _compared(blocks, neighbours), _EDGES), neighbours), "graph")
    size = graph.count()
    for turn in range(TURNS):
        meetings = graph.select(F.col("node").alias("middle"), F.col("near").alias("vec_id")).union(graph.select("near", "node"))
        crowds = meetings.groupBy("middle").agg(F.ceil(F.count("*") / MEETING).alias("crowds"))
        worst = graph.groupBy(F.col("node").alias("vec_id")).agg(
            F.when(F.count("*") >= neighbours, F.min("cosine")).otherwise(F.lit(-2.0)).cast("float").alias("least")
        )
        joined = (
            meetings.join(crowds, "middle")
            .select("middle", F.pmod(F.xxhash64("vec_id", F.lit(turn)), "crowds").alias("crowd"), "vec_id")
            .join(units.join(worst, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(-2.0).cast("float"))), "vec_id")
        )
        groups = ["middle", "crowd"]
        pairs = streamed_chunks(joined, groups, _compared(groups, neighbours), _EDGES)
        after = stored(_nearest(graph.union(pairs), neighbours), "graph")
        fresh = after.join(graph, ["node", "near"], "left_anti").count()
        graph = after
        if fresh <= SETTLED * size:
            break
    return graph


def _cosines(pairs: DataFrame) -> DataFrame:
    """Exact cosines of ``asked`` and ``vector`` in doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            (a, sizes), (b, _) = list_column(rows, "asked"), list_column(rows, "vector")
            if not len(sizes):
                continue
            starts = np.cumsum(sizes) - sizes
            total = lambda x: np.add.reduceat(x, starts)
            score = total(a * b) / (np.sqrt(total(a * a)) * np.sqrt(total(b * b)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["query_id", "vec_id", "score"])

    return pairs.select("query_id", "vec_id", "asked", "vector").mapInArrow(run, "query_id long, vec_id long, score double")


def _truly_nearest(asked: DataFrame, vectors: DataFrame, best: int) -> DataFrame:
    """``query_id``, how many nearest others it has and the ``least`` cosine of them, by comparing a few queries with every vector."""
    rows = asked.collect()
    ids = np.array([r["query_id"] for r in rows], dtype=np.int64)
    units = [np.array(r["asked"]) / np.linalg.norm(r["asked"]) for r in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = list_column(pa.Table.from_batches([batch]), "vector")
            ends, own = np.cumsum(sizes), batch.column("vec_id").to_numpy()
            for width in np.unique(sizes):
                part = np.flatnonzero(sizes == width)
                queries = np.flatnonzero([len(u) == width for u in units])
                if not len(queries):
                    continue
                matrix = values[(ends[part] - width)[:, None] + np.arange(width)]
                cosine = np.stack([units[q] for q in queries]) @ (matrix / np.linalg.norm(matrix, axis=1)[:, None]).T
                cosine[ids[queries][:, None] == own[part][None, :]] = -2
                top = np.argsort(-cosine, axis=1, kind="stable")[:, :best]
                found = pa.array(np.repeat(ids[queries], top.shape[1])), pa.array(own[part][top].ravel()), pa.array(np.take_along_axis(cosine, top, 1).ravel())
                yield pa.RecordBatch.from_arrays(list(found), ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = vectors.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score double").filter("score > -2")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))


def _walked(asked: DataFrame, vectors: DataFrame, roads: DataFrame, beam: int, best: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest others that each query meets on its way through the graph."""
    known = asked.select("query_id", F.col("query_id").alias("vec_id"), F.lit(2.0).alias("score"), F.lit(False).alias("visited"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    while True:
        seen = known.select("query_id", "vec_id")
        met = known.filter(~F.col("visited")).join(roads, F.col("vec_id") == F.col("node")).select("query_id", F.col("near").alias("vec_id")).distinct()
        fresh = met.join(seen, ["query_id", "vec_id"], "left_anti").join(vectors, "vec_id").join(asked, "query_id")
        pool = known.withColumn("visited", F.lit(True)).union(_cosines(fresh).withColumn("visited", F.lit(False)))
        known = stored(pool.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= beam + 1).drop("rank"), "beam")
        if known.filter(~F.col("visited")).isEmpty():
            break
    others = known.filter("query_id <> vec_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return others.select("query_id", "rank", "vec_id", "score")


def sufficient_beam(asked: DataFrame, vectors: DataFrame, roads: DataFrame, best: int, recall: float) -> int:
    """The smallest beam, doubled from ``BEAM``, that finds ``recall`` of the true neighbours of ``TRIED`` queries; at most ``LARGEST_BEAM``."""
    tried = stored(asked.orderBy(F.xxhash64("query_id"), "query_id").limit(TRIED), "tried-queries")
    truth = stored(_truly_nearest(tried, vectors, best), "true-neighbours")
    wanted, beam = truth.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], BEAM
    while beam < LARGEST_BEAM:
        found = _walked(tried, vectors, roads, beam, best).join(truth, "query_id").filter(F.col("score") >= F.col("least") - 1e-9)
        if found.count() >= recall * wanted:
            break
        beam *= 2
    return beam


def nearest_neighbours(df: DataFrame, query_every: int = QUERY_EVERY, best: int = BEST, recall: float = RECALL) -> DataFrame:
    """For each vector whose id ``query_every`` divides, about its ``best`` nearest others by cosine.

    A query starts at its own place in the graph and keeps looking at the neighbours of the nearest vectors it
    knows until none of them is new; how many it keeps in sight follows from ``recall``, measured on some of the queries.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller vec_id.
    Vectors that are null, empty, zero or hold null or non-finite components take no part, and vectors meet only
    those of their own dimension. Of rows that repeat an id the smallest vector counts. Other columns are not read.
    """
    vectors = stored(usable_vectors(df).filter(F.exists("vector", lambda x: x != 0)), "vectors")
    graph = neighbour_graph(vectors)
    roads = stored(graph.select("node", "near").union(graph.select("near", "node")).distinct(), "roads")
    asked = vectors.filter(F.col("vec_id") % query_every == 0).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    return _walked(asked, vectors, roads, sufficient_beam(asked, vectors, roads, best, recall), best)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one, over the whole table."""
    return nearest_neighbours(embeddings(spark, data_dir))
