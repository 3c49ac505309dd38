"""Exact search for the largest inner products, with candidates grouped by length.

Vectors of similar length share a bucket. A query's tenth-best score so far, divided by its own length and
the bucket's largest length, is the least cosine that can still enter its result there. Buckets that ask for a
cosine over 1 are skipped; in the others either lengths or single coordinates rule candidates out, and the
remaining products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.llm.staging import list_column, positioned, stored, streamed_groups
from tallyforge.llm.vectors import embeddings, usable_vectors

SCALE = 1024
BEST = 10
QUERY_EVERY = 100
#: Vectors of a bucket, and queries that meet a bucket in one task.
BUCKET = 16384
QUERIES = 4096
#: From this local cosine on, coordinates rule out more than lengths do.
COORDINATES_FROM = 0.7
FOCUS = 3
#: Queries multiplied at a time: bounds the score matrix to 256 x BUCKET.
AT_ONCE = 256
_SLACK = 1e-9


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles while every partial sum fits their 53 bits, else in 64-bit integers."""
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if bound < 2**53:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _candidates(query: np.ndarray, length: float, cosine: float, directions: np.ndarray) -> np.ndarray:
    """Vectors whose coordinates allow a cosine of at least ``cosine`` with the query, judged on its largest coordinates."""
    unit = query / length
    keep = np.ones(len(directions), dtype=bool)
    for f in np.argsort(-np.abs(unit))[:FOCUS]:
        spread = np.sqrt(max(0.0, (1 - unit[f] ** 2) * (1 - cosine**2))) + _SLACK
        middle = unit[f] * cosine
        low = -1.0 if unit[f] - spread <= -1 else middle - spread
        high = middle + spread
        if unit[f] >= cosine:
            high = 1.0  # the query itself lies in the range, up to the pole
        if unit[f] <= -cosine:
            low = -1.0
        keep &= (directions[:, f] >= low - _SLACK) & (directions[:, f] <= high + _SLACK)
    return np.flatnonzero(keep)


def _search(best: int):
    def each(key: tuple, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        values, sizes = list_column(rows, "vector")
        matrix = values.reshape(len(sizes), -1).astype(np.float64)
        ids, lengths = rows.column("vec_id").to_numpy(), rows.column("length").to_numpy()
        least = rows.column("least").to_numpy()
        asks = rows.column("is_query").to_numpy()
        order = np.argsort(-lengths[~asks], kind="stable")
        vectors, vector_ids, vector_lengths = matrix[~asks][order], ids[~asks][order], lengths[~asks][order]
        if not len(vectors) or not asks.any():
            return
        queries, query_ids, query_lengths, least = matrix[asks], ids[asks], lengths[asks], least[asks]
        longest = vector_lengths[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(query_lengths * longest > 0, least / (query_lengths * longest), -np.inf)
            reach = np.where(query_lengths > 0, least / query_lengths, -np.inf)  # shorter vectors can't reach the score
        directions = vectors / np.maximum(vector_lengths, 1e-300)[:, None]
        by_length = np.flatnonzero(cosine < COORDINATES_FROM)
        by_length = by_length[np.argsort(reach[by_length], kind="stable")]
        for first in range(0, len(by_length), AT_ONCE):
            part = by_length[first : first + AT_ONCE]
            prefix = int(np.searchsorted(-vector_lengths, -(reach[part[0]] * (1 - _SLACK)) if np.isfinite(reach[part[0]]) else np.inf, "right"))
            scores = _products(queries[part], vectors[:prefix])
            for q, row in zip(part, scores):
                yield from _top(query_ids[q], vector_ids[:prefix], row, best)
        for q in np.flatnonzero(cosine >= COORDINATES_FROM):
            if cosine[q] <= 1 + _SLACK:
                near = _candidates(queries[q], query_lengths[q], min(1.0, cosine[q]), directions)
                yield from _top(query_ids[q], vector_ids[near], _products(queries[q : q + 1], vectors[near])[0], best)

    return each


def _top(query: int, ids: np.ndarray, scores: np.ndarray, best: int) -> Iterator[pa.RecordBatch]:
    other = ids != query
    ids, scores = ids[other], scores[other]
    if len(ids) > best:
        enough = scores >= np.partition(scores, len(scores) - best)[len(scores) - best]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:best]
    if len(order):
        columns = [np.full(len(order), query), ids[order], scores[order].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def largest_products(df: DataFrame, query_every: int = QUERY_EVERY, best: int = BEST, scale: int = SCALE) -> DataFrame:
    """For each vector whose id ``query_every`` divides, the ``best`` other vectors with the largest integer inner products.

    Components count as ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score``, ties to the smaller
    vec_id; all candidates if there are fewer. Vectors that are null, empty or hold null or non-finite components
    take no part, and vectors meet only those of their own dimension. Of rows that repeat an id the smallest
    vector counts. Other columns are not read.
    """
    whole = usable_vectors(df).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    whole = whole.withColumn("width", F.size("vector")).withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    )
    placed = positioned(whole.withColumn("shorter", -F.col("length")), ["width", "shorter", "vec_id"])
    placed = placed.withColumn("bucket", F.floor(F.col("position") / BUCKET)).drop("shorter", "position")
    buckets = placed.groupBy("width", "bucket").agg(F.max("length").alias("longest"))
    queries = placed.filter(F.col("vec_id") % query_every == 0).drop("bucket")
    crowd = F.lit(max(1, -(-queries.count() // QUERIES)))
    queries = queries.withColumn("crowd", F.pmod(F.xxhash64("vec_id"), crowd))
    first = buckets.groupBy("width").agg(F.min("bucket").alias("bucket"))
    schema = "query_id long, vec_id long, score long"

    def search(asked: DataFrame) -> DataFrame:
        meets = asked.select("width", "bucket", "crowd").distinct()
        columns = ["width", "bucket", "crowd", "vec_id", "length", "vector"]
        stands = placed.join(meets, ["width", "bucket"]).select(*columns, F.lit(0.0).alias("least"), F.lit(False).alias("is_query"))
        asks = asked.select(*columns, "least", F.lit(True).alias("is_query"))
        return streamed_groups(stands.union(asks), ["width", "bucket", "crowd"], _search(best), schema)

    start = stored(search(queries.join(first, "width").withColumn("least", F.lit(float("-inf")))), "longest-bucket")
    least = _ranked(start, best).filter(F.col("rank") == best).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    rest = (
        queries.join(least, "vec_id", "left")
        .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        .join(buckets.join(first, ["width", "bucket"], "left_anti"), "width")
        .filter(F.col("least") <= F.col("length") * F.col("longest") * (1 + _SLACK))
    )
    return _ranked(start.union(search(rest)), best).select("query_id", "rank", "vec_id", "score")


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest integer inner products for every hundredth embedding, against the whole table."""
    return largest_products(embeddings(spark, data_dir))
