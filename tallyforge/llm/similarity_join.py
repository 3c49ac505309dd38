"""Similarity join of documents on word shingles by the chosen-path method.

Each document's shingle set is represented by MinHash tokens. A bucket is split by sampling tokens: the
members that share a sampled token go on together. Small buckets are compared pair by pair on the exact
sets, larger ones are split again, and several independent runs reach the target recall.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.shingles import WIDTH, shingle_set, signatures
from tallyforge.llm.similar_groups import components
from tallyforge.llm.staging import documents, list_column, stored, streamed_groups

SIMILARITY = 0.8
RECALL = 0.999
#: Tokens sampled in each bucket of a run.
SAMPLED = 2
#: Largest bucket that is compared at once instead of being split again.
SMALL = 256
#: Times a bucket is split; members still together then are nearly equal and are compared block by block.
DEPTH = 4
BLOCK = 1024
#: Columns of the 0/1 matrix that counts common shingles.
COLUMNS = 4096


def runs_for(recall: float, similarity: float) -> int:
    """Independent runs that find a pair of the given similarity with probability ``recall``, however deep its buckets lie."""
    survives = 1.0
    for _ in range(200):
        survives = 1 - (1 - similarity * survives) ** SAMPLED
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def _set_key(shingles: np.ndarray, text: str) -> bytes:
    return hashlib.blake2b(shingles.tobytes() if shingles.size else b"\0" + text.encode("utf-8", "replace"), digest_size=16).digest()


def _summaries(docs: DataFrame, width: int, size: int) -> DataFrame:
    """doc_id, whether it stands for a missing one, a 128-bit key equal for equal shingle sets, and the MinHash tokens (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = shingle_set(text, width)
                keys.append(_set_key(found, text))
                tokens.append(signatures(found, size).view(np.int64) if found.size else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))],
                ["doc_id", "unnamed", "set_key", "tokens"],
            )

    return docs.select("doc_id", "text", "unnamed").mapInArrow(run, "doc_id long, unnamed boolean, set_key binary, tokens array<long>")


def _buckets(tokens: DataFrame, runs: int) -> DataFrame:
    """Members of every bucket to compare: ``bucket, text_id, size``.

    Of buckets with the same members one stays.
    """
    first = [F.xxhash64(F.lit(i), F.col("tokens")[i]) for i in range(runs * SAMPLED)]
    members = tokens.select("text_id", F.explode(F.array(*first)).alias("bucket"))
    done = []
    for depth in range(1, DEPTH + 1):
        sizes = stored(
            members.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.bit_xor(F.xxhash64("text_id", F.lit(1))).alias("mark"),
                F.bit_xor(F.xxhash64("text_id", F.lit(2))).alias("mark2"),
            )
            .filter("size > 1"),
            "bucket-sizes",
        )
        ready = sizes if depth == DEPTH else sizes.filter(F.col("size") <= SMALL)
        ready = ready.groupBy("size", "mark", "mark2").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
        done.append(members.join(ready, "bucket").select("bucket", "text_id", "size"))
        large = sizes.filter(F.col("size") > SMALL).select("bucket")
        if depth == DEPTH or large.isEmpty():
            break
        own = runs * SAMPLED * depth
        pick = F.pmod(F.xxhash64("bucket", F.lit(depth)), F.lit(runs * SAMPLED)).cast("int")
        chosen = [F.lit(own) + F.pmod(pick + j, F.lit(runs * SAMPLED)) for j in range(SAMPLED)]
        split = [F.xxhash64("bucket", i, F.get("tokens", i)) for i in chosen]
        members = stored(
            members.join(large, "bucket").join(tokens, "text_id").select("text_id", F.explode(F.array(*split)).alias("bucket")), "bucket-members"
        )
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _common(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every two rows, how many of their values they share."""
    n = len(lengths)
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), lengths)
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[code]
    row, column = row[keep], column[code[keep]]
    out = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, (first, first + COLUMNS))
        matrix = np.zeros((n, int(column[hi - 1]) - first + 1), dtype=np.float32)
        matrix[row[lo:hi], column[lo:hi] - first] = 1
        out += matrix @ matrix.T
    return out


def _compare(similarity: float):
    """Links within one bucket or block pair: for each member its first linked neighbour in the group's forest, and its new links.

    A pair that meets in several buckets counts in the first of them only.
    """

    def each(key: tuple, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, left, right = key
        _, first = np.unique(rows.column("text_id").to_numpy(), return_index=True)
        rows = rows if len(first) == rows.num_rows else rows.take(first)  # repeated input rows
        ids, block = rows.column("text_id").to_numpy(), rows.column("block").to_numpy()
        if len(ids) < 2:
            return
        values, lengths = list_column(rows, "shingles")
        common = _common(values, lengths)
        linked = common >= similarity * (lengths[:, None] + lengths[None, :] - common) - 1e-4
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None, :]
        if not linked.any():
            return
        root = np.arange(len(ids))
        while True:  # smallest reachable row, by neighbours and by halving the way
            lower = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        others, counts = list_column(rows, "buckets")
        early = others < bucket
        owner = np.repeat(np.arange(len(ids)), counts)[early]
        if owner.size:
            met = _common(others[early], np.bincount(owner, minlength=len(ids)))
            linked &= met == 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(ids[root]), pa.array(linked.sum(axis=1).astype(np.int64))], ["a", "b", "links"]
        )

    return each


def _with_shingles(candidates: DataFrame, width: int) -> DataFrame:
    """Candidate texts with their shingle sets; rows that share a doc_id but not the text fall out by the set's key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):  # long texts: let a part go before the next is made
                part = batch.slice(start, 512)
                sets = [shingle_set(t.as_py(), width) for t in part.column("text")]
                own = pa.array([k.as_py() == _set_key(s, "") for k, s in zip(part.column("set_key"), sets)], pa.bool_())
                arrays = [part.column("text_id"), part.column("where"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["text_id", "where", "shingles"]).filter(own)

    schema = "text_id long, where array<struct<bucket:long,size:long>>, shingles array<long>"
    return candidates.select("text_id", "where", "set_key", "text").mapInArrow(run, schema)


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, width: int = WIDTH, recall: float = RECALL) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (smallest doc_id that links reach),
    ``links`` (other texts linked to this one, copies of a text counted once) and ``copies`` (rows with
    an equal shingle set, this one included). Null texts count as empty. Texts without words link only to
    exact copies. Repeated doc_ids keep a row each. Documents without an id are compared like others, and a class of such documents alone
    is named by a number from 2**62 on that follows from a text. Other columns of ``docs`` are not read.
    """
    given = F.col("doc_id").cast("long")
    docs = docs.select(
        F.coalesce(given, F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)).alias("doc_id"), F.col("text").cast("string"), given.isNull().alias("unnamed")
    )
    runs = runs_for(recall, similarity)
    found = stored(_summaries(docs, width, runs * SAMPLED * DEPTH), "summaries")
    texts = stored(
        found.groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("tokens").alias("tokens"))
        .withColumn("text_id", F.xxhash64("set_key")),
        "texts",
    )
    where = _buckets(texts.filter("tokens IS NOT NULL").select("text_id", "tokens"), runs)
    where = where.groupBy("text_id").agg(F.collect_list(F.struct("bucket", "size")).alias("where"))
    candidates = docs.select("doc_id", "text").join(
        texts.select("doc_id", "text_id", "set_key").join(where, "text_id"), "doc_id"
    )
    blocks = F.ceil(F.col("at.size") / F.lit(BLOCK)).cast("long")
    members = (
        _with_shingles(candidates, width)
        .withColumn("buckets", F.transform("where", lambda w: w["bucket"]))
        .withColumn("at", F.explode("where"))
        .withColumn("block", F.pmod(F.xxhash64("text_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            F.col("at.bucket").alias("bucket"),
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
            "block",
            "text_id",
            "buckets",
            "shingles",
        )
    )
    forest = stored(streamed_groups(members, ["bucket", "left", "right"], _compare(similarity), "a long, b long, links long"), "forest")
    links = forest.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    groups = components(forest.filter("a <> b")).withColumnRenamed("member", "text_id")
    linked = texts.select("text_id", "doc_id").join(groups, "text_id")
    named = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = (
        texts.select("text_id", "set_key", "doc_id", "copies")
        .join(links, "text_id", "left")
        .join(groups.join(named, "component"), "text_id", "left")
        .select("set_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies")
    )
    own = found.select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "set_key")
    return own.join(classes, "set_key").select("doc_id", "class_id", "links", "copies")


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return similar_documents(documents(spark, data_dir))
