"""Removal of lines and passages that repeat across documents, by global grouping of their digests."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.staging import documents, stored

#: Sentences inside a longer line count together with their neighbours until they have so many bytes; shorter ones recur by nature.
LEAST_BYTES = 32
#: A line is common if it makes up more than one in so many of all lines and passages.
COMMON = 4096
#: The end of a sentence with the white space after it; scripts without spaces need none.
SENTENCE_END = re.compile(r"""[.!?…]+["'”’»)\]]*\s+|[。！？｡]+["”’」』）]*\s*""")

_UNITS = "doc_id long, text_key long, start int, end int, digest binary"
_CUTS = "array<struct<start:int,end:int,first_doc_id:long>>"


def passages(line: str) -> Iterator[tuple[int, int, str]]:
    """The shortest runs of whole sentences with ``LEAST_BYTES`` from and up to each sentence, as start, end and normalised text.

    Any longer run of sentences that stands elsewhere too is covered by such runs. A line without them is one run. Lines without any
    letter (list marks, closing brackets, rules) recur by nature and give none.
    """
    if not any(map(str.isalpha, line)):
        return
    ends = [end for match in SENTENCE_END.finditer(line) if (end := match.end()) < len(line)] + [len(line)]
    starts = [0, *ends[:-1]]
    parts = [" ".join(line[start:end].lower().split()) for start, end in zip(starts, ends)]
    sizes = [len(part.encode("utf-8", "replace")) for part in parts]
    runs, first, size = set(), 0, 0
    for last in range(len(parts)):
        size += sizes[last]
        while size >= LEAST_BYTES:
            runs.add((first, last))  # the shortest from ``first``
            size -= sizes[first]
            first += 1
        if first:
            runs.add((first - 1, last))  # the shortest up to ``last``
    for first, last in sorted(runs) or [(0, len(parts) - 1)]:
        yield starts[first], ends[last], " ".join(parts[first : last + 1])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 512):
            rows = []
            part = batch.slice(row, 512)
            for doc_id, key, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                at = 0
                for line in (text or "").split("\n"):
                    for start, end, words in passages(line):
                        digest = hashlib.blake2b(words.encode("utf-8", "replace"), digest_size=16).digest()
                        rows.append((doc_id, key, at + start, at + end, digest))
                    at += len(line) + 1
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "text_key", "start", "end", "digest"])


def _without(text: str, cuts: list[dict]) -> tuple[str, list[dict]]:
    """``text`` without its cuts, and the cuts without overlaps. A line that goes whole takes its break along."""
    apart: list[dict] = []
    spans: list[list[int]] = []
    for cut in cuts:
        start = max(cut["start"], apart[-1]["end"]) if apart else cut["start"]
        if start >= cut["end"]:
            continue
        apart.append({**cut, "start": start})
        if spans and spans[-1][1] == start:
            spans[-1][1] = cut["end"]
        else:
            spans.append([start, cut["end"]])
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        whole = (start == 0 or text[start - 1] == "\n") and (end == len(text) or text[end] == "\n")
        at = end + whole
    kept.append(text[at:])
    left = "".join(kept)
    return left[:-1] if at > len(text) and left.endswith("\n") else left, apart


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [_without(text.as_py() or "", cuts.as_py() or []) for text, cuts in zip(batch.column(1), batch.column(2))]
        texts, removed = pa.array([text for text, _ in done], pa.string()), pa.array([cuts for _, cuts in done], batch.column(2).type)
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, removed], ["doc_id", "text", "removed"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep the first occurrence of every line and of every passage of whole sentences, and remove the others.

    They are equal if their lower-cased words are. The first occurrence is the one with the smallest
    doc_id, then the smallest offset, so a line that repeats within one document stays once. A passage may start and end
    inside longer lines; it has ``LEAST_BYTES`` or more. Lines count at any length, but those without
    letters stay. Returns one row per row of ``docs``: ``doc_id``, ``text`` (null becomes empty),
    ``removed`` (per removed piece its start and end in the original text, in code points, and the document
    that keeps it; in order and without overlaps, empty if none). Rows repeated whole count as one document. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    units = stored(texts.select("doc_id", "text_key", "text").mapInArrow(_lines, _UNITS), "lines")
    repeated = stored(
        units.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "text_key", "start")).alias("first"), F.count("*").alias("times"))
        .filter("times > 1"),
        "repeated-lines",
    )
    # Fewer than COMMON lines can each make up that share of all, so every task gets them; the others are spread by their digests.
    common = F.col("times") > units.count() / COMMON
    everywhere = F.broadcast(repeated.filter(common).drop("times"))
    elsewhere = units.join(everywhere, "digest", "left_anti").join(repeated.filter(~common).drop("times"), "digest")
    removed = (
        units.join(everywhere, "digest")
        .unionByName(elsewhere)
        .filter(F.struct("doc_id", "text_key", "start") != F.col("first"))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", F.col("first.doc_id").alias("first_doc_id")))).alias("removed"))
    )
    marked = texts.join(removed, ["doc_id", "text_key"], "left").select(
        "doc_id", "text", F.coalesce("removed", F.array().cast(_CUTS)).alias("removed")
    )
    return marked.mapInArrow(_cut, f"doc_id long, text string, removed {_CUTS}")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without its repeated lines."""
    return without_repeated_lines(documents(spark, data_dir))
