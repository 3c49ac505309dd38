"""Packing tokenised documents into training sequences of several permitted lengths by best fit."""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.staging import documents

CAPACITIES = (1024, 2048, 4096, 8192)
#: What a sequence costs besides its tokens: a fixed part, and attention, which doubles the cost at ``REACH`` tokens.
OVERHEAD = 64
REACH = 65536
#: Tokens packed together; a task holds one such window at a time.
WINDOW = 4_000_000
RANKS = "byte_bpe_50k.tiktoken"
SEPARATOR = 50256
#: Splits text into words, numbers and signs before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space from this length on is encoded piece by piece, since the split pattern can't take in runs of a million signs.
_ENDLESS = re.compile(r"\s{100000}")

_SCHEMA = "capacity int, used int, doc_ids array<long>, starts array<long>, lengths array<int>, tokens array<int>"


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair vocabulary of a rank file, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded(text: str, vocabulary: tiktoken.Encoding) -> np.ndarray:
    """The tokens of a text of any length."""
    if len(text) < 100_000:
        return np.array(vocabulary.encode_ordinary(text), dtype=np.int32)
    cuts = [0, *(run.end() for run in _ENDLESS.finditer(text)), len(text)]
    return np.concatenate([vocabulary.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])]).astype(np.int32)


def best_fit(lengths: np.ndarray, capacities: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Bins (capacity, items) for items no longer than the largest capacity.

    Longest first, an item goes to the open bin that it fills best. If none has room, the bin size opens that costs least for
    each token that it can hold: the item and, as far as they go, the shorter items still to come. In the end each bin shrinks
    to the smallest capacity that holds its contents.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    left_after = np.append(np.cumsum(falling[::-1])[::-1], 0)
    bins: list[tuple[int, list[int]]] = []
    room: list[tuple[int, int]] = []  # free tokens and number of the open bins
    for at, item in enumerate(order.tolist()):
        size = int(falling[at])
        best = bisect_left(room, (size, -1))
        if best < len(room):
            free, number = room.pop(best)
            bins[number][1].append(item)
        else:
            costs = []
            for capacity in capacities:
                if capacity >= size:
                    fits = max(at + 1, int(np.searchsorted(-falling, -(capacity - size), "left")))
                    cost = OVERHEAD + capacity * (1 + capacity / REACH)
                    costs.append((cost / max(1, size + min(capacity - size, int(left_after[fits]))), capacity))
            free, number = min(costs)[1], len(bins)
            bins.append((free, [item]))
        if free > size:
            insort(room, (free - size, number))
    return [(capacities[bisect_left(capacities, int(lengths[items].sum()))], items) for _, items in bins]


def packed_sequences(
    docs: DataFrame, capacities: Sequence[int] = CAPACITIES, tokenizer_dir: str | None = None, separator: int | None = SEPARATOR, window: int = WINDOW
) -> DataFrame:
    """Tokenise every document and pack the tokens into sequences of the permitted ``capacities``.

    Each task packs the documents of its own input split, ``window`` tokens at a time, so nothing is shuffled. A document longer
    than the largest capacity is cut into pieces; no token is lost. ``separator`` ends each document, and alone stands for a null or
    empty one. Returns a row per sequence: ``capacity``, ``used`` tokens, then for each piece its document in ``doc_ids``, its first
    token there in ``starts`` and its length in ``lengths``, and the pieces' ``tokens`` one after another. ``tokenizer_dir`` (default: the
    environment variable TOKENIZER_DIR) holds the rank file on every executor. Repeated rows are packed each; other columns are not read.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    largest, end = max(capacities), [] if separator is None else [separator]

    def packed(pieces: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(p[2]) for p in pieces], dtype=np.int64)
        bins = best_fit(lengths, capacities)
        for first in range(0, len(bins), 512):
            part = bins[first : first + 512]
            items = [i for _, own in part for i in own]
            ends = np.cumsum([0, *(len(own) for _, own in part)])
            sizes = [int(lengths[own].sum()) for _, own in part]
            listed = lambda values, kind, cuts=ends: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
            columns = [
                pa.array([c for c, _ in part], pa.int32()),
                pa.array(sizes, pa.int32()),
                listed([pieces[i][0] for i in items], pa.int64()),
                listed([pieces[i][1] for i in items], pa.int64()),
                listed(lengths[items], pa.int32()),
                listed(np.concatenate([pieces[i][2] for i in items]), pa.int32(), np.cumsum([0, *sizes])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["capacity", "used", "doc_ids", "starts", "lengths", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoding(path)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.append(encoded(text.as_py() or "", vocabulary), np.array(end, dtype=np.int32))
                for start in range(0, len(tokens), largest):
                    pieces.append((doc_id, start, tokens[start : start + largest]))
                held += len(tokens)
                if held >= window:
                    yield from packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield from packed(pieces)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table as packed training sequences."""
    return packed_sequences(documents(spark, data_dir))
