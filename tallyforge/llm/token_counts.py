"""Counting the tokens of whole texts without building them.

The words of many texts are counted together: each distinct word is cut into pre-tokens once, and their bytes stand in one flat
array with the length of each pre-token beside it. In every turn each pre-token merges its own pair of lowest rank, all at the same
time, until no pair is left. The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyforge.llm.staging import documents

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
#: Bytes of text whose words are counted together; one text that is longer is a part of its own.
TOGETHER = 16 << 20

_NEVER = np.iinfo(np.int32).max
#: Bytes that byte-level vocabularies write as the character of the same number; the others follow from 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]


class PairMerges:
    """The merges of a byte-level vocabulary file with word ends, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        vocabulary, self.width = model["vocab"], len(model["vocab"])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ends = model["end_of_word_suffix"]
        others = [b for b in range(256) if b not in set(_PLAIN)]
        written = {**{b: chr(b) for b in _PLAIN}, **{b: chr(256 + i) for i, b in enumerate(others)}}

        # Symbols by the character that stands for a byte: inside a pre-token and at its end.
        self.inner = np.zeros(512, dtype=np.int64)
        self.last = np.zeros(512, dtype=np.int64)
        for character in written.values():
            self.inner[ord(character)] = vocabulary[character]
            self.last[ord(character)] = vocabulary[character + ends]

        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)

        # Two bytes that no merge ever joins separate a pre-token into parts that don't depend on each other.
        self.joined = np.zeros((512, 512), dtype=bool)
        for a, b in pairs:
            self.joined[ord(a[-1]), ord(b[0])] = True

        made = {a + b: rank for rank, (a, b) in enumerate(pairs)}
        if len(made) < len(pairs) or any(made.get(part, -1) > rank for rank, pair in enumerate(pairs) for part in pair):
            raise ValueError(f"{path}: a merge stands before those that make its parts")
        #: Strings that stand for one token wherever a text holds them.
        self.special = [re.escape(t["content"]) for t in settings["added_tokens"]]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's rank; ``_NEVER`` for pairs that don't merge."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NEVER)

    def surviving(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token, given in the characters that stand for its bytes."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        characters = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.inner[characters]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.last[characters[ends - 1]]

        cut = ~self.joined[characters[:-1], characters[1:]]
        cut[ends[:-1] - 1] = True
        starts = np.r_[0, np.flatnonzero(cut) + 1]
        owner = np.searchsorted(ends, starts, "right")
        total = np.zeros(len(pieces), dtype=np.int64)
        while len(symbols):
            lengths = np.diff(np.r_[starts, len(symbols)])
            rank = np.full(len(symbols), _NEVER, dtype=np.int32)
            rank[:-1] = self.rank_of(symbols[:-1], symbols[1:])
            rank[starts + lengths - 1] = _NEVER  # a part's last symbol has no partner
            least = np.minimum.reduceat(rank, starts)
            done = least == _NEVER
            np.add.at(total, owner[done], lengths[done])

            hit = (rank == np.repeat(least, lengths)) & (rank != _NEVER)
            # In a run such as "aaa" the pairs overlap: every second one merges, counted from the run's start.
            places = np.flatnonzero(hit)
            run = np.r_[True, np.diff(places) > 1][: len(places)]
            first = places[np.maximum.accumulate(np.where(run, np.arange(len(places)), 0))] if len(places) else places
            places = places[(places - first) % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            stays = np.repeat(~done, lengths)
            stays[places + 1] = False
            kept = np.add.reduceat(stays, starts, dtype=np.int64)[~done]
            symbols, owner = symbols[stays], owner[~done]
            starts = np.cumsum(kept) - kept
        return total


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[Tokenizer, PairMerges]:
    return Tokenizer.from_file(path), PairMerges(path)


def counted(texts: pa.Array, path: str) -> np.ndarray:
    """The number of tokens of each text."""
    tokenizer, merges = _vocabulary(path)
    total = np.zeros(len(texts), dtype=np.int64)
    if merges.special:
        special = "|".join(merges.special)
        total += pc.count_substring_regex(texts, special).to_numpy(zero_copy_only=False)
        texts = pc.replace_substring_regex(texts, special, " ")
    words = pc.ascii_split_whitespace(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    coded = words.flatten().dictionary_encode()
    numbers: dict[str, int] = {}
    piece_of, word_of = [], []
    for i, word in enumerate(coded.dictionary.to_pylist()):
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(word)) if word else ():
            piece_of.append(numbers.setdefault(piece, len(numbers)))
            word_of.append(i)
    if numbers:
        of_word = np.zeros(len(coded.dictionary), dtype=np.int64)
        np.add.at(of_word, np.array(word_of), merges.surviving(list(numbers))[np.array(piece_of)])
        np.add.at(total, text_of, of_word[coded.indices.to_numpy()])
    return total


def token_counts(docs: DataFrame, limit: int = LIMIT, vocabulary: str | None = None) -> DataFrame:
    """Each document's size: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    ``vocabulary`` is the path of a ``tokenizers`` file on every executor, by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. Counts equal that library's without tokens added around a text; special strings
    inside it count as one token. A null text is empty and has no tokens, a null doc_id stays null, repeated rows are counted
    each, and other columns are not read. Nothing is shuffled.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = np.cumsum(batch.column("n_bytes").to_numpy())
            start = 0
            while start < batch.num_rows:
                before = reached[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(reached, before + TOGETHER, "right")))
                part = batch.slice(start, end - start)
                tokens = pa.array(counted(part.column("text"), path))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), tokens], ["doc_id", "n_bytes", "n_tokens"])
                start = end

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counts = texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and which of them exceed a context of 2,048 tokens."""
    return token_counts(documents(spark, data_dir))
