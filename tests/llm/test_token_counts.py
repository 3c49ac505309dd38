"""Token counts against the library that the vocabulary belongs to."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyforge.llm import token_counts
from tallyforge.llm.token_counts import counted, document_token_counts
from tallyforge.sources.tables import read_table

SCHEMA = "text string, n_tokens string, doc_id long"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


def test_counts_of_odd_texts_equal_the_library(vocabulary):
    # Made-up texts of characters that normalisation, splitting or merging treats in its own way.
    rng = random.Random(1)
    signs = "aaabbcdeE ΑΣσς İ̸é́é \x1c\x1f\x85\xa0 \t\v\f\r\n123٣½ 今天天気カガﾞ'S'll't !?.…​😀👩‍👩‍👧ﬁŁßẞ\x00"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * n for n in range(40)] + ["a" * 200_000, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000))]
    texts += ["x<|endoftext|><|startoftext|≯y", "<|ENDOFTEXT|>", "<|endoftext|>" * 3]
    library = Tokenizer.from_file(vocabulary)
    assert counted(pa.array(texts), vocabulary).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_document_counts_equal_the_library(spark, data_dir, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, data_dir).collect()}
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert len(got) == len(rows)
    for r in rows:
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert got[r.doc_id] == (len((r.text or "").encode()), n, n > 2048)


def test_nulls_repeated_rows_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "TOGETHER", 100)
    rows = [(None, "x", 1), ("", "x", 2), ("two words", "x", None), ("two words", "x", None), ("long " * 3000, "x", 3), ("end", "x", 4)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    got = [tuple(r) for r in token_counts.token_counts(docs).collect()]
    assert got == [(1, 0, 0, False), (2, 0, 0, False), (None, 9, 2, False), (None, 9, 2, False), (3, 15000, 3000, True), (4, 3, 1, False)]
    assert token_counts.token_counts(docs.limit(0)).count() == 0
