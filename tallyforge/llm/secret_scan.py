"""Finding secrets in documents: exact patterns, and a small character network for what they miss.

The network is convolutional and runs in numpy. It reads every long token together with the text around it and is trained on
labelled findings: the tokens that the patterns found, against other tokens of the same corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.staging import documents, stored

#: Kinds of findings, in the order in which they are listed at one place. ``model`` is the network's.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that the network judges.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Characters that the network sees at once: some before a candidate, then the candidate and what follows. Longer candidates are read in steps.
BEFORE, SEEN, STEP = 16, 56, 40
CLASSES = " abcdefghijklmnopqrstuvwxyz0123456789+/_=-:\"'.\n"
FILTERS, REACH = 16, 5
#: Documents that the network learns from: so many with signs that an assignment or key needs, and so many others.
LIKELY, OTHERS = 20_000, 20_000
#: Views of either label that it is trained on at most.
LABELLED = 20_000
RECALL = 0.99
SEED = 29

_CODE = np.full(0x110000, len(CLASSES) + 1, dtype=np.uint8)
for _i, _c in enumerate(CLASSES):
    _CODE[ord(_c)] = _i
for _c in range(65, 91):
    _CODE[_c] = len(CLASSES) + 2 + _c - 65
#: Twice the classes: within the candidate and around it; and one for places outside the text.
WIDE = 2 * (len(CLASSES) + 28) + 1
#: The same view in capital letters.
_CAPITALS = np.arange(WIDE, dtype=np.uint8)
for _first in (0, (WIDE - 1) // 2):
    _CAPITALS[_first + 1 : _first + 27] = _first + len(CLASSES) + 2 + np.arange(26)


def pattern_findings(text: str) -> list[tuple[int, int, int]]:
    """Findings of the patterns as (start, end, kind), in order. A sign that a pattern needs is looked for first."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], f[2]))


def windows(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The network's view of each candidate, and for each view the number of its candidate."""
    views, owners = [], []
    for number, (start, end) in enumerate(spans):
        for at in range(start, end, STEP):
            first = at - BEFORE
            part = text[max(0, first) : first + SEEN]
            codes = np.full(SEEN, WIDE - 1, dtype=np.uint8)
            place = max(0, -first)
            codes[place : place + len(part)] = _CODE[np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)]
            codes[max(0, start - first) : min(SEEN, end - first)] += (WIDE - 1) // 2
            views.append(codes)
            owners.append(number)
    return np.array(views, dtype=np.uint8).reshape(-1, SEEN), np.array(owners, dtype=np.int64)


@dataclass
class SecretModel:
    """Convolution over character classes, the strongest response of each filter, and a logistic layer."""

    filters: np.ndarray  # REACH x WIDE x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    shift: float
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 1.0

    def responses(self, views: np.ndarray) -> np.ndarray:
        places = SEEN - REACH + 1
        return sum(self.filters[k][views[:, k : k + places]] for k in range(REACH)) + self.bias

    def logits(self, views: np.ndarray) -> np.ndarray:
        parts = [self.responses(views[i : i + 1024]).max(axis=1) for i in range(0, len(views), 1024)]
        return np.maximum(np.concatenate(parts), 0) @ self.weights + self.shift

    def probability(self, views: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(views) + self.offset, -50, 50)))


def _trained(views: np.ndarray, secret: np.ndarray, turns: int = 12, rate: float = 0.02) -> SecretModel:
    """Fit by Adam on balanced batches."""
    random = np.random.default_rng(SEED)
    parts = [random.normal(0, 0.1, (REACH, WIDE, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.3, FILTERS), np.zeros(1)]
    slow, fast, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    good, bad = np.flatnonzero(secret), np.flatnonzero(~secret)
    for _ in range(turns * max(1, min(40, len(views) // 128))):
        rows = np.r_[random.choice(good, 64), random.choice(bad, 64)]
        x, y = views[rows], secret[rows].astype(float)
        model = SecretModel(*parts[:3], float(parts[3][0]))
        response = model.responses(x)
        place = response.argmax(axis=1)
        top = np.maximum(np.take_along_axis(response, place[:, None, :], 1)[:, 0], 0)
        error = (1 / (1 + np.exp(-np.clip(top @ parts[2] + parts[3], -50, 50))) - y) / len(y)
        back = error[:, None] * parts[2] * (top > 0)
        slopes = [np.zeros_like(parts[0]), back.sum(axis=0), top.T @ error, np.array([error.sum()])]
        for k in range(REACH):
            np.add.at(slopes[0][k], (np.take_along_axis(x, place + k, 1), np.arange(FILTERS)[None, :]), back)
        step += 1
        for p, g, a, b in zip(parts, slopes, slow, fast):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return SecretModel(*parts[:3], float(parts[3][0]))


def fit(views: np.ndarray, secret: np.ndarray, recall: float = RECALL) -> SecretModel | None:
    """Train on half of the labelled views; the rest calibrates probabilities and sets the threshold.

    The threshold must find ``recall`` of the held-back secrets. It lies halfway between the last of those and the tokens below them, so that
    secrets a little unlike the known ones are found too. Tokens that are no secrets count in capital letters as well, which few texts have.
    None if one label is missing.
    """
    views, secret = np.concatenate([views, _CAPITALS[views[~secret]]]), np.r_[secret, np.zeros((~secret).sum(), dtype=bool)]
    held = np.random.default_rng(SEED).random(len(views)) < 0.5
    if any(not (secret & part).any() or not (~secret & part).any() for part in (held, ~held)):
        return None
    model = _trained(views[~held], secret[~held])
    logits, truth = model.logits(views[held]), secret[held].astype(float)
    weight = np.where(truth > 0, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    slope, offset = 1.0, 0.0
    for _ in range(500):
        error = (1 / (1 + np.exp(-np.clip(slope * logits + offset, -50, 50))) - (0.01 + 0.98 * truth)) * weight
        slope, offset = max(0.01, slope - 0.05 * float((error * logits).mean())), offset - 0.05 * float(error.mean())
    model.slope, model.offset = slope, offset
    likely = model.probability(views[held])
    found = np.sort(likely[truth > 0])
    least = float(found[int((1 - recall) * len(found))])
    model.threshold = (least + float(likely[(truth == 0) & (likely < least)].max(initial=0.0))) / 2
    return model


def labelled_findings(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Views of the candidates in ``LIKELY + OTHERS`` whole documents, and whether a pattern found each of them.

    The documents and up to ``LABELLED`` different views of either label are chosen by hashes, so neither long texts nor many copies of
    one decide how much comes to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                known = pattern_findings(text)
                spans = [m.span() for m in CANDIDATE.finditer(text)]
                views, owners = windows(text, spans)
                secret = [any(s < spans[o][1] and spans[o][0] < e for s, e, _ in known) for o in owners]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in views], pa.binary()), pa.array(secret, pa.bool_())], ["view", "secret"])

    place = F.xxhash64("doc_id", "text", F.lit(SEED))
    likely = F.col("text").contains("=") | F.col("text").contains(":") | F.col("text").contains("AKIA")
    texts = docs.select("text", place.alias("place"), likely.alias("likely"))
    last = {}  # the place of the last chosen document of either sort; only places are sorted, not texts
    for sort, rows in ((True, LIKELY), (False, OTHERS)):
        first = texts.filter(F.col("likely") == sort).select("place").orderBy("place").limit(rows)
        last[sort] = F.lit(first.agg(F.max("place")).first()[0]).cast("long")
    chosen = texts.filter(F.col("place") <= F.when(F.col("likely"), last[True]).otherwise(last[False]))
    found = stored(chosen.select("text").mapInArrow(run, "view binary, secret boolean").distinct(), "labelled-views")
    either = [found.filter(F.col("secret") == label).orderBy(F.xxhash64("view"), "view").limit(LABELLED) for label in (True, False)]
    rows = either[0].union(either[1]).toArrow()
    views = np.frombuffer(b"".join(rows.column("view").to_pylist()), dtype=np.uint8).reshape(-1, SEEN)
    return views, rows.column("secret").to_numpy().astype(bool)


def findings_in(texts: list[str], model: SecretModel | None) -> list[list[tuple[int, int, int]]]:
    """Each text's findings as (start, end, kind), in order.

    The network judges every long token; what it finds counts unless it lies within a pattern's finding.
    """
    found = [pattern_findings(text) for text in texts]
    looked, spans = [], []
    for row, text in enumerate(texts if model else ()):
        tokens = [m.span() for m in CANDIDATE.finditer(text)]
        if tokens:
            views, owners = windows(text, tokens)
            looked.append(views)
            spans += [(row, *tokens[o], 3) for o in owners]
    if looked:
        sure = model.probability(np.concatenate(looked)) >= model.threshold
        for row, start, end, kind in dict.fromkeys(spans[i] for i in np.flatnonzero(sure)):
            if not any(a <= start and end <= b for a, b, _ in found[row]):
                found[row].append((start, end, kind))
    return [sorted(f, key=lambda x: (x[0], x[2])) for f in found]


def trained_on(docs: DataFrame) -> SecretModel | None:
    """The network for a corpus; None if its patterns find nothing to learn from."""
    views, secret = labelled_findings(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    return fit(views, secret) if len(views) else None


def secret_findings(docs: DataFrame) -> DataFrame:
    """Every document's secrets: ``doc_id`` and ``findings``, an array of (start, end, kind) in code points.

    Patterns find assignments to names like ``password``, access keys and long hexadecimal numbers. The network judges every token of 16
    or more characters in the whole text, also where a pattern matched only a part of it. Null texts count as empty; rows that repeat a doc_id are read each, null ids included; other columns are not read.
    """
    model = trained_on(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            found = findings_in([text.as_py() or "" for text in batch.column(1)], model)
            listed = [[{"start": s, "end": e, "kind": KINDS[k]} for s, e, k in f] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(listed, kind)], ["doc_id", "findings"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, findings array<struct<start:int,end:int,kind:string>>")


def without_secrets(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` with each finding in ``text`` (overlapping ones together) replaced by ``mark``; other columns and null texts stay."""
    model = trained_on(docs)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            for row, found in enumerate(findings_in([text or "" for text in texts], model)):
                kept, at = [], 0
                for start, end, _ in found:
                    if start >= at:
                        kept += [texts[row][at:start], mark]
                    at = max(at, end)
                if found:
                    texts[row] = "".join(kept) + texts[row][at:]
            columns = batch.columns
            columns[column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every row of ``documents``."""
    found = secret_findings(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))
