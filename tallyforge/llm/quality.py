"""Document quality from text statistics: random Fourier features, ridge regression and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.shingles import word_hashes
from tallyforge.llm.staging import documents, list_column, stored
from tallyforge.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most about so many.
LABELLED = 200_000
FEATURES = 384
#: Width of the Gaussian kernel over standardised statistics.
WIDTH = 4.0
RIDGE = 1e-3
#: One labelled document in so many sets the calibration instead of the weights.
CALIBRATE = 5
#: Tasks that sum the normal equations; each sends one matrix of FEATURES x FEATURES to the driver.
SUMS = 16
SEED = 23


def text_statistics(text: str | None) -> np.ndarray:
    """Length, word, character and line statistics of a text; an empty text gives zeros."""
    text = text or ""
    words, lengths = word_hashes(text)
    if not words.size:
        return np.r_[0.0, np.log1p(len(text)), np.zeros(22)]
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(raw, minlength=256)
    share = counts / raw.size
    _, times = np.unique(words, return_counts=True)
    pairs = np.unique(words[1:] * np.uint64(3) + words[:-1]).size if words.size > 1 else 1
    lines = text.split("\n")
    filled = share[share > 0]
    n = words.size
    return np.array(
        [
            np.log1p(n),
            np.log1p(len(text)),
            lengths.mean(),
            lengths.std(),
            (lengths <= 3).mean(),
            (lengths >= 12).mean(),
            times.size / n,
            times.size / np.sqrt(n),
            times.max() / n,
            pairs / max(1, n - 1),
            (words[1:] == words[:-1]).mean() if n > 1 else 0.0,
            share[48:58].sum(),
            share[65:91].sum(),
            share[128:].sum(),
            share[32],
            share[[44, 46, 59, 58, 33, 63]].sum(),
            share[33:48].sum() + share[58:65].sum() + share[91:97].sum() + share[123:127].sum() - share[[44, 46, 59, 58, 33, 63]].sum(),
            share[124] + share[9],
            share[[60, 62, 123, 125]].sum(),
            counts[46] / n,
            np.log1p(len(lines)),
            np.log1p(n / len(lines)),
            len(set(lines)) / len(lines),
            -(filled * np.log2(filled)).sum(),
        ]
    )


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text.as_py()) for text in batch.column(1)]
        columns = [batch.column(0), pa.array(rows, pa.list_(pa.float64())), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "statistics", *batch.schema.names[2:]])


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics; ``steps`` maps the ridge score to the calibrated one."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        waves = random.standard_normal((statistics.shape[1], FEATURES - 1)) / WIDTH
        shift = random.uniform(0, 2 * np.pi, FEATURES - 1)
        even = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.c_[np.ones(len(even)), np.sqrt(2 / (FEATURES - 1)) * np.cos(even @ waves + shift)]

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.steps), 0, 1)


def isotonic(at: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising calibration through pooled neighbours: scores ``at`` with ``good`` of ``rows`` cases each, in rising order."""
    pools: list[list[float]] = []
    for x, g, n in zip(at, good, rows):
        pools.append([x * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools).reshape(-1, 3)
    return total[:, 0] / total[:, 2], (total[:, 1] + 0.5) / (total[:, 2] + 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values, sizes = list_column(pa.Table.from_batches([batch]), "statistics")
    return values.reshape(len(sizes), -1)


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on ``fold, statistics, good``: fold 0 calibrates, the others give the weights. None without both kinds of labels in them."""
    rows = labelled.coalesce(SUMS)
    first = rows.select("good", F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x"), F.count_distinct("good"))
    table = np.array([tuple(r) for r in first.sort("i").collect()], dtype=float)
    if not len(table) or table[0, 3] < 2:
        return None
    blank = QualityModel(table[:, 1], np.maximum(table[:, 2], 1e-9), np.zeros(FEATURES), (np.array([0.0]), np.array([0.0])))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            if batch.num_rows:
                z = blank.features(_matrix(batch))
                total += z.T @ np.c_[z, batch.column(1).to_numpy(zero_copy_only=False)]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.filter("fold <> 0").select("statistics", F.col("good").cast("double")).mapInArrow(sums, "total binary").collect()
    total = sum(np.frombuffer(p["total"]).reshape(FEATURES, FEATURES + 1) for p in parts)
    count = max(1.0, total[0, 0])
    weights = np.linalg.solve(total[:, :-1] + RIDGE * count * np.eye(FEATURES) / FEATURES, total[:, -1])
    ridge = QualityModel(blank.mean, blank.scale, weights, blank.steps)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(ridge.raw(_matrix(batch)).round(3)), batch.column(1)], ["at", "good"])

    held = rows.filter("fold = 0").select("statistics", F.col("good").cast("double")).mapInArrow(scored, "at double, good double")
    table = np.array([tuple(r) for r in held.groupBy("at").agg(F.sum("good"), F.count("*")).sort("at").collect()], dtype=float).reshape(-1, 3)
    steps = isotonic(*table.T) if len(table) else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return QualityModel(blank.mean, blank.scale, weights, steps)


def quality_scores(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, carry: Sequence[str] = ()) -> DataFrame:
    """Score every document's quality: ``doc_id, held_out, score, predicted``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; null rows don't count). The third of all documents whose ``crc32(doc_id)`` leaves 1 when
    divided by 3 is held out: its labels are never learned from. Documents without an id belong to the rest. About ``labelled`` of the others fit the model, chosen by a hash of doc_id. Only
    statistics of the whole text enter a score. Null texts count as empty, repeated rows are scored each, and without labels of both kinds every score is 0.5.
    The columns in ``carry`` come along with each row.
    """
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry)
    carried = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in carry)
    statistics = stored(texts.mapInArrow(_statistics, f"doc_id long, statistics array<double>{carried}"), "text-statistics")
    known = labels.filter("quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("good")).filter(~third)
    share = min(1.0, labelled / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000))
    chosen = known.filter(place < F.lit(int(share * 1_000_000))).withColumn("fold", place % CALIBRATE)
    model = fit(stored(statistics.join(chosen, "doc_id").select("fold", "statistics", "good"), "labelled"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch)) if model else np.full(batch.num_rows, 0.5)
                columns = [batch.column(0), pa.array(scores), *batch.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", *batch.schema.names[2:]])

    scores = statistics.mapInArrow(scored, f"doc_id long, score double{carried}")
    return scores.select("doc_id", third.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *carry)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return quality_scores(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
