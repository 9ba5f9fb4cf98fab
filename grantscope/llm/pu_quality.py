"""Quality classification from trusted good texts and unlabelled ones.

Positive-unlabelled learning: texts labelled good are the positives, and everything else in
the corpus is unlabelled, good and bad alike. With an estimate of the share of good texts,
the class prior, the risk on the bad ones is what the unlabelled texts show beyond the
positives' part. That difference is kept from falling below zero, without which a flexible
model would fit noise. The model is logistic over measures of a text's form: symbols,
capitals, exclamation marks, immediate repetition, variety and length of its words.

Only these measures reach the driver, for bounded samples of both sets; every text is scored
where it lies. A null text counts as empty. An empty text has all measures 0 but its length.
Equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.hashing import chunks, hash_words
from grantscope.llm.sampling import bounded_sample

POSITIVE_ROWS = 20_000
UNLABELLED_ROWS = 40_000

_CLASSES = [b"#*$%&|<>", b"!", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?\"'()-", b"\n"]
_MEMBER = np.stack([np.isin(np.arange(256), list(c)) for c in _CLASSES])


def form_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures for each text."""
    texts = len(offsets) - 1
    words = hash_words(data, offsets)
    n = np.diff(words.starts).astype(float)
    size = np.diff(offsets).astype(float)
    some = np.maximum(n, 1)
    columns = []
    for member in _MEMBER:
        running = np.concatenate([[0], np.cumsum(member[data])])
        columns.append(np.log((running[offsets[1:]] - running[offsets[:-1]]) / some + 0.02))
    owner = np.repeat(np.arange(texts), np.diff(words.starts))
    for step in (1, 2):
        same = (words.hashes[step:] == words.hashes[:-step]) & (owner[step:] == owner[:-step])
        columns.append(np.log(np.bincount(owner[step:][same], minlength=texts) / some + 0.02))
    order = np.lexsort((words.hashes, owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][fresh], minlength=texts)
    columns.append(np.log(np.maximum(distinct, 1)) / np.log(some + 2))
    columns.append(np.log(np.maximum(size, 1) / some))
    columns.append(np.log1p(n))
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, measures: np.ndarray) -> np.ndarray:
        x = np.clip((measures - self.centre) / self.spread, -8, 8)
        return np.concatenate([x, x * x / 4, np.ones((len(x), 1))], axis=1)

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(measures) @ self.weights, -30, 30)))


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1500, rate: float = 0.03, decay: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative unbiased risk under the logistic loss (Adam steps)."""

    def slope(x: np.ndarray, w: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        margin = np.clip(label * (x @ w), -30, 30)
        pull = -label / (1 + np.exp(margin))
        return float(np.log1p(np.exp(-margin)).mean()), (pull @ x) / len(x)

    w = np.zeros(positive.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        _, good = slope(positive, w, 1)
        seen, seen_slope = slope(unlabelled, w, -1)
        part, part_slope = slope(positive, w, -1)
        bad, bad_slope = seen - prior * part, seen_slope - prior * part_slope
        # Where the bad texts' risk turns negative, step back from what made it so.
        change = (prior * good + bad_slope if bad >= 0 else -bad_slope) + decay * w
        first, second = 0.9 * first + 0.1 * change, 0.999 * second + 0.001 * change**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def _measured(texts: DataFrame) -> np.ndarray:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text")):
                rows = form_measures(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows))], names=["measures"])

    found = texts.select("text").mapInArrow(measure, "measures array<double>").toArrow().column("measures")
    rows = found.combine_chunks().flatten().to_numpy() if len(found) else np.zeros(0)
    return rows.reshape(-1, form_measures(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1])


def fit_quality(positives: DataFrame, unlabelled: DataFrame, prior: float) -> QualityModel:
    """Fit on about ``POSITIVE_ROWS`` and ``UNLABELLED_ROWS`` texts (``doc_id, text``)."""
    good = _measured(bounded_sample(positives, POSITIVE_ROWS, seed=2))
    mixed = _measured(bounded_sample(unlabelled, UNLABELLED_ROWS, seed=3))
    width = good.shape[1]
    if not len(good) or not len(mixed):  # nothing to learn from: every text scores the prior
        constant = np.zeros(2 * width + 1)
        constant[-1] = np.log(prior / (1 - prior))
        return QualityModel(np.zeros(width), np.ones(width), constant, prior)
    model = QualityModel(np.median(good, axis=0), good.std(axis=0) + 0.05, np.zeros(2 * width + 1), prior)
    weights = minimise_risk(model.inputs(good), model.inputs(mixed), prior)
    return QualityModel(model.centre, model.spread, weights, prior)


def estimate_prior(labels: DataFrame) -> float:
    """Share of good texts among the labelled ones, kept away from 0 and 1."""
    row = labels.where("quality is not null").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("quality").cast("long")).alias("good")).first()
    return ((row["good"] or 0) + 1) / (row["n"] + 2)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every document; 1 is surely good."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                ids = batch.column("doc_id").slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.score(form_measures(data, offsets)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
