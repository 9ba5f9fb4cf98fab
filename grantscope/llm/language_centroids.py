"""Language identification by nearest centroids of character n-grams.

A text becomes a vector of TF-IDF weights of its three-byte n-grams, hashed into ``WIDTH``
places and scaled to length 1. Each language has several centroids, found by spherical
k-means over a sample of its labelled texts (all, if it has few), and a text takes the language of the most similar centroid
by cosine. A text that is far from every centroid, compared with labelled texts of about its
length, is rejected: it may be in no language that was learned.

A null text and one without any letter have no language (``UNKNOWN``, similarity 0) and are
rejected. Without labelled texts, all are. Very long texts are used whole. Equal texts get
equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.hashing import chunks
from grantscope.llm.sampling import sample_of_each

UNKNOWN = "und"
WIDTH_BITS = 11
WIDTH = 1 << WIDTH_BITS
GRAM = 3
CENTROIDS = 3
TRAINING_ROWS = 6_000  # labelled texts that the centroids are fitted on, shared evenly among the languages
LEAST_ROWS = 100  # of each language, however many there are
SLACK = 0.6  # share of the usual least similarity below which a text is rejected

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[:65] = 32  # digits, punctuation and white space end words
_FOLDED[91:97] = 32
_FOLDED[123:128] = 32


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of hashed n-gram counts for each text, without n-grams across texts."""
    texts = len(offsets) - 1
    if len(data) < GRAM:
        return np.zeros((texts, WIDTH), np.float32)
    letters = _FOLDED[data].astype(np.uint32)
    code = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    use = (owner[: -GRAM + 1] == owner[GRAM - 1 :]) & (code != 0x202020)
    place = (code[use] * np.uint32(2654435769) >> np.uint32(32 - WIDTH_BITS)).astype(np.int64)  # multiplicative hashing
    return np.bincount(owner[: -GRAM + 1][use] * WIDTH + place, minlength=texts * WIDTH).reshape(texts, WIDTH).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    weights: np.ndarray  # inverse document frequency of every place
    centroids: np.ndarray
    languages: list[str]  # of every centroid
    floors: np.ndarray  # least similarity by the length class of a text

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        scaled = np.log1p(counts) * self.weights
        return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centroid, similarity and rejection of every row of counts."""
        near = self.vectors(counts) @ self.centroids.T
        best = near.argmax(axis=1)
        similarity = near[np.arange(len(best)), best]
        return best, similarity, similarity < self.floors[length_class(counts)]


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), 31)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        member = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[member == i].sum(axis=0) if (member == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(labelled: DataFrame, rows: int = TRAINING_ROWS, seed: int = 1) -> LanguageModel:
    """Fit on about ``rows`` labelled texts (``doc_id, text, lang``), some of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                packed = [row.astype(np.float16).tobytes() for row in np.minimum(gram_counts(data, offsets), 60_000)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, end - first), pa.array(packed)], names=["lang", "counts"])

    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    found = sample_of_each(labelled, "lang", rows, LEAST_ROWS, seed).mapInArrow(count, "lang string, counts binary").toArrow()
    if not found.num_rows:
        return LanguageModel(np.zeros(WIDTH, np.float32), np.zeros((1, WIDTH), np.float32), [UNKNOWN], np.full(32, np.inf))
    counts = np.stack([np.frombuffer(x.as_py(), np.float16) for x in found.column("counts")]).astype(np.float32)
    names = np.array(found.column("lang").to_pylist())
    order = np.lexsort((counts.sum(axis=1), names))
    counts, names = counts[order], names[order]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    model = LanguageModel(weights, np.zeros((1, WIDTH), np.float32), [UNKNOWN], np.zeros(32))
    vectors = model.vectors(counts)
    centroids, languages = [], []
    for name in sorted(set(names)):
        own = _cluster(vectors[names == name], CENTROIDS)
        centroids.append(own)
        languages += [str(name)] * len(own)
    model = LanguageModel(weights, np.concatenate(centroids), languages, np.zeros(32))
    _, similarity, _ = model.nearest(counts)
    size = length_class(counts)
    usual = [np.quantile(similarity[size == c], 0.01) if (size == c).sum() >= 20 else np.inf for c in range(32)]
    usual = np.minimum.accumulate(np.array([*usual[:0:-1], usual[0]]))[::-1]  # shorter texts are never held to more
    known = np.isfinite(usual)
    lowest = usual[known].min() if known.any() else 0.0
    shortest = int(np.argmax([(size == c).sum() >= 20 for c in range(32)]))
    floors = np.where(known, usual, lowest) * SLACK
    floors[:shortest] = 0  # too few texts of this length to say what is usual
    return LanguageModel(weights, np.concatenate(centroids), languages, floors)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All documents with ``lang_pred``, ``similarity`` (0 to 1) and ``rejected`` added."""
    docs = docs.drop("lang_pred", "similarity", "rejected")
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                best, similarity, rejected = model.nearest(gram_counts(data, offsets))
                silent = ~batch.column("_letters").slice(first, end - first).to_numpy(zero_copy_only=False)
                best[silent] = len(names) - 1
                similarity = np.where(silent, 0.0, np.clip(similarity, 0, 1)).astype(np.float64)
                rows = batch.slice(first, end - first).drop_columns(["_letters"])
                columns = [*rows.columns, pa.array(names[best].tolist(), pa.string()), pa.array(similarity), pa.array(rejected | silent)]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "lang_pred", "similarity", "rejected"])

    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    schema = docs.withColumns({"lang_pred": F.lit(""), "similarity": F.lit(0.0), "rejected": F.lit(True)}).schema
    return docs.withColumn("_letters", letters).mapInArrow(identify, schema)
