"""Graded text quality: ordinal regression with cumulative links on hashed text features.

All grades share one weight vector.  A text's score is the sum of its distinct features' weights,
and ordered thresholds cut the score into grades: P(grade > j) = sigmoid(score - threshold_j).
From these follow the expected grade and the tail probability by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.text_arrays import SLICE_BYTES, RunHashes, Words, byte_values, slices

FEATURE_BITS = 18

def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, end to end, and where each text's start (one more than texts).

    Each word gives three features: itself in lower case without a closing punctuation mark, its first
    six bytes in lower case, and its last three bytes as they are.  One more feature tells how much a
    text repeats itself: its number of distinct features against all, in tenths.
    """
    words = Words(texts)
    exact = RunHashes(byte_values(1)[words.data])
    folded = RunHashes(byte_values(2)[Words(texts, lower=True).data])
    marked = np.isin(words.data[words.end - 1], np.frombuffer(b".,;:!?", np.uint8)) & (words.end - words.start > 1)
    features = np.stack([
        folded.of(words.start, words.end - marked),
        folded.of(words.start, np.minimum(words.start + 6, words.end)) + np.uint64(0x51ED270B),
        exact.of(np.maximum(words.end - 3, words.start), words.end) * np.uint64(3),
    ], axis=1)
    keys = (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) + (words.text[:, None] << FEATURE_BITS)
    keys = np.unique(keys)
    distinct = np.diff(np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS))
    filled = np.flatnonzero(distinct)
    tenths = 10 * distinct[filled] // (3 * np.diff(words.first)[filled])
    keys = np.unique(np.concatenate([keys, (filled << FEATURE_BITS) + tenths]))
    first = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return keys & ((1 << FEATURE_BITS) - 1), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared feature weights and one ascending threshold between each two neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > j) for each text and threshold j."""
        features, first = text_features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        scores = sums[first[1:]] - sums[first[:-1]]
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(texts: pa.Array, grades: np.ndarray, n_grades: int, epochs: int = 12, batch: int = 32,
                rate: float = 0.1, sparsity: float = 1.0, seed: int = 0) -> OrdinalModel:
    """Maximum likelihood by stochastic gradients that follow the regularized leader.

    A weight stays zero until its gradients add up to more than ``sparsity``.  Thresholds are kept
    ascending by learning the first one and the logarithms of the gaps.
    """
    # Features are made slice by slice, so only their numbers are held for all texts at once.
    parts = [text_features(part.column("text")) for part in slices(iter([pa.record_batch([texts], ["text"])]), "text", SLICE_BYTES // 8)]
    features = np.concatenate([part.astype(np.int32) for part, _ in parts] or [np.zeros(0, np.int32)])
    sizes = np.concatenate([np.diff(first) for _, first in parts] or [np.zeros(0, np.int64)])
    first = np.concatenate([[0], np.cumsum(sizes)])
    weights, pulled, squares = (np.zeros(1 << FEATURE_BITS) for _ in range(3))
    shape = np.zeros(n_grades - 1)
    shape_squares = np.full(n_grades - 1, 1e-8)
    shape[0] = -2.0
    draw = np.random.default_rng(seed)

    def gaps() -> np.ndarray:
        return np.concatenate([[1.0], np.exp(shape[1:])])

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([shape[:1], gaps()[1:]]))

    for _ in range(epochs if len(texts) else 0):
        for rows in np.array_split(draw.permutation(len(texts)), -(-len(texts) // batch)):
            owner = np.repeat(np.arange(len(rows)), sizes[rows])
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
            chosen = features[first[rows][owner] + place]
            score = np.bincount(owner, weights[chosen], len(rows))
            cuts = np.concatenate([[-np.inf], thresholds(), [np.inf]])
            above, below = _sigmoid(score - cuts[grades[rows]]), _sigmoid(score - cuts[grades[rows] + 1])
            chance = np.maximum(above - below, 1e-9)
            slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
            used, where = np.unique(chosen, return_inverse=True)
            gradient = np.bincount(where, (slope_below - slope_above)[owner])
            grown = squares[used] + gradient**2
            pulled[used] += gradient - (np.sqrt(grown) - np.sqrt(squares[used])) / rate * weights[used]
            squares[used] = grown
            weights[used] = -np.sign(pulled[used]) * np.maximum(0, np.abs(pulled[used]) - sparsity) * rate / (
                1 + np.sqrt(grown))
            # A row pushes the cut below its grade down and the cut above it up.
            cut_pull = np.bincount(grades[rows], slope_above, n_grades)[1:] - np.bincount(
                grades[rows], slope_below, n_grades)[:-1]
            shape_pull = np.cumsum(cut_pull[::-1])[::-1] * gaps()
            shape_squares += shape_pull**2
            shape -= rate * shape_pull / np.sqrt(shape_squares)
    return OrdinalModel(weights.astype(np.float32), thresholds())


def train_quality_model(documents: DataFrame, grades: DataFrame, n_grades: int, max_ratings: int = 8_000) -> OrdinalModel:
    """Fit on ``documents`` (``doc_id``, ``text``) that have a row in ``grades`` (``doc_id``, ``grade`` from 0 to ``n_grades - 1``).

    At most ``max_ratings`` rated texts are used, those with the smallest hashed ids, so the sample
    is bounded and the same on every run.  Rows without a grade are left out.
    """
    graded = grades.where(F.col("grade").isNotNull()).select("doc_id", F.col("grade").cast("int"))
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ratings)
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = rated.select("text", "grade").toArrow().sort_by([("grade", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return fit_ordinal(texts, sample["grade"].to_numpy().astype(np.int64), n_grades)


def score_quality(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``top_probability`` (of the highest grade) for every document.

    A null or empty text has no features and gets the probabilities of score zero.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES // 4):
            tails = model.tails(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                ["doc_id", "expected_grade", "top_probability"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, expected_grade double, top_probability double")


def keep_good(documents: DataFrame, model: OrdinalModel, least_top_probability: float) -> DataFrame:
    """Documents whose highest grade is at least that probable, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES // 4):
            yield batch.filter(pa.array(model.tails(batch.column("text"))[:, -1] >= least_top_probability))

    return documents.mapInArrow(keep, documents.schema)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Ratings on one scale: 0 for toxic texts, 1 for other low-quality ones, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
