"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression fitted by the follow-the-regularised-leader method: every
coordinate has its own learning rate, and the L1 term keeps a weight at exactly zero until the
evidence for it is strong. What is left is small enough to travel with each task.

A text's features are the presence of its words, word beginnings, pairs of neighbouring words and
pairs with one word between them, each hashed to one of ``BUCKETS`` coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointclust.llm.word_hashes import Words, mix, within, words_of

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
_KINDS = [np.uint64(0x517CC1B727220A95 * k % (1 << 64)) for k in (1, 3, 5, 7)]


@dataclass
class ToxicityModel:
    """Non-zero weights by coordinate, at most ``BUCKETS`` of them, and the intercept."""

    positions: np.ndarray
    weights: np.ndarray
    intercept: float


def _coordinates(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(coordinate, text number) of every feature occurrence of a run of texts."""
    text_of = np.repeat(np.arange(len(words.bounds) - 1), words.counts)
    h = words.hashes
    two, three = within(words.bounds, 2), within(words.bounds, 3)
    keys = [h ^ _KINDS[0], words.stems ^ _KINDS[1],
            h[two] * np.uint64(3) + h[two + 1] + _KINDS[2],
            h[three] * np.uint64(5) + h[three + 2] + _KINDS[3]]
    shift = np.uint64(64 - BUCKET_BITS)
    return (np.concatenate([mix(k) >> shift for k in keys]).astype(np.int64),
            np.concatenate([text_of, text_of, text_of[two], text_of[three]]))


def _feature_lists(column: pa.Array) -> list[bytes]:
    """Per text its distinct coordinates, sorted, as little-endian 32-bit integers."""
    out: list[bytes] = []
    for words in words_of(column):
        at, text_of = _coordinates(words)
        keys = np.unique((text_of << BUCKET_BITS) | at)
        ends = np.searchsorted(keys, np.arange(1, len(words.bounds)) << BUCKET_BITS)
        features = (keys & (BUCKETS - 1)).astype("<u4")
        out += [part.tobytes() for part in np.split(features, ends[:-1])]
    return out


def fit_weights(examples: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
                l1: float = 5.0, l2: float = 1.0) -> tuple[np.ndarray, float]:
    """One pass per epoch over (coordinates, label); returns the weights and the intercept."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        strength = np.where(at == BUCKETS, 0.0, l1)
        pull = np.abs(z[at]) - strength
        return np.where(pull > 0, -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for features, label in examples:
            at = np.append(features, BUCKETS).astype(np.int64)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    fitted = weights(np.arange(BUCKETS + 1))
    return fitted[:-1], float(fitted[-1])


def train_toxicity(examples: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                   max_rows: int = 12_000) -> ToxicityModel:
    """Fit the model to labelled texts.

    ``max_rows`` bounds the sample that is learnt from: with more labelled rows than that, those
    with the smallest hashes of ``key`` are taken, about that many. Features are extracted where the
    rows are; only their coordinates go to the one task that fits. Rows without a label are left
    out; NULL and empty texts only teach the intercept. With no labelled row every score is 0.
    """
    labelled = examples.where(F.col(label).isNotNull())
    total = labelled.select(label).count()
    share = min(1.0, max_rows / max(total, 1))
    drawn = (F.xxhash64(F.col(key)).bitwiseAND(F.lit((1 << 31) - 1)) < int(share * (1 << 31)))
    features = F.arrow_udf(lambda column: pa.array(_feature_lists(column), pa.binary()), "binary")
    ready = (labelled.where(drawn)
             .select(F.xxhash64(key).alias("turn"), F.col(label).cast("int").alias("label"), F.lower(text).alias("text"))
             .select("turn", "label", features("text").alias("features"))
             .repartition(1).sortWithinPartitions("turn", "label", "features"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(np.frombuffer(f, "<u4"), y) for b in batches
                for f, y in zip(b.column("features").to_pylist(), b.column("label").to_pylist())]
        if seen:
            weights, intercept = fit_weights(seen)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(weights[at], intercept))],
                                             ["position", "weight"])

    rows = ready.mapInArrow(fit, "position long, weight double").toPandas()
    if rows.empty:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), -np.inf)
    inner = rows[rows.position >= 0]
    return ToxicityModel(inner.position.to_numpy(), inner.weight.to_numpy(), float(rows[rows.position < 0].weight.iloc[0]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, from its whole length. NULL and empty texts get the
    intercept's probability."""

    def score(column: pa.Array) -> pa.Array:
        dense = np.zeros(BUCKETS, dtype=np.float32)
        dense[model.positions] = model.weights
        sums = np.full(len(column), model.intercept)
        for words in words_of(column):
            at, text_of = _coordinates(words)
            known = dense[at] != 0
            keys = np.unique((text_of[known] << BUCKET_BITS) | at[known])
            sums[words.first:words.first + len(words.bounds) - 1] += np.bincount(
                keys >> BUCKET_BITS, dense[keys & (BUCKETS - 1)], len(words.bounds) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))) if np.isfinite(model.intercept) else np.zeros(len(column)))

    return F.arrow_udf(score, "double")(F.lower(text))
