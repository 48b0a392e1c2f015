"""Toxicity scores from logistic regression trained by FTRL-proximal.

Features are hashed words and their stems, word pairs, and pairs that skip a word. Each has its own learning
rate, and L1 regularisation keeps most weights at exactly zero, so the model that is sent to the
scoring tasks is a short list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.llm.storage import release_memory, releasing, stored
from tardyjet.llm.word_hashing import distinct, mix, word_hashes

FEATURE_BITS = 20
# Words also count by their first bytes, so that inflected forms share what is learned.
STEM_BYTES = 5
# Stored features are written and read in groups of about this size.
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class FtrlSettings:
    """``alpha`` and ``beta`` set the learning rates, ``l1`` and ``l2`` the regularisation."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    epochs: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, in order, and their weights; few enough to send along."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed features of runs of texts: first text, number of texts, features, and whose they are."""
    for first, ends, (words, stems) in word_hashes(texts, letters_only=True, stem=STEM_BYTES):
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        skips = mix(words[:-2] * np.uint64(5) + words[2:])
        in_pair, in_skip = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
        features = np.concatenate([words, stems, pairs[in_pair], skips[in_skip]]) >> np.uint64(64 - FEATURE_BITS)
        owners = np.concatenate([owner, owner, owner[:-1][in_pair], owner[:-2][in_skip]])
        yield first, len(ends), features.astype(np.int64), owners


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for _, count, features, owners in _features(texts):
        keys = distinct(owners << FEATURE_BITS | features)
        bounds = np.searchsorted(keys, np.arange(count + 1) << FEATURE_BITS)
        slots = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield slots[start:end]


def fit_ftrl(examples: Iterable[tuple[np.ndarray, float]], settings: FtrlSettings = FtrlSettings()) -> ToxicityModel:
    """One weight per feature, learned from one example after the other: its features and its label."""
    n, z = (np.zeros((1 << FEATURE_BITS) + 1) for _ in range(2))
    bias = 1 << FEATURE_BITS
    for features, label in examples:
        used = np.append(features, bias)
        weights = _weights(n[used], z[used], settings)
        error = _sigmoid(weights.sum()) - label
        step = (np.sqrt(n[used] + error * error) - np.sqrt(n[used])) / settings.alpha
        z[used] += error - step * weights
        n[used] += error * error
    weights = _weights(n, z, settings)
    kept = np.flatnonzero(weights[:bias])
    return ToxicityModel(kept.astype(np.int32), weights[kept], float(weights[bias]))


def _weights(n: np.ndarray, z: np.ndarray, s: FtrlSettings) -> np.ndarray:
    pull = np.sign(z) * s.l1 - z
    return np.where(np.abs(z) <= s.l1, 0.0, pull / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Each text's probability of being toxic; a text without words gets that of the bias."""
    table = np.zeros(1 << FEATURE_BITS)
    table[model.features] = model.weights
    weighted = table != 0
    totals = np.full(len(texts), model.bias)
    for first, count, features, owners in _features(texts):
        known = weighted[features]
        keys = distinct(owners[known] << FEATURE_BITS | features[known])
        weights = table[keys & ((1 << FEATURE_BITS) - 1)]
        totals[first : first + count] += np.bincount(keys >> FEATURE_BITS, weights, minlength=count)
    return _sigmoid(totals)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learns from labelled texts: ``labels`` has an id and a label of 0 or 1.

    At most ``max_examples`` labelled rows are used, picked by a hash of their id. Their features are
    stored in the order of that hash, and one task reads them once per epoch, some at a time, so its
    memory depends neither on their number nor on their length. Labels that are null, or whose document
    is missing or has no text, are left out. Without any example every text counts as clean.
    """
    picked = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    examples = texts.join(F.broadcast(picked), "id").select("id", "label", "text")
    features = examples.mapInArrow(releasing(_example_features), "id long, label double, features array<int>")
    in_order = features.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "label").select("label", "features")
    seen = stored(in_order, "toxicity-examples", {"parquet.block.size": _BLOCK_BYTES})
    epochs = seen
    for _ in range(settings.epochs - 1):
        epochs = epochs.unionAll(seen)
    found = epochs.coalesce(1).mapInArrow(releasing(_learn(settings)), "feature int, weight double").toArrow()
    features, weights = found["feature"].to_numpy(), found["weight"].to_numpy()
    if not len(features):
        return ToxicityModel(features, weights, -35.0)
    return ToxicityModel(features[1:], weights[1:], float(weights[0]))


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [x.astype(np.int32) for x in text_features(batch.column(2))]
        arrays = [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(features, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(arrays, names=["id", "label", "features"])


def _learn(settings: FtrlSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = ((x.values.to_numpy(), y.as_py()) for batch in batches for y, x in zip(*batch.columns, strict=True))
        first = next(examples, None)
        if first is not None:
            model = fit_ftrl(chain([first], examples), settings)
            features = pa.array(np.append(-1, model.features), pa.int32())  # the bias comes first
            weights = pa.array(np.append(model.bias, model.weights), pa.float64())
            yield pa.RecordBatch.from_arrays([features, weights], names=["feature", "weight"])

    return run


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic. A null or empty text gets the bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = pa.array(score_texts(texts, model))
        release_memory()
        return scores

    return score(text.cast("string"))
