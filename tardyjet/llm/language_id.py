"""Language identification with a string kernel.

Two texts are alike by the distinct byte n-grams they share, over a blend of n-gram lengths. A
text is described by its likeness to a few landmark texts (the Nyström approximation), and ridge
regression in that space separates each language from the rest. Whole batches are scored by
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardyjet.llm.storage import release_memory, releasing

LENGTHS = (1, 2, 3)
SPECTRUM_BITS = 14
UNKNOWN = "und"

# Texts are described this many at a time, which bounds the dense matrix of their n-grams.
_ROWS = 256

# A-Z become a-z; digits, punctuation and blanks all become one blank.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks as rows of 0 and 1 per n-gram slot, and one weight per landmark and language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def spectra(texts: pa.Array) -> Iterator[np.ndarray]:
    """Which n-gram slots occur in each text, as rows of 0 and 1 for up to ``_ROWS`` texts."""
    texts = texts.cast(pa.large_string())
    for start in range(0, len(texts), _ROWS):
        part = texts[start : start + _ROWS]
        present = np.zeros((len(part), 1 << SPECTRUM_BITS), dtype=np.uint8)
        for row, text in zip(present, part, strict=True):
            if text.is_valid:
                _mark(row, np.frombuffer(text.as_buffer(), dtype=np.uint8))
        yield present


def _mark(row: np.ndarray, data: np.ndarray, block: int = 1 << 20) -> None:
    for start in range(0, len(data), block):
        codes = _FOLD[data[start : start + block + max(LENGTHS) - 1]]
        gram = np.zeros(len(codes), dtype=np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            gram = gram[: len(codes) - n + 1] << np.uint32(8) | codes[n - 1 :]
            if n in LENGTHS:
                row[(gram + np.uint32(n << 24)) * np.uint32(2654435761) >> np.uint32(32 - SPECTRUM_BITS)] = 1


def _kernel(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both numbers of n-grams."""
    marks, rows = landmarks.astype(np.float32), []
    for start in range(0, len(present), _ROWS):
        texts = present[start : start + _ROWS].astype(np.float32)
        norm = np.sqrt(np.outer(texts.sum(axis=1), marks.sum(axis=1)))
        rows.append(texts @ marks.T / np.maximum(norm, 1))
    return np.concatenate(rows) if rows else np.zeros((0, len(marks)), dtype=np.float32)


def fit_kernel(present: np.ndarray, languages: list[str], landmarks_each: int, ridge: float) -> LanguageModel:
    """One-versus-rest kernel ridge regression; the first texts of each language are landmarks."""
    names, labels = np.unique(np.array(languages, dtype=object), return_inverse=True)
    chosen = np.concatenate([np.flatnonzero(labels == i)[:landmarks_each] for i in range(len(names))])
    landmarks = present[chosen]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = _kernel(present, landmarks) @ to_features
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = 1 / np.bincount(labels)[labels][:, None]  # each language counts alike
    gram = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
    return LanguageModel(list(names), landmarks, to_features @ np.linalg.solve(gram, features.T @ (targets * weight)))


def classify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Each text's language and a confidence; ``und`` and 0 if it has no letter."""
    names: list[str] = []
    scores = []
    for present in spectra(texts):
        if not model.languages:
            names += [UNKNOWN] * len(present)
            scores.append(np.zeros(len(present)))
            continue
        margins = np.exp(4 * np.clip(_kernel(present, model.landmarks) @ model.weights, -2, 2))
        best = margins.argmax(axis=1)
        names += [model.languages[i] for i in best]
        scores.append(margins[np.arange(len(best)), best] / margins.sum(axis=1))
    scores = np.concatenate(scores) if scores else np.zeros(0)
    for i, text in enumerate(texts):
        if not text.is_valid or not any(map(str.isalpha, text.as_py())):
            names[i], scores[i] = UNKNOWN, 0.0
    return names, scores


def fit_language_id(
    docs: DataFrame,
    examples_each: int = 500,
    landmarks_each: int = 24,
    max_examples: int = 8_000,
    ridge: float = 1e-3,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Learns the languages named in ``language_column`` from the rows of ``docs`` that have one.

    Up to ``examples_each`` texts of each language are used, and ``max_examples`` in all, picked
    by a hash of their id. The driver receives only which n-gram slots each has: 2 KB a text.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).cast("string").alias("text")
    ).where("id is not null and language is not null")
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    picked = (
        labelled.select("id", "language")
        .withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= examples_each)
        .orderBy("rank", "language")
        .limit(max_examples)
    )
    found = (
        labelled.join(F.broadcast(picked), ["id", "language"])
        .where("text is not null")
        .select("id", "language", "text")
        .mapInArrow(releasing(_packed_spectra), "id long, language string, spectrum binary")
        .toArrow()
        .sort_by([("language", "ascending"), ("id", "ascending")])
    )
    if not found.num_rows:
        return LanguageModel([], np.zeros((0, 1 << SPECTRUM_BITS), dtype=np.uint8), np.zeros((0, 0)))
    bits = np.frombuffer(b"".join(found["spectrum"].to_pylist()), dtype=np.uint8).reshape(found.num_rows, -1)
    return fit_kernel(np.unpackbits(bits, axis=1), found["language"].to_pylist(), landmarks_each, ridge)


def _packed_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [row.tobytes() for present in spectra(batch.column(2)) for row in np.packbits(present, axis=1)]
        arrays = [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["id", "language", "spectrum"])


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, the likeliest language, and ``score``, from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model has no language.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = classify(texts, model)
        release_memory()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])

    return predict(text.cast("string"))
