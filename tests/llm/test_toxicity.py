"""Toxicity scores on texts that weren't learned from, and on odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardyjet.llm.toxicity import FtrlSettings, fit_ftrl, fit_toxicity, toxicity_score

# made-up words stand for insults
_BAD = ["grobnik", "slurfel", "vomputz"]


def _rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randint(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(_BAD).upper()
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_learns_to_tell_unseen_texts_apart(spark):
    seen = spark.createDataFrame(_rows(900, 1), "doc_id long, text string, toxic int")
    model = fit_toxicity(seen.drop("toxic"), seen.select("doc_id", "toxic"))
    assert 0 < len(model.features) < 20_000
    unseen = spark.createDataFrame(_rows(300, 2), "doc_id long, text string, toxic int")
    right = unseen.where((toxicity_score(F.col("text"), model) >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 285


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "grobnik you"), (2, "fine day"), (3, None), (4, ""), (None, "grobnik"), (1, "grobnik you"), (5, "fine " * 300_000)],
        "doc_id long, text string",
    ).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    scores = [r[0] for r in docs.select(toxicity_score(F.col("text"), fit_toxicity(docs, labels))).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)


def test_without_examples_every_text_is_clean(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.where(toxicity_score(F.col("text"), model) < 0.5).count() == 2
    assert docs.limit(0).select(toxicity_score(F.col("text"), model)).count() == 0


def test_updates_follow_the_published_algorithm():
    """Each weight against the per-coordinate FTRL-proximal steps, one at a time."""
    rng, s = random.Random(6), FtrlSettings(alpha=0.3, beta=0.8, l1=0.4, l2=0.2)
    examples = [(sorted(rng.sample(range(12), rng.randrange(5))), rng.randrange(2)) for _ in range(80)]
    n, z = [0.0] * 13, [0.0] * 13

    def weight(i):
        return 0.0 if abs(z[i]) <= s.l1 else -(z[i] - math.copysign(s.l1, z[i])) / ((s.beta + math.sqrt(n[i])) / s.alpha + s.l2)

    for features, label in examples:
        used = [*features, 12]
        gradient = 1 / (1 + math.exp(-sum(map(weight, used)))) - label
        for i, w in [(i, weight(i)) for i in used]:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / s.alpha
            z[i] += gradient - sigma * w
            n[i] += gradient**2
    model = fit_ftrl(((np.array(f, dtype=np.int32), y) for f, y in examples), s)
    kept = [i for i in range(12) if weight(i)]
    assert model.features.tolist() == kept and 0 < len(kept) < 12
    assert [*model.weights, model.bias] == pytest.approx([weight(i) for i in [*kept, 12]])
