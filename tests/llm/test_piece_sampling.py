"""Sampled segmentations: exact round trips, no repeats, and the right frequencies."""

import os
import random
from collections import Counter, defaultdict
from itertools import product
from math import exp

from tardyjet.llm.piece_sampling import Pieces, sampled_segmentations


def _pieces():
    return Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_samples_are_distinct_and_decode_to_the_text(spark):
    texts = [None, "", " ", "late  flights", "a▁b ￿", "東京 🙂\n\tx", "the plane " * 2000, "a", "delaydelay" * 3000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").selectExpr("*", "1 as ids")
    found = defaultdict(list)
    for row in sampled_segmentations(docs).collect():
        found[row.doc_id].append(row)
    pieces = _pieces()
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        rows = found[doc_id]
        assert rows and len({tuple(r.ids) for r in rows}) == len(rows) <= 4
        assert all(pieces.decode(r.ids) == (text or "") and 0 <= r.inclusion <= 1 for r in rows)
    assert sampled_segmentations(docs.limit(0)).count() == 0


def test_first_samples_follow_the_probabilities():
    pieces, seen, chance = _pieces(), Counter(), {}
    for i in range(4000):
        ids, log_probability, _ = pieces.sample("gate", 1, random.Random(i))[0]
        seen[tuple(ids)] += 1
        chance[tuple(ids)] = exp(log_probability)
    assert all(abs(n / 4000 - chance[ids]) < 0.04 for ids, n in seen.items())


def _segmentations(pieces, text):
    """Every way to cut the text: ids and weight."""
    if not text:
        return {(): 1.0}
    return {
        (piece, *more): exp(weight) * rest
        for length, piece, weight in pieces.starting(text, 0)
        for more, rest in _segmentations(pieces, text[length:]).items()
    }


def test_pairs_are_drawn_without_replacement():
    pieces, draws = _pieces(), 6000
    weights = _segmentations(pieces, "▁xq▁gate")
    whole = sum(weights.values())
    chance = {ids: w / whole for ids, w in weights.items()}
    pairs, included = Counter(), defaultdict(float)
    for i in range(draws):
        (a, log_a, score_a), (b, log_b, score_b) = pieces.sample("xq gate", 2, random.Random(i))
        a, b = tuple(a.tolist()), tuple(b.tolist())
        assert abs(exp(log_a) - chance[a]) < 1e-9 and abs(exp(log_b) - chance[b]) < 1e-9
        pairs[a, b] += 1
        included[a] += 1 / score_a
        included[b] += 1 / score_b
    for a, b in product(sorted(chance, key=chance.get)[-6:], repeat=2):
        if a != b:
            assert abs(pairs[a, b] / draws - chance[a] * chance[b] / (1 - chance[a])) < 0.025
    # weighted by its inclusion score, each segmentation counts once a draw on average
    likely = [ids for ids in chance if chance[ids] > 0.05]
    assert likely and all(abs(included[ids] / draws - 1) < 0.15 for ids in likely)


def test_repeated_rows_are_drawn_alike(spark):
    docs = spark.createDataFrame([(1, "late again")] * 2 + [(2, "late again")], "doc_id long, text string")
    rows = [tuple(map(str, r)) for r in sampled_segmentations(docs).where("doc_id = 1").collect()]
    assert len(rows) == 8 and len(set(rows)) == 4
