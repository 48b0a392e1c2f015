"""Hard negatives against comparing all vectors, and the curve against its defining property."""

import random

import numpy as np
import pytest

from tardyjet.llm import hard_negatives as module
from tardyjet.llm.hard_negatives import hard_negatives, hilbert_keys

KIND = "vec_id long, label int, vector array<long>, is_anchor boolean"


def _expected(items):
    rows = set()
    for a, label, v, is_anchor in items:
        if not is_anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w, _ in items if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(s, i) for s, i, other in scored if other != label and 50 * -p_score <= 100 * -s <= 95 * -p_score][:3]
            rows |= {(a, p, rank, i, -p_score, -s) for rank, (s, i) in enumerate(fitting, 1)}
    return rows


@pytest.mark.parametrize("block,group", [(4096, 512), (64, 8)])
def test_matches_all_products(spark, monkeypatch, block, group):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    monkeypatch.setattr(module, "ANCHOR_ROWS", group)
    monkeypatch.setattr(module, "ZONES", 4)
    rng = random.Random(7)
    centres = [[rng.randint(-200, 200) for _ in range(10)] for _ in range(6)]
    items = []
    for i in range(900):
        kind = rng.randrange(6)
        items.append((i, kind if i % 7 else (kind + 1) % 6, [x + rng.randint(-60, 60) for x in centres[kind]], i % 20 == 0))
    items += [(i, i % 3, [50] * 10, i % 20 == 0) for i in range(900, 1100)]  # copies, so ties
    items += [(1100, 9, [1] * 10, True), (1101, 8, [0] * 10, True)]  # an anchor alone in its label, and one that all score 0 with
    table = spark.createDataFrame(items, KIND).selectExpr("*", "1 as block", "'x' as place")
    got = [tuple(r) for r in hard_negatives(table).collect()]
    expected = _expected(items)
    assert len(expected) > 300 and len(got) == len(expected) and set(got) == expected


def test_few_and_odd_rows(spark):
    rows = [(0, 1, [10, 0], True), (0, 1, [10, 0], True), (1, 1, [10], False), (2, 2, [8, 1], None), (3, 2, [4, 9], False)]
    rows += [(4, 2, None, True), (5, None, [9, 9], True), (None, 1, [1, 1], True), (6, 2, [9, None], True), (7, 2, [3, 0], False)]
    table = spark.createDataFrame(rows, KIND)
    assert [tuple(r) for r in hard_negatives(table).collect()] == [(0, 1, 1, 2, 100, 80)]
    assert hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives(table.where("not is_anchor")).count() == 0


def test_curve_visits_neighbouring_cells():
    for width, bits in [(2, 3), (3, 2), (5, 2)]:
        side = 1 << bits
        cells = np.stack(np.meshgrid(*[np.arange(side)] * width), -1).reshape(-1, width)
        keys = hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
