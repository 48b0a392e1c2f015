"""The search against computing every inner product."""

import random

import pytest

from tardyjet.llm import metric_search
from tardyjet.llm.metric_search import top_inner_products


def _expected(items, queries, k):
    items = {(i, tuple(v)) for i, v in items}
    rows = set()
    for q, vector in {(i, tuple(v)) for i, v in queries}:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, v in items if i != q)
        rows |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return rows


@pytest.mark.parametrize("tree_size, regions", [(8192, 256), (64, 256), (32, 3)])
def test_matches_all_products(spark, monkeypatch, tree_size, regions):
    monkeypatch.setattr(metric_search, "TREE_SIZE", tree_size)
    monkeypatch.setattr(metric_search, "MAX_REGIONS", regions)
    monkeypatch.setattr(metric_search, "PAGE_SIZE", 16)
    rng = random.Random(5)
    centres = [[rng.randint(-60, 60) for _ in range(12)] for _ in range(8)]
    items = [(i, [x + rng.randint(-4, 4) for x in rng.choice(centres)]) for i in range(600)]
    items += [(i, [7] * 12) for i in range(600, 700)]  # copies, so ties
    items += [(700, [0] * 12), (701, [900] * 12)]
    queries = [x for x in items if x[0] % 20 == 0]
    table, asked = (spark.createDataFrame(x, "vec_id long, vector array<long>") for x in (items, queries))
    got = [tuple(r) for r in top_inner_products(table, asked, 20).collect()]
    assert len(got) == 20 * len(queries) and set(got) == _expected(items, queries, 20)


def test_few_and_odd_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 4]), (2, None), (3, [1, None]), (None, [1, 1]), (4, []), (5, [-1, -1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "1 as region", "2 as copy")
    got = sorted(map(tuple, top_inner_products(table, table.where("vec_id in (0, 2)"), 20).collect()))
    assert got == [(0, 1, 1, 11), (0, 2, 4, 0), (0, 3, 5, -3)]
    assert top_inner_products(table.limit(0), table, 20).count() == 0
    assert top_inner_products(table, table.limit(0), 20).count() == 0
