"""Exact duplicates against a plain grouping in Python."""

import hashlib
import string
from collections import defaultdict

from tardyjet.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _digest(text):
    return hashlib.sha256((text or "").translate(_LOWER).encode()).hexdigest()


# made-up texts: null and empty are equal, É and é are not
TEXTS = [None, "", " ", "One text", "ONE text", "one text ", "École", "école", "ÉCOLE", "x" * 100_000, "X" * 100_000]
ROWS = [(i, text) for i, text in enumerate(TEXTS * 3 + [f"only once {i}" for i in range(200)])]


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_every_row_names_the_largest_id_of_its_text(spark):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[_digest(text)].append(doc_id)
    expected = {(i, max(g), len(g), i == max(g), _digest(t)) for i, t in ROWS for g in [groups[_digest(t)]]}
    got = [tuple(r) for r in exact_duplicates(_table(spark, ROWS)).collect()]
    assert len(got) == len(ROWS) and set(got) == expected


def test_dropping_keeps_one_whole_row_per_text(spark):
    docs = _table(spark, ROWS).selectExpr("*", "doc_id * 2 as repeated", "'x' as text_sha256", "1 as slot_a", "'y' as doc")
    kept = drop_exact_duplicates(docs)
    last = {_digest(t): i for i, t in ROWS}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(last.values())
    assert all(r.repeated == 2 * r.doc_id for r in kept.collect())


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "a"), (1, "A"), (1, "a"), (None, "b"), (None, "B")]
    got = sorted(map(tuple, exact_duplicates(_table(spark, rows)).drop("text_sha256").collect()), key=repr)
    assert got == sorted([(None, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (None, None, 2, True), (None, None, 2, True)], key=repr)
    assert drop_exact_duplicates(_table(spark, rows)).count() == 2


def test_empty_table(spark):
    assert exact_duplicates(_table(spark, [])).count() == 0
    assert drop_exact_duplicates(_table(spark, [])).count() == 0
