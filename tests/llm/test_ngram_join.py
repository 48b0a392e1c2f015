"""The similarity join against comparing every two sets in Python."""

import random
import re

import pytest

from tardyjet.llm.ngram_join import drop_near_duplicates, near_duplicates

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, words):
    found = _WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}


def _expected(rows, words, percent):
    sets = {i: _shingles(t, words) for i, t in rows}
    component = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {(i, len(sets[i]), component[i]) for i in ids}


def _corpus():
    """Made-up texts with copies that differ by a few words, chains of them, and odd ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "two  WORDS", "É é", "é é", "a b c", "A b\tc"]
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 80))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(60_000)))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_components_match_all_pairs(spark, words, percent):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as size", "2 as gram", "3 as a", "4 as component")
    got = [tuple(r) for r in near_duplicates(docs, words, percent).collect()]
    assert len(got) == len(rows)
    assert set(got) == _expected(rows, words, percent)


def test_dropping_keeps_the_smallest_id_of_each_component(spark):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text as grams", "doc_id as _slot")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in _expected(rows, 5, 80)})


def test_rows_without_an_id_repeated_rows_and_no_rows(spark):
    text = "the same six words every time"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == [(4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, None)]
    assert sorted((r.doc_id for r in drop_near_duplicates(docs).collect()), key=repr) == [4, 4, None]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0
