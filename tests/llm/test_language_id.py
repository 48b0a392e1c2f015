"""Languages of texts that weren't learned from, and of odd rows."""

import random

from pyspark.sql import functions as F

from tardyjet.llm.language_id import UNKNOWN, fit_language_id, language_of

# made-up syllables give each invented language its own spelling
_SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["scht", "ung", "ber", "lich"], "cc": ["ção", "nho", "eira", "ão"]}


def _rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(_SYLLABLES))
        words = ["".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 50))]
        rows.append((i, " ".join(words), lang))
    return rows


def test_tells_unseen_texts_apart(spark):
    model = fit_language_id(spark.createDataFrame(_rows(300, 1), "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame(_rows(200, 2), "doc_id long, text string, truth string")
    found = unseen.select("truth", language_of(F.col("text"), model).alias("found")).collect()
    assert sum(r.truth == r.found.lang for r in found) >= 196
    assert all(0 <= r.found.score <= 1 for r in found)


def test_odd_rows(spark):
    rows = _rows(40, 3) + [(None, "ka lo", "aa"), (50, None, "aa"), (51, "", "bb"), (52, "12 - 3!", None), (54, "½ ² ① _", None), (53, "lo" * 1_500_000, None), (0, "ka", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as id", "2 as language", "3 as rank")
    found = docs.select("doc_id", "text", language_of(F.col("text"), fit_language_id(docs)).alias("found")).collect()
    assert len(found) == len(rows)
    unknown = {r.doc_id for r in found if r.found.lang == UNKNOWN}
    assert unknown == {50, 51, 52, 54}
    assert all(r.found.score == 0 for r in found if r.found.lang == UNKNOWN)


def test_without_examples_no_language_is_found(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert docs.select(language_of(F.col("text"), fit_language_id(docs)).alias("x")).first().x.lang == UNKNOWN
    assert docs.limit(0).select(language_of(F.col("text"), fit_language_id(docs.limit(0)))).count() == 0
