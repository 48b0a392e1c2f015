"""Repeated lines: equal and slightly changed ones go, unlike ones stay."""

import random

from tardyjet.llm.line_dedup import drop_repeated_lines, repeated_lines

_NOTICE = "all rights reserved by the owners of this invented airline and its many partners"
# made-up texts
ROWS = [
    (1, f"first words of their own here\n{_NOTICE}\nshort"),
    (2, f"{_NOTICE.upper()} 2026!\nsecond text says something else entirely\nshort"),
    (3, f"{_NOTICE.replace(' ', ' - ')}\n\nthird text is about mountains and rivers"),
    (4, None),
    (5, ""),
    (None, _NOTICE),
    (6, "one line repeated within a text\none line repeated within a text"),
]


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as line", "1 as _doc", "2 as keep")


def test_first_line_of_each_group_stays(spark):
    found = repeated_lines(_table(spark, ROWS)).collect()
    assert len(found) == sum(len(t.split("\n")) for _, t in ROWS if t is not None)
    gone = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in found if not r.kept}
    assert gone == {(2, 0): (1, 1), (2, 2): (1, 2), (3, 0): (1, 1), (6, 1): (6, 0)}
    assert all((r.keep_doc_id, r.keep_line_no) == (r.doc_id, r.line_no) for r in found if r.kept)


def test_texts_without_repeated_lines(spark):
    docs = _table(spark, ROWS)
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: ROWS[0][1],
        2: "second text says something else entirely",
        3: "\nthird text is about mountains and rivers",
        4: None,
        5: "",
        None: _NOTICE,
        6: "one line repeated within a text",
    }


def test_short_equal_lines_go(spark):
    # made-up texts
    texts = ["All rights reserved.\n\n版权所有\n12.50\n-----", "ALL RIGHTS RESERVED\n \n版权所有。\n12.51\n-----", "all rights deserved"]
    found = repeated_lines(_table(spark, list(enumerate(texts)))).collect()
    gone = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in found if not r.kept}
    assert gone == {(1, 0): (0, 0), (1, 2): (0, 2), (1, 4): (0, 4)}


def test_changed_lines_are_found_by_their_blocks(spark):
    rng = random.Random(1)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(150)) for _ in range(60)]
    rows = [(i, line) for i, line in enumerate(lines)] + [(100 + i, line[:-1] + "z") for i, line in enumerate(lines)]
    gone = {r.doc_id: r.keep_doc_id for r in repeated_lines(_table(spark, rows)).collect() if not r.kept}
    assert all(i == 100 + keep for i, keep in gone.items())
    assert len(gone) >= 30


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _changed(rng, line, edits):
    letters = list(line)
    for _ in range(edits):
        i = rng.randrange(len(letters))
        letters[i : i + 1] = rng.choice([["q"], ["q", letters[i]], []])
    return "".join(letters)


def test_changed_lines_of_ordinary_length_are_found(spark):
    # made-up lines of 8 to 30 words; one word is replaced, or letters anywhere up to a tenth of the line
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(500)]
    rows, near = [], set()
    for i in range(400):
        line = rng.choices(words, k=rng.randint(8, 30))
        text = " ".join(line)
        if i % 2:
            line[rng.randrange(len(line))] = rng.choice(words)
            other = " ".join(line)
        else:
            other = _changed(rng, text, len(text) // 10)
        rows += [(i, text), (1000 + i, other)]
        a, b = (" ".join(x.split()) for x in (text, other))
        if _distance(a, b) <= max(len(a), len(b)) // 10:
            near.add((1000 + i, i))
    gone = {(r.doc_id, r.keep_doc_id) for r in repeated_lines(_table(spark, rows)).collect() if not r.kept}
    assert len(near) > 300
    assert gone <= near
    assert len(gone) >= 0.98 * len(near), (len(gone), len(near))


def test_no_rows(spark):
    assert repeated_lines(_table(spark, [])).count() == 0
    assert drop_repeated_lines(_table(spark, [])).count() == 0
