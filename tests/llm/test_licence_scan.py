"""Licence places against a plain search word by word."""

import random
import re

from tardyjet.llm import licence_scan
from tardyjet.llm.licence_scan import MENTIONS, Template, scan_licences
from tardyjet.llm.queries import licences_of

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    at = [(i, p) for p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    labels = ",".join(sorted({PHRASES[p] for _, p in at}))
    return len(words), len(at), min(starts, default=None), max(starts, default=None), labels


def test_mentions_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(licence_scan, "_RUN_BYTES", 50)  # phrases cross the borders of runs
    rng = random.Random(3)
    bag = ["cc", "CC", "by", "all", "rights", "Reserved", "general", "public", "license", "été", "x9", "İ", "½"]
    texts = ["".join(rng.choice(bag) + rng.choice([" ", "-", ". ", "\n", " "]) for _ in range(rng.randint(0, 400))) for _ in range(200)]
    texts += [None, "", "...", "cc by", "cc by " * 5000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as found", "'x' as n_words")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licences_of(docs).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def test_notices_need_their_key_phrases_in_place(spark):
    template = Template("made-up", "we let you copy this widget for free if you keep this notice", ("copy this widget", "keep this notice"))
    texts = [
        "Hello. We let you copy this widget, for free, if you keep this notice!",
        "We let all of you copy this widget if you please keep this notice.",
        "copy this widget " + "and so on " * 20 + "keep this notice",
        "we let you copy this widget for free",
        "keep this notice if you copy this widget",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.found for r in scan_licences(docs, [template], slack=3).collect()}
    assert [len(got[i]) for i in range(5)] == [1, 1, 0, 0, 0]
    assert got[0][0].score == 1.0 and got[0][0].first_word == 1 and 0.5 < got[1][0].score <= 1


def test_known_licences_and_odd_tables(spark):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "mit, apache"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = [(r.labels, r.base_labels, r.score) for r in licences_of(docs).collect()]
    assert sorted(got) == [("", "", 0.0), ("apache-2.0", "", 1.0), ("cc-by,cc-by-nc", "cc-by", 1.0), ("mit", "", 1.0)]
    assert licences_of(docs.limit(0)).count() == 0
    assert len(MENTIONS) == len(PHRASES)
