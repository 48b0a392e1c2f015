"""Licences named or quoted in texts, found by an index of rare licence words and their positions.

A template is the wording of a licence notice with the key phrases that it must hold. The rarest
words of all templates, by how many documents hold them, form the index. A text is looked up by
those of its words that are in the index: each tells where in the text a template would have to
start. Where the key phrases of a template stand in full and agree on that start, the text holds
the licence.

Words are runs of letters, digits and signs beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every byte as it counts: letters in lower case, digits and bytes beyond ASCII as they are, all others as a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# A text is taken apart in runs of about this many bytes.
_RUN_BYTES = 1 << 20


@dataclass(frozen=True)
class Template:
    """The wording of a notice; without ``key_phrases`` all of it must stand in the text."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Plain mentions, which count wherever they stand.
MENTIONS = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# The customary notices and grants of common licences.
NOTICES = (
    Template("mit", "under the MIT license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms", "are permitted provided that the following conditions are met"),
    ),
    Template(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        ("endorse or promote products derived from this software",),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
        ("distribute this software for any purpose with or without fee", "permission notice appear in all copies"),
    ),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("gnu general public license as published by the free software foundation", "version 2 of the license"),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("gnu general public license as published by the free software foundation", "version 3 of the license"),
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2.0", "Mozilla Public License, v. 2.0"),
    Template("mpl-2.0", "Mozilla Public License, version 2.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by", "Creative Commons Attribution"),
)


def _words(text: str) -> tuple[bytes, ...]:
    return tuple(text.encode().translate(_PLAIN).split())


def _runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in runs that bound the working memory."""
    plain, at = text.translate(_PLAIN), 0
    while at < len(plain):
        cut = plain.find(b" ", at + _RUN_BYTES)
        cut = len(plain) if cut < 0 else cut
        yield plain[at:cut].split()
        at = cut


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def document_frequencies(docs: DataFrame, vocabulary: Iterable[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and how many of them hold each word of a small ``vocabulary``."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in _texts(batch.column(0)):
                held: set[bytes] = set()
                for run in _runs(text):
                    held |= wanted.intersection(run)
                seen.update(held)
                seen[b""] += 1  # no word is empty: this counts the documents
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r.word): r.n for r in counted.collect()}
    return found.pop(b"", 0), found


class LicenceIndex:
    """Postings of rare licence words: the phrases and templates that hold them, and where."""

    def __init__(self, templates: Iterable[Template], documents: int, frequency: dict[bytes, int], rare_words: int, slack: int):
        self.slack = slack
        self.templates = []
        self.phrases: dict[bytes, list[tuple[tuple[bytes, ...], int]]] = defaultdict(list)

        def commonness(word: bytes) -> tuple[float, bytes]:
            return -math.log((documents + 1) / (frequency.get(word, 0) + 1)), word

        for template in templates:
            wording = _words(template.wording)
            keys = []
            for phrase in map(_words, template.key_phrases or (template.wording,)):
                at = next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)
                rarest = min(range(len(phrase)), key=lambda i: commonness(phrase[i]))
                if (phrase, rarest) not in self.phrases[phrase[rarest]]:
                    self.phrases[phrase[rarest]].append((phrase, rarest))
                keys.append((commonness(phrase[rarest]), phrase, at))
            rare = sorted(set(wording), key=commonness)[:rare_words]
            postings = [(word, i) for i, word in enumerate(wording) if word in rare]
            self.templates.append((template.label, [(phrase, at) for _, phrase, at in sorted(keys)], postings))
        self.words = set(self.phrases) | {word for _, _, postings in self.templates for word, _ in postings}
        self.overlap = max((len(p) for held in self.phrases.values() for p, _ in held), default=1) - 1

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words, and for each label found: its places, the first and last, and its best score."""
        places, positions = defaultdict(list), defaultdict(list)
        total, tail = 0, []
        for run in _runs(text):
            words = tail + run
            start = total - len(tail)  # the place in the text of words[0]
            for i, word in enumerate(words):
                if word not in self.words:
                    continue
                if i >= len(tail):
                    positions[word].append(start + i)
                for phrase, offset in self.phrases.get(word, ()):
                    first = i - offset
                    # a phrase that ends within the tail was found with the run before
                    if first >= 0 and first + len(phrase) > len(tail) and tuple(words[first : first + len(phrase)]) == phrase:
                        places[phrase].append(start + first)
            total += len(run)
            tail = words[-self.overlap :] if self.overlap else []
        found: dict[str, dict] = {}
        starts: dict[str, set[int]] = defaultdict(set)
        for label, keys, postings in self.templates:
            if any(phrase not in places for phrase, _ in keys):
                continue
            lead, lead_at = keys[0]
            for place in places[lead]:
                begin = place - lead_at
                if all(self._near(places[phrase], begin + at) for phrase, at in keys[1:]):
                    agreeing = sum(self._near(positions[word], begin + at) for word, at in postings)
                    entry = found.setdefault(label, {"label": label, "score": 0.0})
                    entry["score"] = max(entry["score"], agreeing / len(postings))
                    starts[label].add(max(begin, 0))
        for label, entry in found.items():
            entry.update(places=len(starts[label]), first_word=min(starts[label]), last_word=max(starts[label]))
        return total, [found[label] for label in sorted(found)]

    def _near(self, sorted_places: list[int], wanted: int) -> bool:
        i = bisect_left(sorted_places, wanted - self.slack)
        return i < len(sorted_places) and sorted_places[i] <= wanted + self.slack


_FOUND = pa.list_(
    pa.struct([("label", pa.string()), ("places", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])
)


def scan_licences(
    docs: DataFrame, templates: Iterable[Template] = MENTIONS + NOTICES, rare_words: int = 12, slack: int = 12
) -> DataFrame:
    """``(doc_id, n_words, found)``: the licences that each document names or quotes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``found`` has an entry per label:
    its number of ``places``, the ``first_word`` and ``last_word`` at which one starts (counted from 0),
    and a ``score`` from 0 to 1, the share of the template's rarest words that stand where they should.
    ``rare_words`` is the number of words a template is judged by; words and phrases may have moved
    by up to ``slack`` words.

    Every row gives one row, repeated rows and rows without an id too. A null text is empty: no words and
    nothing found. Word rarity is counted over all documents.
    """
    templates = tuple(templates)
    vocabulary = {word for t in templates for word in _words(t.wording)}
    index = LicenceIndex(templates, *document_frequencies(docs, vocabulary), rare_words, slack)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [index.scan(text) for text in _texts(batch.column(1))]
            columns = [batch.column(0), pa.array([n for n, _ in scanned], pa.int64()), pa.array([f for _, f in scanned], _FOUND)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    entry = "struct<label:string,places:long,first_word:long,last_word:long,score:double>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, found array<{entry}>")
