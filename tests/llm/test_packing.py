"""Packing: every token is placed once, sequences are gapless, and few of them are used."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tardyjet.llm.packing import pack_documents, plan_packing


def _documents():
    rng = random.Random(2)
    # made-up texts with odd blanks, signs and a marker that the vocabulary knows
    odd = [None, "", " ", "  two  blanks ", "\n\n\ttabs\r\n", "naïve café 東京 🙂", "<|endoftext|> inside", "it's 12,345.67!", "end "]
    return odd + [" ".join(rng.choice(["plane", "Delay", "gate", "weather", "7", "x,"]) for _ in range(rng.randint(1, 3000))) for _ in range(60)]


def test_pieces_hold_every_token_in_order(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = _documents()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as place", "2 as length")
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for row in pack_documents(docs, with_ids=True).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, dtype="<u4").tobytes()) and row.length == len(row.ids)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        rows = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [i for r in rows for i in r.ids] == ids
        assert [r.piece for r in rows] == list(range(-(-len(ids) // 1024)))
        assert [r.start for r in rows] == [sum(x.length for x in rows[:n]) for n in range(len(rows))]
        assert all(r.length == 1024 for r in rows[1:])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r.length for rows in pieces.values() for r in rows)
    assert len(sequences) <= -(-total // 1024) * 1.1 + 1


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.doc_id for r in pack_documents(docs).collect()), key=repr) == [1, 1, None]
    assert pack_documents(docs.limit(0)).count() == 0


def _fewest(lengths, capacity):
    @cache
    def best(left):
        if not left:
            return 0
        fits = {(left[1:], capacity - left[0])}
        found = 99
        while fits:
            rest, room = fits.pop()
            found = min(found, 1 + best(rest))
            fits |= {(rest[:i] + rest[i + 1 :], room - x) for i, x in enumerate(rest) if x <= room}
        return found

    return best(tuple(sorted(lengths, reverse=True)))


def test_plans_are_valid_and_near_the_fewest_sequences():
    rng = random.Random(4)
    more = 0
    for _ in range(150):
        capacity = rng.randint(5, 20)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 8))]
        counts = np.bincount(lengths, minlength=capacity + 1) if lengths else np.zeros(capacity + 1, dtype=int)
        filled = defaultdict(list)
        ranks = defaultdict(list)
        for run in plan_packing(counts, capacity):
            for i in range(run["count"]):
                filled[int(run["first_sequence"]) + i].append((int(run["offset"]), int(run["length"])))
                ranks[int(run["length"])].append(int(run["first_rank"]) + i)
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in enumerate(counts.tolist()) if c}
        for parts in filled.values():
            ends = [0, *(o + n for o, n in sorted(parts))]
            assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
        more += len(filled) - _fewest(lengths, capacity)
    assert 0 <= more <= 5
