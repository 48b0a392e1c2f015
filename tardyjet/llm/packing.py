"""Packs tokenised documents into sequences of a fixed number of tokens.

How well pieces fit together depends on their lengths only, and there are no more lengths than
tokens in a sequence. So the packing is planned on the count of pieces of each length, first by
dominance reduction and then by best fit, and the plan is applied to all pieces in parallel.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardyjet.llm.storage import releasing, stored
from tardyjet.session import bounded_broadcast

# The words whose ids each Python worker remembers.
CACHED_WORDS = 100_000

# Pieces that leave a task together, which bounds the memory that their token ids take.
BATCH_PIECES = 2_000

_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document is tokenised by ``byte_bpe_50k`` of ``tokenizer_dir`` (by default the folder
    that TOKENIZER_DIR names) and closed by ``end_id``. Documents of up to ``capacity`` tokens
    stay whole. Longer ones are cut into pieces of ``capacity`` tokens, of which the first may be
    shorter. ``offset`` is the piece's place in its sequence, without gaps. ``with_ids`` adds the
    token ids themselves.

    A null text counts as empty and is one piece holding only ``end_id``. Rows that repeat an id
    are packed as documents of their own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
    pieces = stored(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
            releasing(_pieces(folder, capacity, end_id, with_ids)), schema + ", ids array<int>" * with_ids
        ),
        "token-pieces",
    )
    # a piece's rank among all of its length: those of earlier tasks, then its place in its own
    counted = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    plan = plan_packing(counts, capacity)
    # a row per task and length: on most corpora few enough that the pieces needn't be shuffled
    ranked = pieces.join(bounded_broadcast(counted), ["task", "length"]).withColumn("place", F.col("place") + F.col("before"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "place"] + ["ids"] * with_ids
    return ranked.select(*names).mapInArrow(
        releasing(_placed(plan)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long" + ", ids array<int>" * with_ids,
    )


class _WordIds(dict):
    """Token ids, as bytes, of a blank followed by a word."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("blanks in a row are tokenised together")
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = _as_bytes(self.encode(" " + word))
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


_ENCODERS: dict[str, tuple] = {}


def _encoder(folder: str):
    """A function from a text to its ids as bytes; kept by the worker between tasks.

    The vocabulary never joins two words over the blank between them, so words are encoded one
    by one and looked up when they return. Texts with several blanks in a row are encoded whole.
    """
    if folder not in _ENCODERS:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        coding = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        _ENCODERS[folder] = coding.encode_ordinary, _WordIds(coding.encode_ordinary)
    encode, words = _ENCODERS[folder]

    def ids_of(text: str) -> bytes:
        if _SPECIAL in text:
            return _as_bytes(_full_tokenizer(folder).encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        if rest and not first[-1:].isspace():
            try:
                return b"".join([_as_bytes(encode(first)), *map(words.__getitem__, rest)])
            except ValueError:
                pass
        return _as_bytes(encode(text))

    return ids_of


@functools.cache
def _full_tokenizer(folder: str):
    """The tokenizer that knows special tokens; few texts name one, so it is loaded when the first does."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _pieces(folder: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = _encoder(folder), _as_bytes([end_id])
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"] + ["ids"] * with_ids
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = ids_of(text.as_py() or "") + end
                size = len(ids) // 4
                start, stop, piece = 0, size % capacity or capacity, 0
                while start < size:
                    part = ids[4 * start : 4 * stop]
                    length = stop - start
                    row = (doc_id, piece, start, length, zlib.crc32(part), task, seen[length])
                    rows.append(row + (np.frombuffer(part, dtype="<i4"),) * with_ids)
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
                if len(rows) >= BATCH_PIECES:
                    yield _piece_batch(rows, names)
                    rows = []
            yield _piece_batch(rows, names)

    return run


_TYPES = {"piece": pa.int32(), "task": pa.int32(), "ids": pa.list_(pa.int32())}


def _piece_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), _TYPES.get(n, pa.int64())) for c, n in zip(columns, names, strict=True)], names=names
    )


def _placed(plan: np.ndarray):
    """Looks up each piece's sequence and offset by its length and its rank among that length."""
    keys = plan["length"] << 44 | plan["first_rank"]
    order = np.argsort(keys)
    plan, keys = plan[order], keys[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("place").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, side="right") - 1
            found = plan[at]
            columns = {n: batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns["sequence_id"] = pa.array(found["first_sequence"] + rank - found["first_rank"])
            columns["offset"] = pa.array(np.ascontiguousarray(found["offset"]))
            if "ids" in batch.schema.names:
                columns["ids"] = batch.column("ids")
            yield pa.RecordBatch.from_pydict(columns)

    return run


_RUN = np.dtype([(n, np.int64) for n in ("length", "first_rank", "count", "first_sequence", "offset")])


def plan_packing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Runs of equal placements for ``counts[length]`` pieces of each length.

    A run says: the pieces of this length with ranks ``first_rank`` and up, ``count`` of them, go
    to as many consecutive sequences from ``first_sequence``, at ``offset``. The work depends on
    the number of lengths and not on the number of pieces.
    """
    plan = _Plan(counts, capacity)
    for length in range(capacity, 0, -1):
        while plan.left[length] and (partners := _dominating(plan.left, length, capacity)) is not None:
            plan.fix([length, *partners])
    plan.best_fit()
    return np.array(plan.runs, dtype=_RUN)


class _Plan:
    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.next_rank = counts.astype(np.int64), np.zeros(capacity + 1, dtype=np.int64)
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, times: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.next_rank[length]), times, sequence, offset))
        self.next_rank[length] += times
        self.left[length] -= times

    def fix(self, lengths: list[int]) -> None:
        """Fills sequences with one piece of each length, as often as the pieces allow."""
        times = min(int(self.left[x]) // lengths.count(x) for x in lengths)
        offset = 0
        for length in lengths:
            self.place(length, times, self.sequences, offset)
            offset += length
        self.sequences += times

    def best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence with room for it."""
        open_: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence, number of sequences
        for length in range(self.capacity, 0, -1):
            while left := int(self.left[length]):
                room = min((r for r in open_ if r >= length), default=None)
                if room is None:
                    room, first, number = self.capacity, self.sequences, left
                else:
                    first, number = open_[room].pop()
                    if not open_[room]:
                        del open_[room]
                each = room // length
                used = min(number, left // each) or 1
                each = min(each, left)
                for i in range(each):
                    self.place(length, used, first, self.capacity - room + i * length)
                if room == self.capacity:
                    self.sequences += used
                elif used < number:
                    open_.setdefault(room, []).append((first + used, number - used))
                if rest := room - each * length:
                    open_.setdefault(rest, []).append((first, used))


def _dominating(left: np.ndarray, length: int, capacity: int) -> list[int] | None:
    """Pieces that fill up a sequence with one of ``length`` at least as well as any others.

    A set dominates another if the other's pieces can be put in place of its own, so some best
    packing contains it. None if no such set of up to two pieces is certain.
    """
    room = capacity - length
    others = left[: room + 1].copy()
    if length <= room:
        others[length] -= 1
    sizes = np.flatnonzero(others > 0)
    if not len(sizes):
        return []
    longest = int(sizes[-1])
    if longest == room:
        return [longest]
    few = np.repeat(sizes[:3], np.minimum(others[sizes[:3]], 3))[:3].tolist()
    if len(few) < 2 or few[0] + few[1] > room:
        return [longest]
    if len(few) > 2 and sum(few) <= room:
        return None
    pairs = []  # for each longer piece, the longest second one
    for a in sizes.tolist():
        fitting = sizes[sizes <= min(a, room - a)]
        if len(fitting) and fitting[-1] == a and others[a] < 2:
            fitting = fitting[:-1]
        if len(fitting):
            pairs.append((a, int(fitting[-1])))
    if all(a + b <= longest for a, b in pairs):
        return [longest]
    best = next(((a, b) for a, b in pairs if a == longest), None)
    if best and all(b <= best[1] or a + b <= longest for a, b in pairs):
        return list(best)
    return None
