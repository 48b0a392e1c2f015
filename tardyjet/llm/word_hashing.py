"""Hashes of words and of word n-grams for whole columns of text at a time.

A word is a run of bytes other than space and the control characters 9 to 13, or on request a
run of letters; A-Z count as a-z. Texts are hashed block by block as arrays, so the cost of Python's interpreter is paid
per block and not per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, which bounds the working memory.
BLOCK_BYTES = 1 << 20

_SPACES = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; several times as fast as numpy's own function."""
    x = np.sort(x)
    new = np.ones(len(x), dtype=bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def _byte_values(gaps: list[int]) -> np.ndarray:
    """A value for each byte that belongs to words and 0 for those between them."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    values[gaps] = 0
    return values


_WORD_BYTES = _byte_values(_SPACES)
# Bytes from 128 up are parts of letters beyond ASCII, and rarely of other signs.
_LETTER_BYTES = _byte_values([b for b in range(128) if not chr(b).isalpha()])
_ORDER_VALUE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _position_values(n: int) -> np.ndarray:
    """A fixed odd factor for each position in a word; longer words extend the list."""
    global _POSITION_VALUE
    if len(_POSITION_VALUE) < n:
        _POSITION_VALUE = mix(np.arange(5_000, 5_000 + max(n, 2 * len(_POSITION_VALUE)), dtype=np.uint64)) | np.uint64(1)
    return _POSITION_VALUE


_POSITION_VALUE = mix(np.arange(5_000, 5_256, dtype=np.uint64)) | np.uint64(1)


def _words_of_block(data: np.ndarray, text_starts: np.ndarray, table: np.ndarray, stem: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block of texts laid end to end, and where each word starts."""
    solid = (table != 0)[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = text_starts[text_starts < len(data)]
    opens[inner] = solid[inner]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros((2, 0) if stem else 0, dtype=np.uint64), starts
    stems = word_stems(data, starts, table, stem) if stem else None
    data = data[starts[0] :]
    lengths = np.diff(starts, append=starts[0] + len(data))
    position = np.arange(len(data)) - np.repeat(starts - starts[0], lengths)
    # blanks after a word count as nothing, so a position beyond the word is harmless
    values = table[data] * _position_values(int(lengths.max()))[position]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return (np.stack([hashes, stems]) if stem else hashes), starts


def word_stems(data: np.ndarray, starts: np.ndarray, table: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word that starts at ``starts``."""
    total, inside = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
    for i in range(size):
        at = starts + i
        value = table[data[np.minimum(at, len(data) - 1)]]
        inside &= (value != 0) & (at < len(data))
        total += np.where(inside, value, np.uint64(0)) * _POSITION_VALUE[i]
    return mix(total + np.uint64(1))


def word_hashes(texts: pa.Array, letters_only: bool = False, stem: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a string column, in runs of texts of about ``BLOCK_BYTES`` each.

    Yields ``(first, ends, hashes)``: the run's first text, the number of words up to the end
    of each text of the run, and the words' hashes in order. A null text has no words. A text
    longer than a block is hashed in several steps and still comes out whole. With ``stem``, the
    hashes have a second row: those of the words' first ``stem`` bytes.
    """
    table = _LETTER_BYTES if letters_only else _WORD_BYTES
    if pa.types.is_large_string(texts.type):
        offset_type = np.int64
    else:
        texts, offset_type = texts.cast(pa.string()), np.int32
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=offset_type)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        begin, end = int(offsets[first]), int(offsets[last])
        if end - begin <= 2 * BLOCK_BYTES:
            hashes, starts = _words_of_block(data[begin:end], offsets[first:last] - begin, table, stem)
            ends = np.searchsorted(starts, offsets[first + 1 : last + 1] - begin)
        else:
            hashes = _words_of_long_text(data[begin:end], table, stem)
            ends = np.array([hashes.shape[-1]])
        yield first, ends, hashes
        first = last


def _words_of_long_text(data: np.ndarray, table: np.ndarray, stem: int) -> np.ndarray:
    found, at = [], 0
    while at < len(data):
        cut = min(at + BLOCK_BYTES, len(data))
        while cut < len(data):  # never cut inside a word
            blank = np.flatnonzero(table[data[cut : cut + 4096]] == 0)
            if len(blank):
                cut += int(blank[0])
                break
            cut = min(cut + 4096, len(data))
        found.append(_words_of_block(data[at:cut], np.zeros(1, dtype=np.int64), table, stem)[0])
        at = cut
    return np.concatenate(found, axis=-1)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; fewer words give none."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + count] * _ORDER_VALUE[i]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words.

    A text of fewer words has its whole word sequence as its one shingle; a text without words
    has an empty set.
    """
    for _, ends, words in word_hashes(texts):
        grams = ngram_hashes(words, size)
        start = 0
        for end in ends.tolist():
            if end - start >= size:
                yield distinct(grams[start : end - size + 1])
            else:
                yield ngram_hashes(words[start:end], end - start) if end > start else grams[:0]
            start = end
