"""Several distinct segmentations of each text into the pieces of a SentencePiece vocabulary.

All ways to cut a text form a lattice. An A-star search over it, whose bounds are perturbed by Gumbel
noise, meets whole segmentations in the order of their perturbed scores. The first few of them are a
sample without replacement.

The search keeps sets of segmentations instead of single steps. Once a segmentation is found, the
others are divided by the step at which they leave it. The best perturbed score of each of these sets
is drawn at once, and only the set with the highest one is followed to its end.

The places of all words met so far form one table of steps, so all words of a text are drawn together.
"""

from __future__ import annotations

import heapq
import math
import os
import random
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardyjet.llm.storage import releasing

_SPACE = "▁"
_NEVER_A_PIECE = "\ud800"  # occurs in no valid text
_BYTE_WEIGHT = -20.0
# A word with the blanks before it. No piece goes on over the end of one.
_WORDS = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
# Endings of words of up to this many characters are shared among words. Once so many places are
# remembered, all are forgotten.
SHORT_WORD = 48
REMEMBERED = 300_000
# Characters of the texts whose words are looked up together, and ids that are gathered before they are passed on.
BATCH_CHARACTERS = 1 << 20
BATCH_IDS = 1 << 20
# Perturbed scores of sets differ from the sets' log probabilities by less than half of this: the draws have 53 bits.
_NOISE_RANGE = 90.0


class _Steps(NamedTuple):
    """The lattices of all remembered words. A place is where pieces start, a step is one of these pieces."""

    # of each place: its first and last step, the first being the likeliest
    first: np.ndarray
    last: np.ndarray
    # of each step: its place, that number plus the cumulated probability, log probabilities of the step and
    # of taking another one, the place that it leads to (0 at the end of a word), and the piece
    place: np.ndarray
    upto: np.ndarray
    chance: np.ndarray
    other: np.ndarray
    following: np.ndarray
    piece: np.ndarray

    def walk(self, places: np.ndarray, words: np.ndarray, draws: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Steps drawn from each place to the end of its word, and the number of the word, in the order of the text."""
        path, whose = [places[:0]], [words[:0]]
        while len(places):
            drawn = places + draws.random(len(places))
            steps = self.first[places]
            later = np.flatnonzero(drawn >= self.upto[steps])
            steps[later] = np.minimum(np.searchsorted(self.upto, drawn[later], side="right"), self.last[places[later]])
            path.append(steps)
            whose.append(words)
            places = self.following[steps]
            unfinished = np.flatnonzero(places)
            places, words = places[unfinished], words[unfinished]
        words = np.concatenate(whose)
        order = np.argsort(words, kind="stable")
        return np.concatenate(path)[order], words[order]


class _Words(dict):
    """The places where the parts of each word start; unknown words are added when they are asked for."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces

    def __missing__(self, word: str) -> list[int]:
        self[word] = places = [self.pieces.start_of(part) for part in self.pieces.parts(word)]
        return places


class Pieces:
    """A vocabulary of pieces: ids and log weights.

    Merge vocabularies rank their pieces instead of giving probabilities; a piece of rank r weighs 1 / (r + 2).
    Pieces that hold a blank after another character are not used.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.known: dict[str, tuple[int, float] | None] = {}  # None: only the beginning of a piece
        self.written: dict[int, bytes] = {}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        for i in range(model.get_piece_size()):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i)
                self.known[piece] = i, -math.log(2 - model.get_score(i))
                self.written[i] = piece.replace(_SPACE, " ").encode()
        # neighbours within some piece; between any others every segmentation is cut
        self.neighbours = {piece[i : i + 2] for piece in self.known for i in range(len(piece) - 1)}
        for piece in list(self.known):
            for end in range(1, len(piece)):
                self.known.setdefault(piece[:end], None)
        # characters that are no piece are spelled as bytes, and are numbered after the pieces
        self.size = model.get_piece_size()
        self.spelled: list[tuple[int, ...]] = []
        self.unknown: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.words = _Words(self)
        # place 0 is the end of a word; a place is known by the rest of the word
        self.endings = {"": 0}
        self.totals = array("d", [0.0])  # log weight of all ways to go on from each place
        self.counts = array("q", [1])  # steps of each place
        self.ways, self.following, self.pieces = array("d", [0.0]), array("q", [0]), array("q", [0])
        self.steps: _Steps | None = None

    def decode(self, ids: list[int]) -> str:
        return b"".join(self.written[i] for i in ids).decode()[1:]

    def ids_of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of numbered pieces, with unknown characters spelled out."""
        unknown = np.flatnonzero(numbers >= self.size)
        if not len(unknown):
            return numbers.astype(np.int32)
        spelled = [self.spelled[n] for n in (numbers[unknown] - self.size).tolist()]
        sizes = np.ones(len(numbers), np.int64)
        sizes[unknown] = list(map(len, spelled))
        ids = np.repeat(numbers, sizes).astype(np.int32)
        ids[ids >= self.size] = list(chain.from_iterable(spelled))
        return ids

    def starting(self, text: str, at: int) -> list[tuple[int, int, float]]:
        """The length, number and weight of each piece that starts here; unknown characters become bytes."""
        found, known = [], self.known
        for end in range(at + 1, len(text) + 1):
            piece = known.get(text[at:end], False)
            if piece:
                found.append((end - at, *piece))
            elif piece is False:
                break
        character = text[at]
        if not known.get(character):
            if character not in self.unknown:
                data = (_SPACE if character == _NEVER_A_PIECE else character).encode()
                self.unknown[character] = self.size + len(self.spelled)
                self.spelled.append(tuple(self.byte_ids[b] for b in data))
            found.append((1, self.unknown[character], _BYTE_WEIGHT))
        return found

    def parts(self, word: str) -> list[str]:
        """The word, cut wherever no piece holds both neighbours."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)] if cuts else [word]

    def start_of(self, text: str) -> int:
        """The place at the start of ``text``; places that aren't known yet are added from the end on."""
        endings, totals = self.endings, self.totals
        if len(text) > SHORT_WORD:
            places = array("q", [0]) * (len(text) + 1)
            for at in range(len(text) - 1, -1, -1):
                found = self.starting(text, at)
                places[at] = self._add([(w + totals[places[at + n]], places[at + n], piece) for n, piece, w in found])
            return places[0]
        new = 0
        while text[new:] not in endings:
            new += 1
        for at in range(new - 1, -1, -1):
            ways = [(w + totals[to := endings[text[at + n :]]], to, piece) for n, piece, w in self.starting(text, at)]
            endings[text[at:]] = self._add(ways)
        return endings[text]

    def _add(self, ways: list[tuple[float, int, int]]) -> int:
        """A new place, given the weight, the next place and the piece of each step."""
        if len(ways) == 1:
            total = ways[0][0]
        else:
            ways.sort(reverse=True)
            best = ways[0][0]
            total = best + math.log(sum([math.exp(w[0] - best) for w in ways]))
        self.totals.append(total)
        self.counts.append(len(ways))
        for way, to, piece in ways:
            self.ways.append(way)
            self.following.append(to)
            self.pieces.append(piece)
        return len(self.totals) - 1

    def _table(self) -> _Steps:
        """The steps of all places, worked out anew if words were added."""
        if self.steps is None or len(self.steps.first) < len(self.counts):
            counts, totals, ways, following, pieces = (
                np.array(c) for c in (self.counts, self.totals, self.ways, self.following, self.pieces)
            )
            last = np.cumsum(counts) - 1
            first = last - counts + 1
            place = np.repeat(np.arange(len(counts)), counts)
            chance = ways - totals[place]
            share = np.exp(chance)
            # a likely step leaves little for the others, which a difference would lose
            lesser = share.copy()
            lesser[first] = 0
            others = 1 - share
            others[first] = np.add.reduceat(lesser, first)
            with np.errstate(divide="ignore"):
                other = np.log(others)
            upto = np.cumsum(share)
            upto = place + np.minimum(upto - (upto[first] - share[first])[place], 1)
            self.steps = _Steps(first, last, place, upto, chance, other, following, pieces)
        return self.steps

    def starts(self, text: str) -> np.ndarray:
        """The places where the parts of the text's words start."""
        if not text:
            return np.zeros(0, np.int64)
        text = _SPACE + text.replace(_SPACE, _NEVER_A_PIECE).replace(" ", _SPACE)
        return np.array(list(chain.from_iterable(map(self.words.__getitem__, _WORDS.findall(text)))))

    def sample(self, text: str, k: int, noise: random.Random) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``k`` distinct segmentations: ids, log probability and inclusion score."""
        return self._drawn(self.starts(text), k, noise)

    def samples(self, texts: list[str], k: int, noises: Iterable[random.Random]) -> Iterator[list[tuple[np.ndarray, float, float]]]:
        """:meth:`sample` for several texts, whose words are looked up first."""
        if len(self.totals) >= REMEMBERED:
            self._forget()
        starts = [self.starts(text) for text in texts]
        for places, noise in zip(starts, noises, strict=True):
            yield self._drawn(places, k, noise)

    def _drawn(self, starts: np.ndarray, k: int, noise: random.Random) -> list[tuple[np.ndarray, float, float]]:
        steps, draws = self._table(), np.random.default_rng(noise.getrandbits(64))
        # sets of segmentations: the best score in each, and the one they leave, where, and by which steps they don't
        queue: list[tuple] = []
        path, words = steps.walk(starts, np.arange(len(starts)), draws)
        best, begun, pushed, found = -math.log(draws.exponential()), 0, 0, []
        while True:
            chances = steps.chance[path]
            ends = np.cumsum(chances)
            found.append((path, float(ends[-1]) if len(ends) else 0.0, best))
            before = ends - chances
            sizes = before[begun:] + steps.other[path[begun:]]
            # no more than k further sets are ever followed; sets far smaller than k + 1 others can't be among them
            if len(sizes) > k + 1:
                least = np.partition(sizes, -k - 1)[-k - 1]
                within = np.flatnonzero((sizes >= least - _NOISE_RANGE) & (sizes > -math.inf))
            else:
                within = np.flatnonzero(sizes > -math.inf)
            bounds = _best_below(best, sizes[within], draws)
            for i in np.argsort(-bounds)[: k + 1].tolist():
                pushed, at = pushed + 1, begun + int(within[i])
                heapq.heappush(queue, (-float(bounds[i]), pushed, path, words, at, float(before[at]), (int(path[at]),)))
            if not queue or len(found) == k:
                break
            bound, _, left, words, at, size, taken = heapq.heappop(queue)
            best, place = -bound, steps.place[left[at]]
            rest = [s for s in range(steps.first[place], steps.last[place] + 1) if s not in taken]
            shares = np.exp(steps.chance[rest] - steps.chance[rest[0]]).tolist()
            step = noise.choices(rest, shares)[0]
            others = sum(math.exp(steps.chance[s]) for s in rest if s != step)
            if others > 0:
                pushed += 1
                again = float(_best_below(best, np.array([size + math.log(others)]), draws)[0])
                heapq.heappush(queue, (-again, pushed, left, words, at, size, (*taken, step)))
            # the word may go on behind the new step; all later words are drawn again
            word, to = int(words[at]), steps.following[step]
            whose = np.arange(word if to else word + 1, len(starts))
            places = starts[whose]
            if to:
                places[0] = to
            further, whose = steps.walk(places, whose, draws)
            path, words = np.concatenate([left[:at], [step], further]), np.concatenate([words[: at + 1], whose])
            begun = at + 1
        threshold = -queue[0][0] if queue else -math.inf
        return [(self.ids_of(steps.piece[path]), c, -math.expm1(-math.exp(min(c - threshold, 700)))) for path, c, _ in found]


def _best_below(limit: float, sizes: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """The highest perturbed score in each set of this log probability, given that none exceeds ``limit``."""
    return -np.logaddexp(-limit, np.log(draws.exponential(size=len(sizes))) - sizes)


def sampled_segmentations(
    docs: DataFrame,
    k: int = 4,
    seed: int = 0,
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, sample, ids, log_probability, inclusion)``: up to ``k`` segmentations of each text.

    They are distinct, and decode to the text exactly. The noise depends on ``seed`` and the row's id only, so
    a repeated task draws the same. ``inclusion`` is the chance of being drawn, given the noise of the others.
    A null or empty text has one segmentation without ids. Repeated rows are drawn alike.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    names = ["doc_id", "sample", "ids", "log_probability", "inclusion"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, numbers, ids, chances, scores = zip(*rows, strict=True)
        starts = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = pa.ListArray.from_arrays(starts, pa.array(np.concatenate(ids), pa.int32()))
        columns = [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), lists, pa.array(chances, pa.float64()), pa.array(scores, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            # texts of one group lie within the same stretch of so many characters
            groups = (np.cumsum(lengths, dtype=np.int64) - lengths) // BATCH_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for begin, end in pairwise(cuts):
                doc_ids = batch.column(0)[begin:end].to_pylist()
                texts = [text or "" for text in batch.column(1)[begin:end].to_pylist()]
                rows, size = [], 0
                for doc_id, drawn in zip(doc_ids, pieces.samples(texts, k, (random.Random(f"{seed}:{i}") for i in doc_ids)), strict=True):
                    rows += [(doc_id, n, *x) for n, x in enumerate(drawn, 1)]
                    size += sum(len(x[0]) for x in drawn)
                    if size >= BATCH_IDS:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(releasing(run), "doc_id long, sample int, ids array<int>, log_probability double, inclusion double")
