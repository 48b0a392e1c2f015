"""Near-duplicate texts: an exact Jaccard similarity join on sets of word n-grams.

Texts that share enough n-grams must share one among their rarest, so only a short prefix of
each set, ordered from rare to frequent, is joined. Length, positional and suffix filters
discard most of the meetings before any two whole sets are compared.

Groups of near copies never meet all with all. Each prefix n-gram links its texts to one of them, and
to another one in the next round; only texts that stay in different components meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.llm.components import components_within
from tardyjet.llm.storage import has_bit, membership_bits, releasing, slot_of, stored
from tardyjet.llm.word_hashing import mix, shingle_sets

# N-gram frequencies are counted in this many hashed slots: a table of fixed size that only
# orders n-grams, so a shared slot can cost speed and never a result.
FREQUENCY_BITS = 18
_SLOTS_PER_ROW = 1024
_ID_SLOTS = 1 << 25


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the smallest id reachable over links.

    A text of fewer words has its whole word sequence as its one shingle. A null text, or one
    without words, has no shingles and is linked with nothing. Rows that repeat an id are one
    document. Rows without an id get a null component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    digests = stored(texts.mapInArrow(releasing(_digests(words)), _DIGEST_SCHEMA), "ngram-digests")
    sets = digests.where("row is null").select("doc_id", "n_shingles", "set_a", "set_b")

    distinct_sets = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    prefixes = (
        texts.mapInArrow(releasing(_prefixes(words, percent, _frequencies(digests))), _PREFIX_SCHEMA)
        .join(distinct_sets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select("doc_id", "size", F.posexplode("prefix").alias("position", "gram"))
    )
    outlines = digests.where("n_shingles > 0").select("doc_id", "n_shingles", "outline")

    def similar(pairs: DataFrame) -> DataFrame:
        alike = stored(_alike_in_outline(pairs, outlines, percent), "ngram-pairs")
        return _verified(texts, alike, words, percent)

    members = prefixes.select(F.col("gram").alias("key"), F.col("doc_id").alias("node"), "size", "position")
    known = components_within(members, similar, "ngram-groups", lambda a, b: _possible(a, b, percent))

    component_of_set = distinct_sets.join(known, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id")
    )
    return sets.join(component_of_set, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component of :func:`near_duplicates`: the smallest id.

    All columns are kept as they are. Rows without an id stay. Only rows that may have to go
    are shuffled.
    """
    found = near_duplicates(docs, words, percent, id_column, text_column)
    dropped = stored(found.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    bits = membership_bits(dropped, "doc_id", _ID_SLOTS)

    @F.arrow_udf("boolean")
    def suspect(slots: pa.Array) -> pa.Array:
        return pa.array(has_bit(bits, slots.to_numpy(zero_copy_only=False)))

    doc_id = F.col(id_column).cast("long")
    maybe = suspect(slot_of(F.coalesce(doc_id, F.lit(0)), _ID_SLOTS))
    gone = dropped.select(F.col("doc_id").alias("gone_id"))
    return docs.where(~maybe).unionByName(docs.where(maybe).join(gone, doc_id == gone["gone_id"], "left_anti"))


_DIGEST_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, outline binary, row int, hits array<int>"
_PREFIX_SCHEMA = "doc_id long, size long, prefix array<long>"


def _digests(words: int):
    """Set size, digest and outline per text; then, per task, how often each slot was hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            sizes, a, b, outlines = [], [], [], []
            held: list[np.ndarray] = []
            for grams in shingle_sets(batch.column(1), words):
                sizes.append(len(grams))
                a.append(np.add.reduce(grams))
                b.append(np.bitwise_xor.reduce(mix(grams)) if len(grams) else np.uint64(0))
                outlines.append(_outline(grams))
                held.append(grams)
                if len(held) == 512:
                    _count(hits, held)
            _count(hits, held)
            n = batch.num_rows
            yield _batch(
                _DIGEST_NAMES,
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(a, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(b, dtype=np.uint64).view(np.int64)),
                    pa.array(outlines, pa.binary()),
                    pa.nulls(n, pa.int32()),
                    pa.nulls(n, pa.list_(pa.int32())),
                ],
            )
        used = np.flatnonzero(hits.reshape(-1, _SLOTS_PER_ROW).any(axis=1))
        flat = np.minimum(hits.reshape(-1, _SLOTS_PER_ROW)[used], 2**31 - 1).astype(np.int32).ravel()
        ends = np.arange(len(used) + 1, dtype=np.int32) * _SLOTS_PER_ROW
        none = pa.nulls(len(used), pa.int64())
        yield _batch(
            _DIGEST_NAMES,
            [none, none, none, none, pa.nulls(len(used), pa.binary()), pa.array(used.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
        )

    return run


_DIGEST_NAMES = ["doc_id", "n_shingles", "set_a", "set_b", "outline", "row", "hits"]


def _batch(names: list[str], columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=names)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _count(hits: np.ndarray, held: list[np.ndarray]) -> None:
    if held:
        hits += np.bincount(_slot(np.concatenate(held)), minlength=len(hits))
        held.clear()


def _frequencies(digests: DataFrame) -> np.ndarray:
    """Total hits per slot over all texts: 2**FREQUENCY_BITS numbers, whatever the corpus."""
    totals = (
        digests.where("row is not null")
        .select("row", F.posexplode("hits").alias("at", "n"))
        .groupBy((F.col("row") * _SLOTS_PER_ROW + F.col("at")).alias("slot"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    hits = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    hits[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return hits


def _prefixes(words: int, percent: int, hits: np.ndarray):
    """The rarest n-grams of each set: so many that sets without a common one are too unlike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prefixes = [], []
            for grams in shingle_sets(batch.column(1), words):
                n = len(grams)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((grams, hits[_slot(grams)]))[:keep]
                sizes.append(n)
                prefixes.append(grams[order])
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, dtype=np.uint64)
            yield _batch(
                ["doc_id", "size", "prefix"],
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64))),
                ],
            )

    return run


def _outline(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each of 64 classes, modulo 256: one byte each."""
    return np.bincount((grams & np.uint64(63)).astype(np.int64), minlength=64).astype(np.uint8).tobytes()


def _possible(a: str, b: str, percent: int) -> Column:
    """The length and positional filters, for two texts that share an n-gram of their prefixes.

    The positional filter counts on the n-gram being the first that a pair shares. Later ones
    may fail it, but a similar pair passes at its first.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    similar_length = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    still_possible = F.least(size_a - F.col(f"{a}.position"), size_b - F.col(f"{b}.position"))
    return similar_length & ((100 + percent) * still_possible >= percent * (size_a + size_b))


def _alike_in_outline(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The suffix filter: n-grams split into fixed classes differ at least by their numbers.

    The outlines take 64 bytes a text, so most pairs go before any whole set is shuffled.
    """

    @F.arrow_udf("long")
    def gap(a: pa.Array, b: pa.Array) -> pa.Array:
        one, two = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint8).reshape(-1, 64) for x in (a, b))
        return pa.array(np.minimum(one - two, two - one).sum(axis=1, dtype=np.int64))

    a, b = (outlines.select(*(F.col(c).alias(f"{c}_{x}") for c in outlines.columns)) for x in "ab")
    both = pairs.join(a, F.col("a") == F.col("doc_id_a")).join(b, F.col("b") == F.col("doc_id_b"))
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    return both.where((100 + percent) * gap("outline_a", "outline_b") <= (100 - percent) * total).select("a", "b").distinct()


def _verified(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough. Only texts of some pair are hashed."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    bits = membership_bits(ends, "doc_id", _ID_SLOTS)
    sets = texts.withColumn("slot", slot_of(F.col("doc_id"), _ID_SLOTS)).mapInArrow(
        releasing(_whole_sets(words, bits)), "doc_id long, grams array<long>"
    )
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a")
        .withColumn("common", F.size(F.array_intersect("grams_a", "grams_b")))
    )
    union = F.size("grams_a") + F.size("grams_b") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b")


def _whole_sets(words: int, bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = has_bit(bits, batch.column(2).to_numpy()) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(wanted))
            sets = list(shingle_sets(batch.column(1), words))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
            grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))
            yield _batch(["doc_id", "grams"], [batch.column(0), grams])

    return run
