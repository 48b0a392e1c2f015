"""Exact duplicates of texts, found by two passes over their fingerprints.

The first pass marks the filter slots that more than one text hits. The second looks every text
up in that filter: most are certainly unique and go straight to the result, and only those that
may have a copy are shuffled and compared by their full digest.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.llm.storage import join_groups, slot_of, stored

# Size of the filter of repeated slots. It is sent to every task and has this many bits
# (16 MB) for any number of texts; a fuller filter lets more unique texts be shuffled.
FILTER_SLOTS = 1 << 27

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""
    return F.sha2(F.coalesce(ascii_lower(text.cast("string")), F.lit("")).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest id stays. Rows that repeat both the id and the text of
    the row that stays are all marked as kept; :func:`drop_exact_duplicates` returns one of
    them. In a group without any id, ``keep_id`` is null and every row is kept.
    """
    prints = stored(
        docs.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text_column)).alias("text_sha256")),
        "text-digests",
    )
    marked = mark_repeated(prints, prints, "text_sha256")
    alone = marked.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    maybe = marked.where("repeated")
    groups = maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups, "text-groups")
    return alone.unionByName(
        join_groups(maybe, groups, "text_sha256", "group_size").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id.

    All columns are kept as they are. Equality is that of :func:`exact_duplicates`. If several
    rows share the largest id, one of them stays.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_digest(F.col(text_column)).alias("text_sha256"))
    marked = mark_repeated(rows, rows, "text_sha256")
    # only rows that may have a copy are grouped, one per task and text after the first step
    chosen = (
        marked.where("repeated")
        .groupBy("text_sha256")
        .agg(F.max_by("doc", F.struct(F.col("doc").getField(id_column))).alias("doc"))
    )
    return marked.where("not repeated").select("doc.*").unionByName(chosen.select("doc.*"))


def _slots(digest: str, slots: int, hashes: int) -> list[Column]:
    return [slot_of(F.concat(F.lit(salt), F.col(digest)), slots) + 1 for salt in "ab"[:hashes]]


def mark_repeated(
    rows: DataFrame, prints: DataFrame, digest: str, slots: int = FILTER_SLOTS, times: int = 2, hashes: int = 2
) -> DataFrame:
    """Adds ``repeated`` to ``rows``: false if fewer than ``times`` rows of ``prints`` have its ``digest``.

    Rarely it is true for another row. A digest has one or two slots, as ``hashes`` says; one is cheaper and
    rules out fewer rows.
    """
    hit_twice = (
        prints.select(F.explode(F.array(*_slots(digest, slots, hashes))).alias("slot"))
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") >= times)
    )
    bitmaps = stored(
        hit_twice.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
        ),
        "repeated-slots",
    )
    marked = rows
    found = []
    for name, slot in zip("ab"[:hashes], _slots(digest, slots, hashes), strict=True):
        # at most slots / 8 bytes, so this may always be broadcast
        part = F.broadcast(bitmaps.select(F.col("bucket").alias(f"bucket_{name}"), F.col("bits").alias(f"bits_{name}")))
        marked = marked.withColumn(f"slot_{name}", slot)
        marked = marked.join(part, F.bitmap_bucket_number(f"slot_{name}") == F.col(f"bucket_{name}"), "left")
        found.append(_bit(F.col(f"bits_{name}"), F.bitmap_bit_position(f"slot_{name}")))
    repeated = F.coalesce(functools.reduce(Column.__and__, found), F.lit(False))
    return marked.select(*(rows[c] for c in rows.columns), repeated.alias("repeated"))


def _bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1
