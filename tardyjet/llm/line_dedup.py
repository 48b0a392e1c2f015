"""Repeated and nearly repeated lines across documents.

Lines are compared by their letters only, if they have any. Each distinct line is sampled: of its runs of 12 letters, those
with the smallest hashes are kept. Lines that share such a run at about the same place, and are of about the
same length, are compared by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.llm.components import components_within
from tardyjet.llm.exact_dedup import mark_repeated
from tardyjet.llm.storage import stored

# Runs kept of each line. With 24 of them, two lines that differ in every tenth letter still share some.
_SAMPLES = 24
# Length of the runs, and the least and greatest number of letters of the lines that they are taken from. The
# ranges overlap by more than the lengths of like lines differ.
_RUNS = ((8, 8, 48), (12, 40, None))
# The low bits of a sampled run's number hold its place in the line.
_PLACE_BITS = 20
# Runs start after a blank or one of two frequent letters, and anywhere in scripts that set no blanks between words.
_BEFORE_RUNS = r" ae\u0E00-\u0EFF\u2E80-\uFFFF"
# Runs are told apart by the part of the line they are in.
_PLACES = 5
# Size in bits of the filter of keys that more than one line has: 32 MB for any number of lines.
_KEY_SLOTS = 1 << 28


def repeated_lines(docs: DataFrame, percent: int = 90, min_chars: int = 20) -> DataFrame:
    """``(doc_id, line_no, kept, keep_doc_id, keep_line_no)``, one row per line of ``docs``.

    Two lines are linked if they are the same but for case, digits, punctuation and blanks, or if their edit
    distance is at most ``100 - percent`` per cent of the longer one. The latter are found by sampled runs of
    letters, which at 90 per cent miss few pairs; a lower ``percent`` misses more.
    Of each connected group the first line stays, by document id and line number. Lines of fewer
    than ``min_chars`` letters and blanks are only linked with the same line, and so are lines without a
    letter, whose digits and punctuation count. Blank lines always stay.

    A null text has no lines. Lines without a document id stay and are linked with nothing. Rows
    that repeat an id are one document. Other columns are ignored.
    """
    lines = _lines(docs)
    comparable = (F.col("line") != "") & F.col("doc_id").isNotNull()
    long_enough = (F.col("size") >= min_chars) & F.col("doc_id").isNotNull()
    places = stored(
        lines.select("doc_id", "line_no", "size", F.when(comparable, F.sha1(F.col("line").cast("binary"))).alias("digest")), "line-places"
    )
    place = F.struct("doc_id", "line_no", "size")
    firsts = stored(
        places.where("digest is not null").groupBy("digest").agg(F.min(place).alias("node")), "first-lines"
    )
    later = places.where("digest is not null").join(firsts, F.col("node") == place, "left_anti")
    texts = lines.where(long_enough).select(place.alias("node"), "line").withColumn("name", _name("node"))
    texts = mark_repeated(texts, later.select(F.concat_ws(":", "doc_id", "line_no").alias("name")), "name", times=1)
    # only lines that may be a later copy are shuffled, to leave those out
    first = texts.where("not repeated").select("node", "line").unionByName(
        texts.where("repeated").select("node", "line").join(firsts, "node", "left_semi")
    )
    # as an element of an array the line is worked out once, and not for each of its runs
    keys = F.transform(F.array("line"), _sampled_runs)[0]
    keyed = stored(first.select("node", keys.alias("keys")), "line-samples").select("node", F.explode("keys").alias("key"))
    # a key of one line links nothing
    members = mark_repeated(keyed, keyed, "key", slots=_KEY_SLOTS, hashes=1).where("repeated").select("node", "key")

    def allowed(a: Column, b: Column) -> Column:
        return F.floor(F.greatest(a, b) * (100 - percent) / 100).cast("int")

    def similar(pairs: DataFrame) -> DataFrame:
        sizes = F.col("a.size"), F.col("b.size")
        pairs = stored(pairs.where(F.abs(sizes[0] - sizes[1]) <= allowed(*sizes)), "line-pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = lines.where(long_enough).select(place.alias("node"), "line").withColumn("name", _name("node"))
        # only lines of some pair are shuffled
        texts = mark_repeated(texts, ends.select(_name("node").alias("name")), "name", times=1).where("repeated")
        texts = stored(texts.join(ends, "node", "left_semi").groupBy("node").agg(F.min("line").alias("line")), "line-texts")
        a, b = (texts.select(F.col("node").alias(x), F.col("line").alias(f"text_{x}")) for x in "ab")
        both = pairs.join(a, "a").join(b, "b").withColumn("allowed", allowed(*sizes))
        return both.where("levenshtein(text_a, text_b, allowed) between 0 and allowed").select("a", "b")

    groups = components_within(members, similar, "line-groups")
    keep = firsts.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("keep"))
    return places.join(keep, "digest", "left").select(
        "doc_id",
        "line_no",
        F.coalesce(F.col("keep") == place, F.lit(True)).alias("kept"),
        F.coalesce("keep.doc_id", "doc_id").alias("keep_doc_id"),
        F.coalesce("keep.line_no", "line_no").alias("keep_line_no"),
    )


def drop_repeated_lines(docs: DataFrame, percent: int = 90, min_chars: int = 20) -> DataFrame:
    """``docs`` with every line removed from ``text`` that :func:`repeated_lines` doesn't keep."""
    gone = repeated_lines(docs, percent, min_chars).where("not kept")
    gone = gone.groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    joined = docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == F.col("doc_id"), "left")
    left = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    return joined.withColumn("doc", F.col("doc").withField("text", F.array_join(left, "\n"))).select("doc.*")


def _name(node: str) -> Column:
    return F.concat_ws(":", f"{node}.doc_id", f"{node}.line_no")


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
    letters = F.trim(F.regexp_replace(F.lower("line"), r"[^\p{L}]+", " "))
    # a step of its own, so that the letters are worked out once for both of their uses
    lines = lines.select("doc_id", "line_no", "line", letters.alias("letters"))
    # a line without letters stands for itself
    line = F.when(F.col("letters") != "", F.col("letters")).otherwise(F.regexp_replace("line", r"^\s+|\s+$", ""))
    return lines.select("doc_id", "line_no", line.alias("line"), F.length("letters").alias("size"))


def _sampled_runs(line: Column) -> Column:
    """Keys that like lines share: a sampled run of letters, about how long the line is and about where the run is.

    Lengths and places are rounded to steps that begin elsewhere for each run, so a small difference
    parts few of the runs that two lines share.
    """
    size = F.length(line)
    low = (1 << _PLACE_BITS) - 1

    def sampled(runs: Column) -> Column:
        numbers = F.transform(runs, lambda run, i: F.xxhash64(run).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
        return F.transform(F.slice(F.sort_array(numbers), 1, _SAMPLES), lambda number: key(number, F.size(runs)))

    def key(number: Column, count: Column) -> Column:
        value = F.shiftright(number, _PLACE_BITS)
        shift, offset = (F.shiftright(value, bits).bitwiseAND(F.lit(1023)) / 1024 for bits in (0, 10))
        place = number.bitwiseAND(F.lit(low)) / count
        return F.xxhash64(value, F.floor(2 * F.log2(size) + shift), F.floor(place * _PLACES + offset))

    keys = []
    for width, least, most in _RUNS:
        runs = F.regexp_extract_all(F.concat(F.lit(" "), line), F.lit(f"[{_BEFORE_RUNS}](?=(.{{{width}}}))"), 1)
        fits = (size >= least) & (size <= most if most else F.lit(True))
        # as an element of an array the runs are worked out once
        keys.append(F.when(fits, F.transform(F.array(runs), sampled)[0]).otherwise(F.array().cast("array<bigint>")))
    return F.array_distinct(F.concat(*keys))
