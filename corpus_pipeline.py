"""Turns raw documents into packed training sequences.

The stages run in order, each on all that the one before it kept: drop documents without a
language, drop toxic ones, keep one of each group of equal texts, keep one of each group of near
copies, and pack what is left into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardyjet.llm.exact_dedup import drop_exact_duplicates
from tardyjet.llm.language_id import UNKNOWN, fit_language_id, has_letter, language_of
from tardyjet.llm.ngram_join import drop_near_duplicates
from tardyjet.llm.packing import pack_documents
from tardyjet.llm.storage import stored
from tardyjet.llm.toxicity import fit_toxicity, toxicity_score


# Texts go to Python in batches of about this size. Executors and their Python workers hold a batch several times
# over, and the workers of all stages share the executors' memory.
BATCH_BYTES = 8 << 20


def _bound_batches(spark: SparkSession) -> None:
    """Sets the size of batches for the session; a stage's work begins only when its result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language: those without text or without a letter.

    The languages are learned from ``lang`` where it is given. If no document has one, letters decide alone.
    """
    _bound_batches(spark)
    model = fit_language_id(docs)
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    return docs.where(language_of(F.col("text"), model).getField("lang") != UNKNOWN)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not; without labels all stay, as do null texts."""
    _bound_batches(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of all documents whose texts are equal but for the case of A-Z; null counts as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles.

    Documents without words are in no group and stay.
    """
    _bound_batches(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, a row per piece with its place and its token ids.

    A document without text is its closing token alone.
    """
    _bound_batches(spark)
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", with_language),
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
