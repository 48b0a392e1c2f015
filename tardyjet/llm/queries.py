"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardyjet.llm.exact_dedup import exact_duplicates
from tardyjet.llm.language_id import fit_language_id, language_of
from tardyjet.llm.licence_scan import MENTIONS, NOTICES, Template, scan_licences
from tardyjet.llm.line_dedup import repeated_lines
from tardyjet.llm.metric_search import top_inner_products
from tardyjet.llm.ngram_join import near_duplicates
from tardyjet.llm.packing import pack_documents
from tardyjet.llm.piece_sampling import sampled_segmentations
from tardyjet.llm.toxicity import fit_toxicity, toxicity_score
from tardyjet.llm.warc import assemble_captures, read_records, write_captures
from tardyjet.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold per document, from the CRC-32 of its id's digits."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing 85 % of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal but for the case of A-Z."""
    return exact_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = fit_language_id(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives, reads them back and tells what each page became."""
    path = new_work_dir(spark, "warc-archives")
    write_captures(_table(spark, folder, "pages"), path)
    about = F.col("metadata")[0]["fields"]
    return assemble_captures(read_records(spark, path)).select(
        about["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        about["refers-to-page-id"].cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every 20th one, on a scale of 64 steps a unit."""
    value = F.col("embedding").cast("array<double>")
    unusable = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (
        _table(spark, folder, "embeddings")
        .where(F.col("embedding").isNotNull() & ~unusable)
        .select("vec_id", F.transform(value, lambda x: F.floor(x * 64)).alias("vector"))
    )
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, and whether it stays when repeated lines go."""
    return repeated_lines(_table(spark, folder, "documents"))


def sampled_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Four distinct segmentations of every document into vocabulary pieces."""
    return sampled_segmentations(_table(spark, folder, "documents"))


def licences_of(docs: DataFrame) -> DataFrame:
    """Per document: its words, plain mentions of licences, and the labels of all licences found."""
    # a mention may share its label with a notice, so mentions are marked while they are looked for
    mentions = tuple(Template(f"mention:{t.label}", t.wording, t.key_phrases) for t in MENTIONS)
    mentioned = F.filter("found", lambda x: x["label"].startswith("mention:"))

    def joined(entries: Column) -> Column:
        names = F.transform(entries, lambda x: F.regexp_replace(x["label"], "^mention:", ""))
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return scan_licences(docs, mentions + NOTICES).select(
        "doc_id",
        "n_words",
        F.aggregate(mentioned, F.lit(0).cast("long"), lambda n, x: n + x["places"]).alias("n_base"),
        F.array_min(mentioned["first_word"]).alias("first_word"),
        F.array_max(mentioned["last_word"]).alias("last_word"),
        joined(mentioned).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licences_of(_table(spark, folder, "documents"))
