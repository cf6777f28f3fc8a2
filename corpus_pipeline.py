"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes (spark, documents, folder) and returns the documents for the next one; the last returns packed
sequences. ``run`` applies them to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import credentials, languages, mixing, packing, simhash
from tallyworks.llm.tables import in_files, places, read_table, repeated_in_place, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language and fills in missing labels; mixtures stay. Without any label to learn from, all stay."""
    model = languages.corpus_model(docs)
    if model is None:
        return docs
    kept = languages.identify_languages(docs, model).where(F.col("language") != languages.UNKNOWN)
    columns = [F.coalesce("document.lang", "language").alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns]
    return kept.select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group, once if its row is repeated.

    Rows are told apart by id, text and place, so a group whose ids are null or repeated keeps one document too.
    """
    docs = in_files(docs)
    row = F.struct("doc_id", F.xxhash64("text").alias("text"), *places(docs))
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words=4, radius=4)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id.file", "doc_id.at", F.lit(1).alias("copies"))
    return repeated_in_place(docs, first)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks credentials that look live; the text's length is brought up to date."""
    return credentials.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves documents out or repeats them so that the sources' words meet their targets."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document in training sequences of 4096 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", mask_live_secrets),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the folder's documents table; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
