"""The operators applied to whole tables of a folder.

Each function takes a session and a folder of Parquet tables. Tokenizer files are looked
up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe_automaton,
    filter_audit,
    language_id,
    packing,
    passages,
    repetition,
    similar_texts,
    simhash,
    token_counts,
    vector_search,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fitted_languages(spark: SparkSession, folder: str) -> language_id.LanguageModel:
    """A language model that has seen no document of the held-out fifth."""
    return language_id.fit_language_model(_documents(spark, folder).where(~_held_out()))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether the document was kept from training."""
    found = language_id.identify_languages(_documents(spark, folder), fitted_languages(spark, folder))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), tokens=False, remembered=800_000)


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = vector_search.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.shared_passages(_documents(spark, folder))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return bpe_automaton.encode_and_decode(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return repetition.repetition_report(_documents(spark, folder))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_texts.similar_text_groups(_documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return filter_audit.audit_filters(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with close SimHash fingerprints."""
    return simhash.similar_fingerprint_groups(_documents(spark, folder))
