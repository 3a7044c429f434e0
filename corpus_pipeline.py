"""From raw documents to packed training sequences, stage by stage.

    run(spark, "/data/corpus")

reads documents.parquet in that folder, applies the stages in order and returns the last
one's result. Each stage works on what the one before has kept; its result is written
below the cluster's checkpoint folder and read again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustpanel.llm import packing, passages, queries, repetition, similar_texts
from trustpanel.llm.words import filter_texts
from trustpanel.session import materialize

# Least probability of the most likely language; below it a text mixes languages evenly.
MIN_LANGUAGE_SCORE = 0.4


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the rules on length and repetition."""
    return filter_texts(docs, lambda texts: repetition.measure(texts)["kept"])


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the model knows and recognises."""
    model = queries.fitted_languages(spark, folder)

    def sure(texts: pa.Array) -> np.ndarray:
        probabilities, has_letter = model.scores(texts)
        return has_letter & (probabilities.max(axis=1) >= MIN_LANGUAGE_SCORE)

    return filter_texts(docs, sure)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat a doc_id one stays; rows without a doc_id belong to no group and stay.
    """
    groups = similar_texts.similar_text_groups(docs)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    again = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if not again.isEmpty():
        row = F.struct(*docs.columns)
        one = kept.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.xxhash64(*docs.columns)).alias("row")).select("row.*")
        kept = kept.join(again, "doc_id", "left_anti").unionByName(one)
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return passages.without_passages(docs, passages.shared_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and place their tokens in training sequences.

    A sequence is the ids of all rows with its sequence_id, in the order of their offsets.
    """
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), remembered=100_000, keep_tables=False)


STAGES = [
    ("quality rules", drop_repetitive),
    ("language ID", drop_unknown_language),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_shared_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
