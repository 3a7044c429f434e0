"""The corpus pipeline on the small tables and on odd rows."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from trustpanel.llm.queries import tokenizer_file


def test_stages_keep_columns_and_only_drop_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r[0] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, folder).cache()
        assert docs.columns == before
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left and left <= kept
        kept = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == kept
    # The sequences can be put together from the result alone, and hold every text's tokens.
    rows, library = packed.collect(), Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    filled, ids = {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.setdefault(r["sequence_id"], 0) == r["offset"] and r["length"] == len(r["ids"])
        filled[r["sequence_id"]] += r["length"]
        ids.setdefault(r["doc_id"], {})[r["piece"]] = r["ids"]
    assert max(filled.values()) <= 2048
    for r in docs.collect():
        pieces = ids[r["doc_id"]]
        assert [i for p in sorted(pieces) for i in pieces[p]] == library.encode(r["text"] or "", add_special_tokens=False).ids + [0]


def test_repeated_and_missing_ids_in_the_near_duplicate_stage(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text), (3, text), (3, text), (4, text + " more"), (5, None), (5, "other")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, count int")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] is None or r["text"]) for r in got.where("doc_id is null or doc_id < 5").collect()) == [(0, text), (0, text), (3, text)]
    assert got.where("doc_id = 5").count() == 1
