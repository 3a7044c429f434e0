"""Language identification: accuracy on texts kept from training, and odd rows."""

import os

from pyspark.sql import functions as F

from tests.llm.corpus import docs, nothing
from trustpanel.llm.language_id import fit_language_model, identify_languages


def test_held_out_accuracy(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = fit_language_model(rows.where("doc_id % 5 <> 0"))
    got = identify_languages(rows.where("doc_id % 5 = 0").drop("lang"), model).join(rows.select("doc_id", "lang"), "doc_id")
    right, least, most = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.95 and 0 <= least and most <= 1


def test_texts_without_letters_are_unknown(spark, nothing):
    labelled = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("x", None)] * 30)],
                                     "doc_id long, text string, lang string")
    model = fit_language_model(labelled)
    rows = [(1, None), (2, ""), (3, " 12 !?"), (4, "the dog"), (4, "the dog"), (5, "le chien"), (6, "\U00010400")]
    got = sorted((r["doc_id"], r["lang_pred"]) for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect())
    assert got[:6] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "fr")] and got[6][1] != "und"
    assert identify_languages(nothing, model).count() == 0


def test_without_labels_all_is_unknown(docs, spark):
    model = fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in identify_languages(docs, model).collect()} == {"und"}
