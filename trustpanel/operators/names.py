"""Predicting from company names which asset-report filers are commercial-mortgage deals.

Filers whose latest asset report has been classified from its text are the
labelled examples. Names are split into lower-case word tokens and word
pairs, hashed into a sparse vector and fed to a logistic regression, all as a
Spark ML pipeline, so training and scoring are distributed jobs. A stable hash
of the filer id puts about one filer in five into a held-out test split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_BUCKETS = 5


def name_examples(classification: DataFrame, latest: DataFrame) -> DataFrame:
    """Every asset-report filer (auto names excluded) with its label, if classified, and its split."""
    labels = classification.select("cik", F.col("is_cmbs").cast("double").alias("label"))
    rows = latest.select("cik", F.coalesce("company_name", F.lit("")).alias("company_name")).join(labels, "cik", "left")
    test = F.pmod(F.xxhash64("cik"), F.lit(HELD_OUT_BUCKETS)) == 0
    split = (F.when(F.col("label").isNull(), F.lit("unlabelled"))
             .when(test, F.lit("test")).otherwise(F.lit("train")))
    return rows.withColumn("split", split)


def name_model() -> MLPipeline:
    return MLPipeline(stages=[
        RegexTokenizer(inputCol="company_name", outputCol="words", pattern=r"[^A-Za-z0-9]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def classify_names(examples: DataFrame) -> DataFrame:
    """Scores for every filer from a model trained on the train split."""
    train = examples.where(F.col("split") == "train")
    if train.select("label").distinct().count() < 2:
        # One class only: every filer gets that class's share as its score.
        share = train.agg(F.avg("label")).first()[0]
        share = 0.0 if share is None else float(share)
        return examples.select("cik", "company_name", "label", "split", F.lit(share).alias("probability"),
                               F.lit(share >= 0.5).alias("predicted_cmbs"))
    model = name_model().fit(train)
    scored = model.transform(examples)
    p = F.get(vector_to_array("probability"), 1)
    return scored.select("cik", "company_name", "label", "split", p.alias("probability"),
                         (F.col("prediction") == 1.0).alias("predicted_cmbs"))


def held_out_accuracy(scores: DataFrame) -> DataFrame:
    test = scores.where(F.col("split") == "test")
    return test.agg(F.count(F.lit(1)).alias("filers"),
                    F.avg((F.col("predicted_cmbs") == (F.col("label") == 1.0)).cast("double")).alias("accuracy"))
