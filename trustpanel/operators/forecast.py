"""Forecast of which loans will be delinquent in their next reported period.

The model learns from periods whose next report ends before a split date and scores all later
ones, so nothing it learns from lies in the future of what it scores. Features are known at
each row's own period: status now and one report before, balance, rates, age and term.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.operators.analysis import AMOUNT, BALANCE, STATUS, is_delinquent
from trustpanel.operators.quality import BEGIN, END
from trustpanel.operators.reports import neighbour_rows
from trustpanel.session import materialize

NUMBERS = ["paid_off", "rate", "age_years", "term_left"]
CLASSES = ["status", "before", "late", "late_before", "workout"]


def loan_examples(panel: DataFrame) -> DataFrame:
    """Each loan period with its features and, if the loan reports again, the next period's end and outcome."""
    rows = neighbour_rows(panel, [STATUS, AMOUNT, BALANCE, "originalInterestRatePercentage", "originationDate", "maturityDate", "workoutStrategyCode"],
                          previous=[STATUS], following=[STATUS, END])
    years = lambda a, b: F.datediff(a, b) / 365.25
    bounded = lambda c, low, high: F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), c)), F.lit(0.0))
    return rows.select(
        "loanID", BEGIN, END, F.col(f"next_{END}").alias("next_end"), F.when(F.col("_has_next"), is_delinquent(f"next_{STATUS}")).alias("outcome"),
        F.coalesce(STATUS, F.lit("none")).alias("status"), F.when(F.col("_has_prev"), F.coalesce(f"prev_{STATUS}", F.lit("none"))).otherwise("new").alias("before"),
        is_delinquent().cast("string").alias("late"), F.coalesce(is_delinquent(f"prev_{STATUS}"), F.lit(False)).cast("string").alias("late_before"),
        F.col("workoutStrategyCode").isNotNull().cast("string").alias("workout"),
        bounded(1 - F.try_divide(BALANCE, AMOUNT), -1.0, 1.0).alias("paid_off"), bounded(F.col("originalInterestRatePercentage"), 0.0, 20.0).alias("rate"),
        bounded(years(END, "originationDate"), 0.0, 40.0).alias("age_years"), bounded(years("maturityDate", END), -5.0, 40.0).alias("term_left"))


def delinquency_forecast(panel: DataFrame, split: str | dt.date = "2024-01-01") -> DataFrame:
    """Every loan period that ends on or after the split, with its outcome and the chance predicted for it.

    The outcome tells whether the loan's next report is delinquent, null without one. If the
    earlier periods hold only one outcome, its share is every row's chance; with none, 0.5.
    """
    examples = materialize(loan_examples(panel))
    day = F.lit(str(split)).cast("date")
    learn = examples.where((F.col("next_end") < day) & F.col("outcome").isNotNull()).withColumn("label", F.col("outcome").cast("double"))
    later = examples.where(F.col(END) >= day)
    seen = learn.agg(F.avg("label")).first()[0]
    if seen in (None, 0.0, 1.0):
        return later.select("loanID", BEGIN, END, "outcome", F.lit(0.5 if seen is None else seen).alias("probability"))
    model = MLPipeline(stages=[FeatureHasher(inputCols=[*NUMBERS, *CLASSES], outputCol="features", numFeatures=1 << 12),
                               LogisticRegression(regParam=1e-4, maxIter=50)]).fit(learn)
    return model.transform(later).select("loanID", BEGIN, END, "outcome", F.get(vector_to_array("probability"), 1).alias("probability"))
