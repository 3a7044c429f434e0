"""Quality control of the loan panel: superseded reports and inconsistent original amounts.

Both checks are aggregations with partial (map-side) combining, joined back to
the rows, so a loan or period with very many rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustpanel.functions import columns as X

BEGIN, END = "reportingPeriodBeginningDate", "reportingPeriodEndDate"
PERIOD_KEY = ("loanID", BEGIN, END)


def row_order() -> Column:
    """Order of an observation: filing date, index file, line, position in the block."""
    return F.struct(F.col("dateFiled").alias("d"), F.col("source_file").alias("f"),
                    F.col("line_no").alias("l"), F.col("asset_pos").alias("p"))


def supersede(typed: DataFrame, order: Column | None = None) -> DataFrame:
    """Keep the last row per loan and reporting period, in `row_order` unless another is
    given; null dates match each other."""
    cols = typed.columns
    return (typed.groupBy(*PERIOD_KEY)
            .agg(F.max_by(F.struct(*cols), row_order() if order is None else order).alias("_r"))
            .select("_r.*"))


def superseded_rows(typed: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows removed by `supersede`, each with the row that replaced it."""
    ident = ["source_file", "line_no", "asset_pos"]
    removed = typed.join(winners.select(*ident), ident, "left_anti")
    kept = winners.select(*[F.col(c).alias(f"k_{c}") for c in
                            ("loanID", BEGIN, END, "accessionNumber", "formType", "dateFiled", "originalLoanAmount")])
    cond = ((removed["loanID"] == kept["k_loanID"]) & removed[BEGIN].eqNullSafe(kept[f"k_{BEGIN}"])
            & removed[END].eqNullSafe(kept[f"k_{END}"]))
    return removed.join(kept, cond).select(
        "loanID", BEGIN, END, "accessionNumber", "formType", "dateFiled", "line_no", "asset_pos",
        F.col("k_accessionNumber").alias("kept_accession"), F.col("k_formType").alias("kept_form_type"),
        F.col("k_dateFiled").alias("kept_date_filed"),
        (~F.col("originalLoanAmount").eqNullSafe(F.col("k_originalLoanAmount"))).alias("amount_changed"))


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", X.amount_bucket("originalLoanAmount"))


def modal_amounts(winners: DataFrame) -> DataFrame:
    """Per loan with an amount: the most frequent bucket (smaller on a tie) and its support."""
    counts = with_bucket(winners).groupBy("loanID", "bucket").agg(F.count(F.lit(1)).alias("n"))
    nn = F.col("bucket").isNotNull()
    per_loan = counts.groupBy("loanID").agg(
        F.max_by("bucket", F.when(nn, F.struct(F.col("n"), -F.col("bucket")))).alias("mode_bucket"),
        F.sum("n").alias("periods"),
        F.max(F.when(nn, F.col("n"))).alias("agreeing"),
        F.count("bucket").alias("distinct_buckets"))
    return per_loan.where(F.col("mode_bucket").isNotNull()).select(
        "loanID", "mode_bucket", F.col("periods").cast("bigint").alias("periods"),
        F.col("agreeing").cast("bigint").alias("agreeing"), "distinct_buckets")


def consistent_rows(winners: DataFrame, modes: DataFrame) -> DataFrame:
    """Rows whose bucket equals their loan's mode; null amounts and amount-less loans drop."""
    return (with_bucket(winners).join(modes.select("loanID", "mode_bucket"), "loanID")
            .where(F.col("bucket") == F.col("mode_bucket")).drop("bucket", "mode_bucket"))


def amount_outliers(winners: DataFrame, modes: DataFrame) -> DataFrame:
    rows = with_bucket(winners).join(modes.select("loanID", "mode_bucket"), "loanID", "left")
    return rows.where(~F.coalesce(F.col("bucket") == F.col("mode_bucket"), F.lit(False))).select(
        "loanID", BEGIN, END, "accessionNumber", "originalLoanAmount", "bucket", "mode_bucket")


def aligned_properties(props: DataFrame, loans: DataFrame) -> DataFrame:
    """Property rows from filings in which their loan survived quality control."""
    keys = loans.select(F.col("loanID").alias("_key_loan"), F.col("accessionNumber").alias("_key_acc"))
    return props.join(keys, ["_key_loan", "_key_acc"], "left_semi")


def first_appearance(typed: DataFrame) -> DataFrame:
    return typed.groupBy("loanID").agg(F.min(row_order()).alias("_first"))


def panel_order() -> list:
    """Trust, then each loan's first appearance (`_first`), then the row's own order."""
    return [F.col("CIK").asc(), F.col("_first").asc(), row_order().asc()]
