"""Gates deciding which asset reports are parsed: depositors, completeness, prospectus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C
from trustpanel.operators.deals import landed_paths
from trustpanel.operators.graph import latest_names

ELIGIBLE_COLUMNS = ("form_type", "company_name", "cik", "date_filed", "file_name", "accession_number",
                    "source_file", "line_no", "prospectus_date", "trust_name", "file_path")


def depositors(degrees: DataFrame) -> DataFrame:
    return degrees.where(F.col("is_depositor")).select("cik")


def download_completeness(cmbs: DataFrame, degrees: DataFrame, listing: DataFrame) -> DataFrame:
    """Per non-depositor filer, the share of its CMBS-index rows whose file landed non-empty."""
    rows = cmbs.join(depositors(degrees), "cik", "left_anti").withColumn(
        "path", X.raw_path("cik", "accession_number"))
    landed = landed_paths(listing).withColumn("downloaded", F.lit(True))
    flagged = rows.join(landed, "path", "left")
    return flagged.groupBy("cik").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("downloaded").isNotNull()).alias("downloaded"),
    ).select("cik", "rows", "downloaded", (F.col("downloaded") / F.col("rows")).alias("share"),
             (F.col("downloaded") == F.col("rows")).alias("complete"))


def prospectus_dates(history: DataFrame, completeness: DataFrame, form: str = C.PROSPECTUS_FORM) -> DataFrame:
    """Earliest final prospectus of each complete trust."""
    complete = completeness.where(F.col("complete")).select("cik")
    return (history.where(F.col("form_type") == form)
            .join(complete, "cik", "left_semi")
            .groupBy("cik").agg(F.min("date_filed").alias("prospectus_date"),
                                F.count(F.lit(1)).alias("prospectus_count")))


def gated_rows(cmbs: DataFrame, degrees: DataFrame, completeness: DataFrame) -> DataFrame:
    """CMBS-index rows of complete, non-depositor filers."""
    complete = completeness.where(F.col("complete")).select("cik")
    return cmbs.join(depositors(degrees), "cik", "left_anti").join(complete, "cik", "left_semi")


def eligible_filings(cmbs: DataFrame, degrees: DataFrame, completeness: DataFrame,
                     prospectus: DataFrame) -> DataFrame:
    """Asset reports filed after their trust's final prospectus, with the trust's name."""
    kept = gated_rows(cmbs, degrees, completeness).join(
        prospectus.select("cik", "prospectus_date"), "cik").where(
        F.col("date_filed") > F.col("prospectus_date"))
    names = kept.groupBy("cik").agg(F.max_by("company_name", X.filing_order()).alias("trust_name"))
    return kept.join(names, "cik").withColumn(
        "file_path", X.raw_path("cik", "accession_number")).select(*ELIGIBLE_COLUMNS)


def exclusion_report(degrees: DataFrame, completeness: DataFrame, cmbs: DataFrame) -> DataFrame:
    excluded = degrees.where(F.col("is_depositor")).select("cik", F.lit("depositor").alias("reason")).unionByName(
        completeness.where(~F.col("complete")).select("cik", F.lit("incomplete").alias("reason")))
    return excluded.join(latest_names(cmbs), "cik", "left").select(
        "cik", "reason", "company_name", X.filer_label("company_name", "cik").alias("label"))


def scope_summary(eligible: DataFrame) -> DataFrame:
    return eligible.agg(F.count(F.lit(1)).alias("filings"), F.countDistinct("cik").alias("trusts"))


def trust_names(eligible: DataFrame) -> DataFrame:
    return eligible.groupBy("cik").agg(
        F.max_by("company_name", X.filing_order()).alias("trust_name"),
        F.count(F.lit(1)).alias("filings"),
        F.min("date_filed").alias("first_filed"), F.max("date_filed").alias("last_filed"))


def prospectus_gate_drops(cmbs: DataFrame, degrees: DataFrame, completeness: DataFrame,
                          prospectus: DataFrame, eligible: DataFrame) -> DataFrame:
    gated = gated_rows(cmbs, degrees, completeness)
    dropped = gated.join(eligible.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    out = dropped.join(prospectus.select("cik", "prospectus_date"), "cik", "left")
    reason = (F.when(F.col("prospectus_date").isNull(), F.lit("no_prospectus"))
              .when(F.col("date_filed") == F.col("prospectus_date"), F.lit("same_day"))
              .otherwise(F.lit("before_prospectus")))
    return out.select("cik", "accession_number", "date_filed", "source_file", "line_no", "prospectus_date",
                      reason.alias("reason"))


def duplicate_trust_panels(eligible: DataFrame) -> DataFrame:
    """Pairs of eligible filers listed on the same filings."""
    pairs = eligible.select("cik", "accession_number").where(
        F.col("cik").isNotNull() & F.col("accession_number").isNotNull()).distinct()
    per_filer = pairs.groupBy("cik").agg(F.count(F.lit(1)).alias("filings"))
    multi = (pairs.groupBy("accession_number").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).select("accession_number"))
    shared = pairs.join(multi, "accession_number", "left_semi")
    a, b = shared.alias("a"), shared.alias("b")
    joined = a.join(b, (F.col("a.accession_number") == F.col("b.accession_number"))
                    & (F.col("a.cik") < F.col("b.cik"))).groupBy(
        F.col("a.cik").alias("cik_a"), F.col("b.cik").alias("cik_b")).agg(F.count(F.lit(1)).alias("shared"))
    fa = per_filer.select(F.col("cik").alias("cik_a"), F.col("filings").alias("a_filings"))
    fb = per_filer.select(F.col("cik").alias("cik_b"), F.col("filings").alias("b_filings"))
    return joined.join(fa, "cik_a").join(fb, "cik_b").select("cik_a", "cik_b", "shared", "a_filings", "b_filings")
