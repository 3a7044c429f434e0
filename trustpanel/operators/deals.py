"""Selecting commercial-mortgage deals among asset-report filers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C
from trustpanel.operators.assets import needed_texts
from trustpanel.operators.index import INDEX_COLUMNS
from trustpanel.operators.ordering import last_by
from trustpanel.session import materialize


def with_auto_keyword(abs_index: DataFrame, keywords=C.AUTO_KEYWORDS) -> DataFrame:
    return abs_index.withColumn("keyword", X.first_keyword("company_name", keywords))


def auto_name_exclusion(abs_index: DataFrame, keywords=C.AUTO_KEYWORDS) -> DataFrame:
    """Asset-report rows whose company name carries an auto or vehicle keyword."""
    return with_auto_keyword(abs_index, keywords).where(F.col("keyword").isNotNull()).select(
        *INDEX_COLUMNS, "keyword")


def without_auto_names(abs_index: DataFrame, keywords=C.AUTO_KEYWORDS) -> DataFrame:
    return with_auto_keyword(abs_index, keywords).where(F.col("keyword").isNull()).select(*INDEX_COLUMNS)


def latest_filing(rows: DataFrame) -> DataFrame:
    """Per filer, the last non-null value of every column in filing order."""
    others = [c for c in INDEX_COLUMNS if c != "cik"]
    return last_by(rows, ["cik"], X.filing_order(), others, skip_nulls=True).select(*INDEX_COLUMNS)


def landed_paths(listing: DataFrame) -> DataFrame:
    """Paths of landed, non-empty files."""
    return listing.where(F.col("length") > 0).select("path")


def marker_flags(texts: DataFrame, markers=C.CMBS_MARKERS, keep: Sequence[Column | str] = ()) -> DataFrame:
    """(path, nonempty, has_marker) of every text, taken where it is read, so that no text is shuffled.

    `keep` gives further columns to take in the same scan.
    """
    hit = None
    for m in markers:
        hit = F.col("text").contains(m) if hit is None else hit | F.col("text").contains(m)
    return texts.select("path", (F.col("text") != "").alias("nonempty"), hit.alias("has_marker"), *keep)


def classify(latest: DataFrame, texts: DataFrame | None, markers=C.CMBS_MARKERS,
             flags: DataFrame | None = None) -> DataFrame:
    """Flag each filer from its latest asset report's text: true, false, or null if unavailable.

    Only those reports' texts are searched.
    """
    keyed = latest.withColumn("path", X.raw_path("cik", "accession_number"))
    if flags is None:
        keyed = materialize(keyed)
        flags = marker_flags(needed_texts(keyed.withColumnRenamed("path", "file_path"), texts), markers)
    ok = F.coalesce(F.col("nonempty"), F.lit(False))
    return keyed.join(flags, "path", "left").select(
        "cik", "company_name", "accession_number", ok.alias("request_ok"),
        F.when(ok, F.col("has_marker")).alias("is_cmbs"))


def cmbs_rows(abs_kept: DataFrame, classification: DataFrame) -> DataFrame:
    """Asset-report rows of filers flagged true."""
    true_filers = classification.where(F.col("is_cmbs")).select("cik")
    return abs_kept.join(true_filers, "cik", "left_semi").select(*INDEX_COLUMNS)


def classification_summary(classification: DataFrame) -> DataFrame:
    """Filers not flagged true, with the totals of the classification on every row."""
    t = classification.agg(
        F.count(F.lit(1)).alias("filers_checked"),
        F.count_if(F.col("request_ok")).alias("checks_ok"),
        F.count_if(F.col("is_cmbs")).alias("cmbs_found"),
    ).first()
    totals = [F.lit(t[c]).cast("bigint").alias(c) for c in ("filers_checked", "checks_ok", "cmbs_found")]
    excluded = classification.where(~F.col("is_cmbs").eqNullSafe(True)).select(
        "cik", "company_name", "is_cmbs", *totals)
    if t["filers_checked"] - t["cmbs_found"] > 0:
        return excluded
    spark = classification.sparkSession
    return spark.range(1).select(
        F.lit(None).cast("string").alias("cik"), F.lit(None).cast("string").alias("company_name"),
        F.lit(None).cast("boolean").alias("is_cmbs"), *totals)


def classification_fetch_plan(latest: DataFrame, listing: DataFrame,
                              base_url: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """Latest asset reports not yet landed, for the fetcher."""
    keyed = latest.withColumn("target_path", X.raw_path("cik", "accession_number"))
    landed = landed_paths(listing).withColumnRenamed("path", "target_path")
    return keyed.join(landed, "target_path", "left_anti").select(
        "cik", "accession_number", F.concat(F.lit(base_url), F.col("file_name")).alias("url"), "target_path")


def filing_fetch_plan(cmbs: DataFrame, listing: DataFrame, base_url: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """CMBS-index filings whose file has not landed, with their first index row's details."""
    firsts = cmbs.where(F.col("cik").isNotNull() & F.col("accession_number").isNotNull()).groupBy(
        "cik", "accession_number").agg(
        F.min_by(F.struct("date_filed", "company_name", "file_name"), X.filing_order()).alias("f"))
    keyed = firsts.withColumn("target_path", X.raw_path("cik", "accession_number"))
    landed = landed_paths(listing).withColumnRenamed("path", "target_path")
    return keyed.join(landed, "target_path", "left_anti").select(
        "cik", "accession_number", F.col("f.date_filed").alias("date_filed"),
        F.col("f.company_name").alias("company_name"),
        F.concat(F.lit(base_url), F.col("f.file_name")).alias("url"), "target_path")
