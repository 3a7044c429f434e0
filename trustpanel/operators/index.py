"""Quarterly form indexes: layout check, fixed-width parsing and derived indexes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C
from trustpanel.operators.ordering import with_position

INDEX_COLUMNS = ("form_type", "company_name", "cik", "date_filed", "file_name",
                 "accession_number", "source_file", "line_no")
PUBLISHED_HEADERS = {"form_type": "Form Type", "company_name": "Company Name", "cik": "CIK",
                     "date_filed": "Date Filed", "file_name": "File Name"}


class InvalidIndexFile(ValueError):
    pass


def _blank(line) -> F.Column:
    return F.trim(F.regexp_replace(line, r"\s", " ")) == ""


def file_layout(lines: DataFrame) -> DataFrame:
    """Header and separator line numbers of each index file (one row per file)."""
    return lines.groupBy("source_file").agg(
        F.min(F.when(F.col("line").startswith(C.INDEX_HEADER_PREFIX), F.col("line_no"))).alias("header_line"),
        F.min(F.when(F.col("line").startswith(C.INDEX_SEPARATOR_PREFIX), F.col("line_no"))).alias("separator_line"),
    ).withColumn(
        "valid",
        F.coalesce(F.col("header_line") < F.col("separator_line"), F.lit(False)),
    )


def index_file_check(lines: DataFrame) -> DataFrame:
    """Per index file: header and separator positions, validity and line counts."""
    layout = file_layout(lines)
    after = (lines.join(layout.select("source_file", "separator_line", "valid"), "source_file")
             .where(F.col("line_no") > F.col("separator_line"))
             .groupBy("source_file")
             .agg(F.count_if(~_blank(F.col("line")) & F.col("valid")).alias("data_lines"),
                  F.count_if(_blank(F.col("line"))).alias("blank_lines")))
    return (layout.join(after, "source_file", "left")
            .select("source_file", "header_line", "separator_line", "valid",
                    F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    F.coalesce("blank_lines", F.lit(0)).alias("blank_lines")))


def validated_layout(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The layout of every file, failing if any file lacks a header before its separator.

    There is one row per index file (one per quarter), so the layout is small
    and is brought to the driver once and broadcast back.
    """
    rows = file_layout(lines).collect()
    bad = sorted(r["source_file"] for r in rows if not r["valid"])
    if bad:
        raise InvalidIndexFile(
            "index files without a 'Form Type' header before a '---' separator: " + ", ".join(bad))
    return F.broadcast(spark.createDataFrame(
        [(r["source_file"], r["separator_line"]) for r in rows],
        "source_file string, separator_line bigint"))


def data_lines(spark: SparkSession, lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Lines after each file's first separator (blank lines dropped unless asked)."""
    layout = validated_layout(spark, lines)
    out = lines.join(layout, "source_file").where(F.col("line_no") > F.col("separator_line"))
    if not keep_blank:
        out = out.where(~_blank(F.col("line")))
    return out.drop("separator_line")


def split_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut the five fixed-width fields and type them."""
    fields = {}
    for name, start, width in C.INDEX_FIELDS:
        raw = (F.substring(F.col("line"), start + 1, width) if width is not None
               else F.expr(f"substr(line, {start + 1})"))
        trimmed = X.trim_blanks(raw)
        fields[name] = F.when(trimmed != "", trimmed)
    return lines.select(
        fields["form_type"].alias("form_type"),
        fields["company_name"].alias("company_name"),
        X.pad_cik(fields["cik"]).alias("cik"),
        X.strict_date(fields["date_filed"], "date filed").alias("date_filed"),
        fields["file_name"].alias("file_name"),
        X.accession_from_path(fields["file_name"]).alias("accession_number"),
        "source_file", "line_no", *keep,
    )


def index_rows(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """One typed filing row per non-blank data line; repeated lines stay."""
    return split_fields(data_lines(spark, lines))


def abs_rows(rows: DataFrame, forms=C.ASSET_REPORT_FORMS) -> DataFrame:
    return rows.where(F.col("form_type").isin(*forms))


def history_rows(rows: DataFrame, abs_index: DataFrame) -> DataFrame:
    """Every filing of any form by filers with an asset report."""
    filers = abs_index.select("cik").where(F.col("cik").isNotNull()).distinct()
    return rows.join(filers, "cik", "left_semi").select(*INDEX_COLUMNS)


def published_order() -> list:
    return [F.col("cik").asc(), F.col("date_filed").asc(), F.col("source_file").asc(), F.col("line_no").asc()]


def numbered(rows: DataFrame) -> DataFrame:
    """Rows numbered from 1 in the published (filer, date) order."""
    return with_position(rows.select(*INDEX_COLUMNS), published_order())


def form_profile(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.year("date_filed").alias("year"), F.quarter("date_filed").alias("quarter"), "form_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("cik").alias("filer_count"),
                 F.countDistinct("accession_number").alias("filing_count")))


def anomalies(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Blank, repeated, long-id and incomplete data lines."""
    data = data_lines(spark, lines, keep_blank=True)
    base = split_fields(data.select(
        "source_file", "line_no", "line", _blank(F.col("line")).alias("is_blank"),
        F.regexp_replace("line", r"\s+$", "").alias("rtrimmed")), keep=("line", "is_blank", "rtrimmed"))
    repeats = (base.groupBy("rtrimmed").agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1).select("rtrimmed", F.lit(True).alias("repeated")))
    flagged = base.join(repeats, "rtrimmed", "left")
    any_null = (F.col("form_type").isNull() | F.col("company_name").isNull() | F.col("cik").isNull()
                | F.col("date_filed").isNull() | F.col("file_name").isNull())
    issues = F.array_compact(F.array(
        F.when(F.col("is_blank"), F.lit("blank")),
        F.when(F.col("repeated"), F.lit("repeated")),
        F.when(F.length("cik") > C.CIK_WIDTH, F.lit("long_cik")),
        F.when(~F.col("is_blank") & any_null, F.lit("null_field")),
    ))
    return flagged.select("source_file", "line_no", F.explode(issues).alias("issue"), "line")


def name_history(rows: DataFrame) -> DataFrame:
    named = rows.where(F.col("cik").isNotNull() & F.col("company_name").isNotNull())
    per_name = named.groupBy("cik", "company_name").agg(
        F.min("date_filed").alias("first_filed"), F.max("date_filed").alias("last_filed"),
        F.count(F.lit(1)).alias("row_count"))
    multi = (per_name.groupBy("cik").agg(F.count(F.lit(1)).alias("names"))
             .where(F.col("names") > 1).select("cik"))
    return per_name.join(multi, "cik", "left_semi")


def quarter_calendar(spark: SparkSession, start: str = C.DEFAULT_CALENDAR_START,
                     as_of: str | dt.date | None = None) -> DataFrame:
    """Quarters from the one holding `start` through the last completed one."""
    as_of_col = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    first = F.trunc(F.lit(start).cast("date"), "quarter")
    last = F.add_months(F.trunc(as_of_col, "quarter"), -3)
    q = spark.range(1).select(
        F.when(last >= first, F.sequence(first, last, F.expr("interval 3 months")))
        .otherwise(F.array().cast("array<date>")).alias("qs"))
    return q.select(F.explode("qs").alias("quarter_start")).select(
        F.year("quarter_start").alias("year"), F.quarter("quarter_start").alias("quarter"), "quarter_start")


def pending_quarters(spark: SparkSession, lines: DataFrame, start: str = C.DEFAULT_CALENDAR_START,
                     as_of=None, base_url: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """Completed quarters whose index file is not among the landed index files."""
    cal = quarter_calendar(spark, start, as_of)
    m = F.regexp_extract("source_file", r"([0-9]{4})Q([1-4])_form\.idx$", 0)
    present = (lines.select("source_file").distinct().where(m != "")
               .select(F.regexp_extract("source_file", r"([0-9]{4})Q([1-4])_form\.idx$", 1).cast("int").alias("year"),
                       F.regexp_extract("source_file", r"([0-9]{4})Q([1-4])_form\.idx$", 2).cast("int").alias("quarter")))
    missing = cal.join(present, ["year", "quarter"], "left_anti")

    def fmt(template: str):
        return F.format_string(template.replace("{year}", "%d").replace("{quarter}", "%d"), "year", "quarter")

    return missing.select("year", "quarter", F.concat(F.lit(base_url), fmt(C.INDEX_URL_TEMPLATE)).alias("url"),
                          fmt(C.INDEX_FILE_TEMPLATE).alias("target_path"))
