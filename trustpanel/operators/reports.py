"""Reports over the panels, the parsed assets and the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C
from trustpanel.operators.assets import source_text
from trustpanel.operators.dictionary import Dictionary, cast_value
from trustpanel.operators.ordering import first_following, with_position
from trustpanel.operators.quality import BEGIN, END
from trustpanel.session import materialize

# ---------------------------------------------------------------- landed files


def landed_files(listing: DataFrame) -> DataFrame:
    return listing.select(
        "path", X.cik_from_raw_path("path").alias("cik"), X.accession_from_path("path").alias("accession_number"),
        "length", (F.col("length") == 0).alias("is_empty"), "modification_time")


def duplicate_landed_texts(texts: DataFrame) -> DataFrame:
    """Files whose text equals another file's.

    Texts are grouped by a 256-bit digest plus their length rather than by the
    text itself, so only small keys are shuffled; a digest collision would be
    needed to merge two different texts. The digests are kept, so that every
    text is read once.
    """
    keyed = materialize(texts.where(F.length("text") > 0).select(
        "path", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("bigint").alias("length")))
    groups = keyed.groupBy("digest", "length").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return keyed.join(groups, ["digest", "length"]).select("path", "group_path", "copies", "length")


def orphan_landed_files(listing: DataFrame, rows: DataFrame) -> DataFrame:
    files = landed_files(listing)
    known = rows.select("cik", "accession_number").where(
        F.col("cik").isNotNull() & F.col("accession_number").isNotNull()).distinct()
    return files.join(known, ["cik", "accession_number"], "left_anti").select(
        "path", "cik", "accession_number", "length", "modification_time")


def landing_lag_by_quarter(cmbs: DataFrame, listing: DataFrame) -> DataFrame:
    filings = cmbs.where(F.col("cik").isNotNull() & F.col("accession_number").isNotNull()).groupBy(
        "cik", "accession_number").agg(F.min("date_filed").alias("date_filed")).withColumn(
        "path", X.raw_path("cik", "accession_number"))
    landed = filings.join(listing.select("path", "modification_time"), "path")
    lag = F.datediff(F.to_date(F.col("modification_time")), F.col("date_filed"))
    return landed.groupBy(F.year("date_filed").alias("year"), F.quarter("date_filed").alias("quarter")).agg(
        F.count(F.lit(1)).alias("files"), F.min(lag).alias("min_lag"), F.max(lag).alias("max_lag"),
        F.avg(lag).alias("avg_lag"))


# ---------------------------------------------------------------- assets


def repeated_assets(records: DataFrame) -> DataFrame:
    return (records.where(F.col("assetNumber").isNotNull())
            .groupBy("cik", "accession_number", "assetNumber")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("asset_pos").alias("first_pos"))
            .where(F.col("occurrences") > 1))


def multi_property_exclusions(records: DataFrame, failed: DataFrame) -> DataFrame:
    bad = failed.select("cik", "accession_number").distinct()
    rows = records.where(F.col("is_loan") & ~F.coalesce(F.col("kept"), F.lit(False))).join(
        bad, ["cik", "accession_number"], "left_anti")
    cause = F.when(~F.coalesce(F.col("property_count") == 1, F.lit(False)), F.lit("count_not_one")).otherwise(
        F.lit("split_number"))
    return rows.groupBy("cik", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("assets"), F.countDistinct("accession_number").alias("filings"))


def dictionary_coverage(found: DataFrame, loan_variables: list[str]) -> DataFrame:
    """Element names counted in kept assets (name, assets) against the dictionary's loan variables."""
    spark = found.sparkSession
    dict_df = spark.createDataFrame([(v,) for v in loan_variables], "name string").withColumn(
        "in_dictionary", F.lit(True))
    both = found.join(dict_df, "name", "full")
    assets = F.coalesce(F.col("assets"), F.lit(0)).cast("bigint")
    in_dict = F.coalesce(F.col("in_dictionary"), F.lit(False))
    status = (F.when(F.col("name").isin(*C.LOAN_PROVENANCE), F.lit("mapped"))
              .when(~in_dict, F.lit("dropped"))
              .when(assets == 0, F.lit("never_seen"))
              .otherwise(F.lit("mapped")))
    return both.select("name", assets.alias("assets"), in_dict.alias("in_dictionary"), status.alias("status"))


def cast_nulls(base: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Per typed variable, values present in the XML that typing turned into null.

    `base` has a row with the parsed asset for each typed row. Source and typed value are
    compared in the row itself, and one row of counts is all that is shuffled.
    """
    sources = {"loan": F.col("asset"), "property": F.get(F.col("asset")["property"], 0)}
    provenance = {*C.LOAN_PROVENANCE, *C.PROPERTY_PROVENANCE, "assetNumber"}
    typed = [(entity, v, t) for entity in sources for v, t in getattr(dictionary, entity)
             if t in ("datetime", "boolean", "float", "int") and v not in provenance and v not in C.CODE_FIELDS]
    counts = []
    for i, (entity, v, t) in enumerate(typed):
        text = source_text(sources[entity][v])
        counts += [F.count(text).alias(f"present_{i}"),
                   F.count_if(text.isNotNull() & cast_value(text, t).isNull()).alias(f"nulled_{i}")]
    rows = F.array(*[F.struct(F.lit(entity).alias("entity"), F.lit(v).alias("variable"), F.lit(t).alias("data_type"),
                              F.col(f"present_{i}").alias("present"), F.col(f"nulled_{i}").alias("nulled"))
                     for i, (entity, v, t) in enumerate(typed)])
    return base.agg(*counts).select(F.inline(rows)).where(F.col("present") > 0)


# ---------------------------------------------------------------- panels


def with_period_end(panel: DataFrame) -> DataFrame:
    return panel.where(F.col(END).isNotNull())


def loan_history_summary(panel: DataFrame, modes: DataFrame) -> DataFrame:
    latest = F.struct(F.col(END).isNotNull().alias("has_end"), F.col(END).alias("end"),
                      F.col("dateFiled").alias("filed"), F.col("accessionNumber").alias("acc"))
    per_loan = panel.groupBy("loanID").agg(
        F.first("CIK").alias("CIK"), F.count(F.lit(1)).alias("periods"),
        F.min(END).alias("first_period_end"), F.max(END).alias("last_period_end"),
        F.max_by(F.struct("reportPeriodEndActualBalanceAmount", "paymentStatusLoanCode"), latest).alias("_l"))
    return per_loan.join(modes.select("loanID", "mode_bucket"), "loanID", "left").select(
        "loanID", "CIK", "periods", "first_period_end", "last_period_end",
        F.col("mode_bucket").alias("original_amount_bucket"),
        F.col("_l.reportPeriodEndActualBalanceAmount").alias("latest_balance"),
        F.col("_l.paymentStatusLoanCode").alias("latest_status"))


def trust_period_totals(panel: DataFrame) -> DataFrame:
    return with_period_end(panel).groupBy("CIK", END).agg(
        F.countDistinct("loanID").alias("loans"), F.sum("originalLoanAmount").alias("original_total"),
        F.sum("reportPeriodEndActualBalanceAmount").alias("balance_total"),
        F.count_if(F.col("paymentStatusLoanCode").isNotNull() & (F.col("paymentStatusLoanCode") != "0"))
        .alias("delinquent"))


def neighbour_rows(panel: DataFrame, columns: list[str], previous: list[str], following: list[str]) -> DataFrame:
    """The named columns of each row, and those of the loan's previous and following reported periods.

    Rows are numbered in one global (loan, period end, period start) order by
    range partitioning, and each row is joined to the rows numbered just before and
    after it when they have the same loan. A loan with very many rows is spread
    over several sorted partitions instead of being gathered into one task.
    """
    rows = with_period_end(panel).select("loanID", "CIK", BEGIN, *dict.fromkeys([END, *columns]))
    order = [F.col("loanID").asc(), F.col(END).asc(), F.col(BEGIN).asc_nulls_first()]
    out = numbered = with_position(rows, order, "_pos")
    for name, step, taken in (("prev", 1, previous), ("next", -1, following)):
        if taken:
            other = numbered.select(F.col("loanID").alias("_l"), (F.col("_pos") + step).alias("_p"), *[F.col(c).alias(f"{name}_{c}") for c in taken])
            out = out.join(other, (F.col("loanID") == F.col("_l")) & (F.col("_pos") == F.col("_p")), "left") \
                .withColumn(f"_has_{name}", F.col("_l").isNotNull()).drop("_l", "_p")
    return out.drop("_pos")


def previous_rows(panel: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of each row and of the loan's previous reported period."""
    return neighbour_rows(panel, columns, columns, [])


def loan_balance_changes(panel: DataFrame) -> DataFrame:
    bal = "reportPeriodEndActualBalanceAmount"
    rows = previous_rows(panel, [END, bal])
    return rows.select("loanID", BEGIN, END, F.col(f"prev_{END}").alias("prev_period_end"),
                       (F.col(bal) - F.col(f"prev_{bal}")).alias("balance_change"))


def delinquency_transitions(panel: DataFrame) -> DataFrame:
    s = "paymentStatusLoanCode"
    rows = previous_rows(panel, [END, s]).where(F.col("_has_prev"))
    return rows.groupBy(F.col(f"prev_{s}").alias("from_status"), F.col(s).alias("to_status")).agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("loanID").alias("loans"))


def missing_monthly_reports(panel: DataFrame) -> DataFrame:
    months = with_period_end(panel).select("CIK", F.trunc(END, "month").alias("month")).distinct()
    spans = months.groupBy("CIK").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    between = spans.where(F.months_between("hi", "lo") > 1).select(
        "CIK", F.explode(F.sequence(F.add_months("lo", 1), F.add_months("hi", -1),
                                    F.expr("interval 1 month"))).alias("missing_month"))
    return between.join(months.withColumnRenamed("month", "missing_month"), ["CIK", "missing_month"], "left_anti")


def workout_code_counts(panel: DataFrame) -> DataFrame:
    parts = []
    for field in ("workoutStrategyCode", "modificationCode"):
        if field not in panel.columns:
            continue
        codes = panel.select("loanID", F.explode(F.array_distinct(F.split(field, ","))).alias("code"))
        parts.append(codes.groupBy(F.lit(field).alias("field"), "code").agg(
            F.count(F.lit(1)).alias("periods"), F.countDistinct("loanID").alias("loans")))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def loan_id_format_conflicts(panel: DataFrame) -> DataFrame:
    digits = panel.where(F.col("assetNumber").rlike("^[0-9]+$")).withColumn(
        "norm", F.coalesce(F.nullif(F.regexp_replace("assetNumber", "^0+", ""), F.lit("")), F.lit("0")))
    g = digits.groupBy("CIK", "norm").agg(
        F.array_join(F.array_sort(F.collect_set("assetNumber")), ",").alias("variants"),
        F.countDistinct("assetNumber").alias("n_variants"),
        F.countDistinct("loanID").alias("loan_ids"), F.count(F.lit(1)).alias("rows"))
    return g.where(F.col("n_variants") > 1).drop("n_variants")


def latest_property_snapshot(props: DataFrame) -> DataFrame:
    order = F.struct(F.col("dateFiled").alias("d"), F.col("accessionNumber").alias("a"))
    return props.groupBy("propertyID").agg(F.max_by(F.struct(*props.columns), order).alias("_r")).select("_r.*")


def failed_then_amended(failed: DataFrame, eligible: DataFrame) -> DataFrame:
    """For each failed row, the first later amendment of its trust that did not fail.

    Failed rows and candidate amendments are put in one (trust, filing order)
    sequence and each failed row takes the next amendment after it, without
    pairing every failure with every amendment of its trust.
    """
    bad_rows = failed.select("source_file", "line_no")
    fixes = eligible.where(F.col("form_type") == C.AMENDMENT_FORM).join(bad_rows, ["source_file", "line_no"],
                                                                        "left_anti")
    cols = ["cik", "accession_number", "date_filed", "source_file", "line_no"]
    events = failed.select(*cols, "reason", F.lit(False).alias("is_fix")).unionByName(
        fixes.select(*cols, F.lit(None).cast("string").alias("reason"), F.lit(True).alias("is_fix")))
    nxt = first_following(events, "cik", ["date_filed", "source_file", "line_no"], F.col("is_fix"),
                          ["accession_number", "date_filed"])
    return nxt.where(~F.col("is_fix")).select(
        "cik", "accession_number", "source_file", "line_no", "reason",
        F.col("next_accession_number").alias("amended_accession"),
        F.datediff(F.col("next_date_filed"), F.col("date_filed")).alias("days_to_amend"))


def approx_distinct_loans_by_quarter(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loans per quarter of the period end."""
    return with_period_end(panel).groupBy(F.year(END).alias("year"), F.quarter(END).alias("quarter")).agg(
        F.approx_count_distinct("loanID", rsd).cast("double").alias("loans_estimate"))


def approx_amount_quantiles(modes: DataFrame, snapshot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of loans' consensus amounts per property type from a mergeable quantile sketch."""
    types = snapshot.select("loanID", "propertyTypeCode")
    pop = modes.select("loanID", F.col("mode_bucket").cast("double").alias("amount")).join(types, "loanID", "left")
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return pop.groupBy("propertyTypeCode").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q")).select(
        "propertyTypeCode", "loans", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"))


def trust_parse_summary(eligible: DataFrame, failed: DataFrame, loans: DataFrame, props: DataFrame) -> DataFrame:
    base = eligible.groupBy("cik").agg(F.first("trust_name").alias("trust_name"),
                                       F.count(F.lit(1)).alias("filings"))
    f = failed.groupBy("cik").agg(F.count(F.lit(1)).alias("failed"))
    lr = loans.groupBy(F.col("CIK").alias("cik")).agg(F.count(F.lit(1)).alias("loan_rows"))
    pr = props.groupBy(F.col("CIK").alias("cik")).agg(F.count(F.lit(1)).alias("prop_rows"))
    out = base.join(f, "cik", "left").join(lr, "cik", "left").join(pr, "cik", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("cik", "trust_name", "filings", (F.col("filings") - z("failed")).alias("parsed"),
                      z("failed").alias("failed"), z("loan_rows").alias("loan_rows"), z("prop_rows").alias("prop_rows"))


def servicer_transfers(panel: DataFrame) -> DataFrame:
    """Loan periods whose primary servicer differs from the loan's previous reported period."""
    s = "primaryServicerName"
    rows = previous_rows(panel, [END, s]).where(
        F.col("_has_prev") & F.col(s).isNotNull() & F.col(f"prev_{s}").isNotNull()
        & (F.col(s) != F.col(f"prev_{s}")))
    return rows.select("loanID", "CIK", BEGIN, END, F.col(f"prev_{END}").alias("prev_period_end"),
                       F.col(f"prev_{s}").alias("from_servicer"), F.col(s).alias("to_servicer"))
