"""Analyses of the finished panels: exposure, run-off, property histories, plausibility, ages.

They work on observations: loan panel rows with the property row made from the same asset.
"Last" and "previous" rows of a loan go by (period end, period start), null starts first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustpanel.operators.dictionary import Dictionary
from trustpanel.operators.ordering import with_position
from trustpanel.operators.quality import BEGIN, END
from trustpanel.operators.reports import previous_rows, with_period_end
from trustpanel.session import materialize

SOURCE = ["source_file", "line_no", "asset_pos"]
AMOUNT, BALANCE, STATUS = "originalLoanAmount", "reportPeriodEndActualBalanceAmount", "paymentStatusLoanCode"
VALUE, OCCUPANCY, INCOME = ("valuationSecuritizationAmount", "physicalOccupancySecuritizationPercentage",
                            "mostRecentNetOperatingIncomeAmount")


def observations(loans: DataFrame, properties: DataFrame, d: Dictionary) -> DataFrame:
    """Loan panel rows with the property variables that they do not have themselves."""
    own = [v for v in d.names("property") if v not in d.names("loan")]
    return loans.join(properties.select(*SOURCE, *own), SOURCE).select(*d.names("loan"), *own)


def period_order() -> Column:
    return F.struct(END, BEGIN)


def last_of_month(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each loan's last row of every calendar month: loanID, month and the given columns."""
    return with_period_end(rows).groupBy("loanID", F.trunc(END, "month").alias("month")).agg(
        F.max_by(F.struct(*columns), period_order()).alias("_last")).select("loanID", "month", "_last.*")


def exposure_over_time(observed: DataFrame) -> DataFrame:
    """Loans, balance and share of the month's balance by property type, state, maturity year and servicer."""
    rows = last_of_month(observed, [BALANCE, "propertyTypeCode", "propertyState", "maturityDate", "primaryServicerName"])
    views = {"property_type": F.col("propertyTypeCode"), "state": F.col("propertyState"),
             "maturity_year": F.year("maturityDate").cast("string"), "servicer": F.col("primaryServicerName")}
    views = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in views.items()])
    sums = rows.select("month", BALANCE, F.inline(views)).groupBy("month", "dimension", "value").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(BALANCE).alias("balance"))
    # Every dimension holds all loans of the month, so its values add up to the month's balance.
    total = F.sum("balance").over(Window.partitionBy("month", "dimension"))
    return sums.withColumn("share", F.try_divide("balance", total))


def validate_panels(observed: DataFrame) -> DataFrame:
    """One row per panel row and rule that it breaks; a comparison with a null breaks none."""
    outside = lambda c, low, high: (F.col(c) < low) | (F.col(c) > high)
    rules = {
        "period_reversed": F.col(END) < F.col(BEGIN),
        "maturity_before_origination": F.col("maturityDate") < F.col("originationDate"),
        "balance_out_of_range": outside(BALANCE, 0, F.col(AMOUNT) + 100),
        "occupancy_out_of_range": outside(OCCUPANCY, 0, 1),
        "built_after_filing": F.col("yearBuiltNumber") > F.year("dateFiled"),
    }
    broken = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in rules.items()]))
    return observed.select(F.explode(broken).alias("rule"), "CIK", "loanID", "accessionNumber", BEGIN, END)


def trust_balance_runoff(panel: DataFrame) -> DataFrame:
    """Per trust and period end, the balance outstanding and its share of the original pool.

    A loan counts with its original amount until it first reports a balance, with its latest
    balance while it reports, and with nothing after its last report. These are steps in time,
    so running sums of the steps of all loans give every date's total without a row per loan
    and date. Sums are decimal; a balance of over 30 digits counts as not reported.
    """
    money = lambda c: F.col(c).try_cast("decimal(38,4)")
    rows = with_period_end(panel).select("CIK", "loanID", BEGIN, END, money(AMOUNT).alias("amount"), money(BALANCE).alias("balance"))
    known = F.when(F.col("balance").isNotNull(), period_order())
    loans = materialize(rows.groupBy("CIK", "loanID").agg(
        F.min_by("amount", period_order()).alias("amount"), F.min_by("balance", known).alias("first"), F.min_by(END, known).alias("since"),
        F.max_by("balance", known).alias("last"), F.max(END).alias("until")))
    changes = previous_rows(rows.where("balance is not null"), ["balance"]).where("_has_prev")
    step = lambda day, change, after: F.struct(day.alias(END), change.cast("decimal(38,4)").alias("step"), F.lit(after).alias("after"))
    steps = changes.select("CIK", F.col(END), (F.col("balance") - F.col("prev_balance")).cast("decimal(38,4)").alias("step"), F.lit(False).alias("after")) \
        .unionByName(loans.select("CIK", F.inline(F.array(
            step(F.col("since"), F.col("first") - F.col("amount"), False),
            step(F.col("until"), -F.coalesce("last", "amount"), True)))).where(F.col(END).isNotNull()))
    days = steps.groupBy("CIK", END).agg(F.sum(F.when(~F.col("after"), F.col("step"))).alias("now"), F.sum(F.when(F.col("after"), F.col("step"))).alias("later")) \
        .join(rows.select("CIK", END).distinct(), ["CIK", END], "right").fillna(0, ["now", "later"])
    # A row per trust and period end, so a trust's rows are few.
    order = Window.partitionBy("CIK").orderBy(END)
    change = F.sum("now").over(order) + F.coalesce(F.sum("later").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    original = loans.groupBy("CIK").agg(F.sum("amount").alias("original"))
    out = days.select("CIK", END, change.alias("change")).join(original, "CIK")
    return out.select("CIK", END, F.col("original").cast("double").alias("original_balance"),
                      (F.col("original") + F.col("change")).cast("double").alias("outstanding_balance")) \
        .withColumn("share", F.try_divide("outstanding_balance", "original_balance"))


def property_history(observed: DataFrame) -> DataFrame:
    """Every period of a property with the changes in value, occupancy and income since the one before."""
    names = {"value": VALUE, "occupancy": OCCUPANCY, "income": INCOME}
    # A property has its loan's number, so the loan's periods are the property's.
    rows = previous_rows(observed, [END, *names.values()])
    return rows.select("CIK", F.col("loanID").alias("propertyID"), BEGIN, END, *[F.col(c).alias(n) for n, c in names.items()],
                       F.col(f"prev_{END}").alias("prev_period_end"), *[(F.col(c) - F.col(f"prev_{c}")).alias(f"{n}_change") for n, c in names.items()])


def shared_properties(snapshot: DataFrame) -> DataFrame:
    """Properties that secure loans of several trusts, matched by address.

    Address, city and state are compared by their letters and digits without regard to
    case, and the zip code by its first five characters. A row that lacks one matches none.
    """
    plain = lambda c: F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")
    key = F.array(plain("propertyAddress"), plain("propertyCity"), plain("propertyState"), F.substring("propertyZip", 1, 5))
    rows = materialize(snapshot.select("propertyID", "CIK", key.alias("place")).where(F.forall("place", lambda part: F.coalesce(part != "", F.lit(False)))))
    # A written table on either side lets Spark split the join at an address with very many rows.
    groups = materialize(rows.groupBy("place").agg(F.min("propertyID").alias("group_id"), F.countDistinct("CIK").alias("trusts")).where("trusts > 1"))
    return rows.join(groups, "place").select("propertyID", "CIK", "group_id", "trusts")


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The keys and the median of their non-null values; an even number gives the middle two's mean.

    Values are put in one sorted sequence over all groups and the middle ones are looked up
    by number, so a group of any size is spread over many tasks.
    """
    numbered = materialize(with_position(rows.where(F.col(value).isNotNull()).select(*keys, value), [*[F.col(k) for k in keys], F.col(value)], "_pos"))
    middle = numbered.groupBy(*keys).agg(F.min("_pos").alias("low"), F.max("_pos").alias("high")).select(
        F.explode(F.array(F.expr("(low + high) div 2"), F.expr("(low + high + 1) div 2"))).alias("_pos"))
    return numbered.join(middle, "_pos").groupBy(*keys).agg(F.avg(value).alias("median"))


def property_market_benchmarks(observed: DataFrame, shared: DataFrame) -> DataFrame:
    """Median value per square foot, income yield and occupancy by year, property type and state.

    A property counts once a year, with its last row, also when several trusts report it.
    """
    rows = with_period_end(observed).join(shared.select("propertyID", "group_id"), "propertyID", "left")
    columns = ["propertyTypeCode", "propertyState", VALUE, OCCUPANCY, INCOME, "netRentableSquareFeetNumber"]
    last = materialize(rows.groupBy(F.year(END).alias("year"), F.coalesce("group_id", "propertyID").alias("group_id")).agg(
        F.max_by(F.struct(*columns), F.struct(END, BEGIN, "propertyID")).alias("_r")).select(
        "year", F.col("_r.propertyTypeCode").alias("property_type"), F.col("_r.propertyState").alias("state"),
        F.try_divide(f"_r.{VALUE}", "_r.netRentableSquareFeetNumber").alias("value_per_sqft"),
        F.try_divide(f"_r.{INCOME}", f"_r.{VALUE}").alias("income_yield"), F.col(f"_r.{OCCUPANCY}").alias("occupancy")))
    keys, figures = ["year", "property_type", "state"], ["value_per_sqft", "income_yield", "occupancy"]
    stacked = last.select(*keys, F.inline(F.array(*[F.struct(F.lit(f).alias("figure"), F.col(f).alias("value")) for f in figures])))
    medians = exact_medians(stacked, [*keys, "figure"], "value").select(*keys, F.lit(0).alias("n"), *[F.when(F.col("figure") == f, F.col("median")).alias(f) for f in figures])
    # Grouping matches null types and states with each other, as a join would not.
    counts = last.select(*keys, F.lit(1).alias("n"), *[F.lit(None).cast("double").alias(f) for f in figures])
    return counts.unionByName(medians).groupBy(*keys).agg(F.sum("n").alias("properties"), *[F.max(f).alias(f) for f in figures])


def is_delinquent(status: str | Column = STATUS, current: tuple[str, ...] = ("0",)) -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return status.isNotNull() & ~status.isin(*current)


def delinquency_by_loan_age(panel: DataFrame, current: tuple[str, ...] = ("0",)) -> DataFrame:
    """Per origination year and loan age in months: loans at risk, newly delinquent, and the share still current."""
    months = lambda day: 12 * F.year(day) + F.month(day)
    rows = with_period_end(panel).select("loanID", "originationDate", months(END).alias("month"), is_delinquent(current=current).alias("late"))
    # One row per loan and month first, so that no loan has many.
    monthly = rows.groupBy("loanID", "month").agg(F.min("originationDate").alias("origin"), F.max("late").alias("late"))
    loans = monthly.groupBy("loanID").agg(F.min("origin").alias("origin"), F.min(F.when(F.col("late"), F.col("month"))).alias("first_late")).where("origin is not null")
    at_risk = monthly.select("loanID", "month").join(loans, "loanID").where("first_late is null or month <= first_late")
    ages = at_risk.groupBy(F.year("origin").alias("vintage"), (F.col("month") - months("origin")).alias("age")).agg(
        F.count(F.lit(1)).alias("at_risk"), F.count_if(F.col("month") == F.col("first_late")).alias("newly_delinquent"))
    left = F.product(1 - F.col("newly_delinquent") / F.col("at_risk"))
    return ages.withColumn("share_current", left.over(Window.partitionBy("vintage").orderBy("age")))


def monthly_loan_panel(observed: DataFrame) -> DataFrame:
    """One row per loan and calendar month between its first and last report, gaps filled from
    the month before and marked."""
    columns = [c for c in observed.columns if c != "loanID"]
    last = last_of_month(observed, columns)
    # A loan has one row a month here, so its window is short.
    following = F.lead("month").over(Window.partitionBy("loanID").orderBy("month"))
    filled = last.withColumn("_until", F.coalesce(F.add_months(following, -1), F.col("month"))).withColumnRenamed("month", "_month") \
        .withColumn("month", F.explode(F.sequence("_month", "_until", F.expr("interval 1 month"))))
    return filled.select("month", (F.col("month") != F.col("_month")).alias("carried"), *observed.columns)


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loan periods that one release of the panel added, removed or changed, with the changed columns."""
    key = ["loanID", BEGIN, END]
    others = [c for c in after.columns if c not in key]
    # Grouping matches null dates with each other, as a join would not.
    both = before.select(*key, F.struct(*others).alias("old"), F.lit(None).cast(after.select(F.struct(*others)).schema[0].dataType).alias("new")).unionByName(
        after.select(*key, F.lit(None).cast(before.select(F.struct(*others)).schema[0].dataType).alias("old"), F.struct(*others).alias("new"))) \
        .groupBy(*key).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return both.select(*key, change.alias("change"), F.when(change == "changed", F.array_join(differ, ",")).alias("changed_columns")).where("change is not null")


def filing_outcomes(abs_index: DataFrame, stages: dict[str, DataFrame], panel: DataFrame) -> DataFrame:
    """Every asset report of the index with the stage that dropped it, or 'in_panel'.

    `stages` holds the results of the stages: named (rows with an auto keyword), classes,
    degrees, completeness, gate_drops and failed. `panel` is the loan panel with its source columns.
    """
    line = ["source_file", "line_no"]
    rows = abs_index.select(*line, "cik", "company_name", "form_type", "date_filed", "accession_number")
    marked = {
        "named": stages["named"].select(*line, F.lit(True).alias("named")), "classes": stages["classes"].select("cik", "is_cmbs"),
        "degrees": stages["degrees"].select("cik", "is_depositor"), "completeness": stages["completeness"].select("cik", "complete"),
        "gate_drops": stages["gate_drops"].select(*line, "reason"), "failed": stages["failed"].select(*line, F.lit(True).alias("failed")),
        "panel": panel.groupBy(*line).agg(F.count(F.lit(1)).alias("panel_rows")),
    }
    for table in marked.values():
        rows = rows.join(table, "cik" if "cik" in table.columns else line, "left")
    outcome = (F.when(F.col("named"), "auto_name").when(F.col("is_cmbs").isNull(), "unclassified").when(~F.col("is_cmbs"), "not_cmbs")
               .when(F.col("is_depositor"), "depositor").when(~F.col("complete"), "incomplete").when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("failed"), "failed").when(F.col("panel_rows").isNull(), "no_panel_rows").otherwise("in_panel"))
    return rows.select(*line, "cik", "company_name", "form_type", "date_filed", "accession_number", outcome.alias("outcome"),
                       F.coalesce("panel_rows", F.lit(0)).cast("bigint").alias("panel_rows"))
