"""Panel analyses compared with DuckDB statements, on given panels and on panels with odd values."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark, rows_of_sql
from trustpanel.operators import analysis, analysis_sql, forecast
from trustpanel.operators import reports as R
from trustpanel.operators.quality import BEGIN, END
from trustpanel.plans.pipeline import Pipeline

D = dt.date


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    return Pipeline.from_folder(spark, os.path.join(data_dir, "sf0.01"))


def disturbed(p):
    """The pipeline's panels with made-up odd values: gaps, nulls, reversed dates, shared addresses."""
    pick = lambda n, salt: F.pmod(F.xxhash64("source_file", "line_no", "asset_pos", F.lit(salt)), F.lit(n)) == 0
    change = lambda df, c, n, value: df.withColumn(c, F.when(pick(n, c), value).otherwise(F.col(c))) if c in df.columns else df
    loans, props = p.loan_panel_full.where(~pick(6, "gap")), p.typed_properties
    for c, n, value in [(BEGIN, 9, F.lit(None)), (END, 40, F.lit(None)), ("reportPeriodEndActualBalanceAmount", 7, F.lit(None)), ("originationDate", 11, F.lit(None)),
                        ("maturityDate", 13, F.lit(D(1990, 1, 1))), ("paymentStatusLoanCode", 8, F.lit("3")), ("primaryServicerName", 10, F.lit(None))]:
        loans = change(loans, c, n, value)
    loans = loans.withColumn("reportPeriodEndActualBalanceAmount", F.when(pick(30, "neg"), F.lit(-5.0)).otherwise(F.col("reportPeriodEndActualBalanceAmount"))) \
        .withColumn(BEGIN, F.when(pick(50, "late"), F.date_add(END, 3)).otherwise(F.col(BEGIN)))
    for c, n, value in [("physicalOccupancySecuritizationPercentage", 8, F.lit(1.5)), ("yearBuiltNumber", 12, F.lit(2300)), ("propertyState", 15, F.lit(None)),
                        ("netRentableSquareFeetNumber", 9, F.lit(0)), ("valuationSecuritizationAmount", 9, F.lit(None))]:
        props = change(props, c, n, value)
    return loans, props


@pytest.fixture(scope="module", params=["given", "odd"])
def panels(request, spark, pipeline, tmp_path_factory):
    p = pipeline
    loans, props = (p.loan_panel_full, p.typed_properties) if request.param == "given" else disturbed(p)
    folder, con = str(tmp_path_factory.mktemp("panels")), duckdb.connect()
    source = ["source_file", "line_no", "asset_pos"]
    frames = {"loan_panel": loans.select(*p.dictionary.names("loan"), *source), "property_rows": props.select(*p.dictionary.names("property"), *source),
              "snapshot": R.latest_property_snapshot(props.select(*p.dictionary.names("property")).distinct())}
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
        frames[name] = spark.read.parquet(f"{folder}/{name}")
    con.execute(analysis_sql.OBSERVED_SQL)
    observed = analysis.observations(frames["loan_panel"], frames["property_rows"], p.dictionary)
    return frames, observed, con


@pytest.mark.parametrize("name", sorted(analysis_sql.BY_ANALYSIS))
def test_analysis_matches_sql(panels, name):
    frames, observed, con = panels
    inputs = {"trust_balance_runoff": ["loan_panel"], "delinquency_by_loan_age": ["loan_panel"], "shared_properties": ["snapshot"]}
    if name == "property_market_benchmarks":
        df = analysis.property_market_benchmarks(observed, analysis.shared_properties(frames["snapshot"]))
    else:
        df = getattr(analysis, name)(*[frames[n] for n in inputs[name]] if name in inputs else [observed])
    rounded = lambda rows: [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows]
    assert rounded(rows_of_spark(df, df.columns)) == rounded(rows_of_sql(con, analysis_sql.BY_ANALYSIS[name], df.columns))


def test_addresses_match_by_letters_and_digits(spark):
    rows = [("A-1", "A", "1 Main St.", "Málaga", "TX", "75001-22"), ("B-1", "B", "1 MAIN ST", "málaga ", "tx", "75001"), ("B-2", "B", "1 main st", "Malaga", "TX", "75001"),
            ("C-1", "C", "...", "Reno", "NV", "1"), ("D-1", "D", "..", "Reno", "NV", "1"), ("E-1", "E", "2 Oak", "Reno", "NV", None), ("F-1", "F", "2 Oak", "Reno", "NV", None),
            ("G-1", "G", "3 Elm", "Reno", "NV", "2"), ("G-2", "G", "3 Elm", "Reno", "NV", "2")]
    df = spark.createDataFrame(rows, "propertyID string, CIK string, propertyAddress string, propertyCity string, propertyState string, propertyZip string")
    assert sorted(map(tuple, analysis.shared_properties(df).collect())) == [("A-1", "A", "A-1", 2), ("B-1", "B", "A-1", 2)]


def test_changes_between_releases(spark):
    schema = f"CIK string, loanID string, {BEGIN} date, {END} date, amount double, status string"
    old = [("A", "1", None, D(2020, 1, 31), 1.0, "0"), ("A", "2", None, None, 1.0, None), ("A", "3", D(2020, 1, 1), None, 1.0, None), ("A", "5", None, None, None, None)]
    new = [("A", "1", None, D(2020, 1, 31), 2.0, None), ("A", "2", None, None, 1.0, None), ("A", "4", None, None, 1.0, None), ("B", "5", None, None, None, None)]
    got = analysis.panel_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).select("loanID", "change", "changed_columns")
    assert sorted(map(tuple, got.collect())) == [("1", "changed", "amount,status"), ("3", "removed", None), ("4", "added", None), ("5", "changed", "CIK")]


def test_forecast_learns_only_from_the_past_and_beats_the_mean(spark):
    """Made-up loans that stay delinquent for two periods once they fall behind."""
    months = [D(2022 + m // 12, m % 12 + 1, 28) for m in range(36)]
    rows = [("A", f"L{i}", None, day, "2" if (m + i) % 9 in (3, 4, 5) else "0", 100.0, 90.0, 5.0, None, None, None)
            for i in range(60) for m, day in enumerate(months)]
    schema = (f"CIK string, loanID string, {BEGIN} date, {END} date, paymentStatusLoanCode string, originalLoanAmount double, reportPeriodEndActualBalanceAmount double, "
              "originalInterestRatePercentage double, originationDate date, maturityDate date, workoutStrategyCode string")
    panel = spark.createDataFrame(rows, schema)
    scored = forecast.delinquency_forecast(panel, "2024-01-01").collect()
    assert len(scored) == 60 * 12 and all(0 <= r["probability"] <= 1 for r in scored)
    assert all((r["outcome"] is None) == (r[END] == months[-1]) for r in scored)
    known = [r for r in scored if r["outcome"] is not None]
    error = lambda guess: sum((guess(r) - r["outcome"]) ** 2 for r in known) / len(known)
    assert error(lambda r: r["probability"]) < 0.8 * error(lambda r: 1 / 3)
    later = panel.withColumn("paymentStatusLoanCode", F.when(F.col(END) >= "2024-01-01", "0").otherwise(F.col("paymentStatusLoanCode")))
    first = lambda rows: {r["loanID"]: r["probability"] for r in rows if r[END] == D(2024, 1, 28) and r["loanID"] in ("L4", "L5")}
    again = forecast.delinquency_forecast(later, "2024-01-01").collect()
    assert len({r["probability"] for r in again}) > 1 and set(first(again)) == set(first(scored))
    assert forecast.delinquency_forecast(panel, "2021-01-01").select("probability").distinct().collect() == [(0.5,)]
