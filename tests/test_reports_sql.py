"""Panel reports compared with DuckDB statements over the same panel tables."""

import os

import duckdb
import pytest

from tests.compare import rows_of_spark, rows_of_sql
from trustpanel.operators import quality as Q
from trustpanel.operators import reports as R
from trustpanel.operators import reports_sql
from trustpanel.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def setup(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.01")
    p = Pipeline.from_folder(spark, folder)
    where = str(tmp_path_factory.mktemp("panels"))
    views = {"loan_panel": p.loan_panel, "property_panel": p.property_panel, "checked_rows": p.superseding,
             "typed_rows": p.typed_loans, "asset_records": p.parsed.asset_records(), "failed": p.failed,
             "eligible": p.eligible}
    con = duckdb.connect()
    for name, df in views.items():
        df.write.parquet(f"{where}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{where}/{name}/*.parquet')")
    return p, con


def report(p, name):
    return {
        "loan_history_summary": lambda: R.loan_history_summary(p.loan_panel, p.modes),
        "trust_period_totals": lambda: R.trust_period_totals(p.loan_panel),
        "servicer_transfers": lambda: R.servicer_transfers(p.loan_panel),
        "missing_monthly_reports": lambda: R.missing_monthly_reports(p.loan_panel),
        "workout_code_counts": lambda: R.workout_code_counts(p.loan_panel),
        "loan_balance_changes": lambda: R.loan_balance_changes(p.loan_panel),
        "delinquency_transitions": lambda: R.delinquency_transitions(p.loan_panel),
        "loan_id_format_conflicts": lambda: R.loan_id_format_conflicts(p.loan_panel),
        "modal_amounts": lambda: p.modes,
        "amount_outliers": lambda: Q.amount_outliers(p.superseding, p.modes),
        "supersede_amendments": lambda: Q.superseded_rows(p.typed_loans, p.superseding),
        "latest_property_snapshot": lambda: R.latest_property_snapshot(p.property_panel),
        "repeated_assets": lambda: R.repeated_assets(p.parsed.asset_records()),
        "multi_property_exclusions": lambda: R.multi_property_exclusions(p.parsed.asset_records(), p.failed),
        "failed_then_amended": lambda: R.failed_then_amended(p.failed, p.eligible),
    }[name]()


@pytest.mark.parametrize("name", sorted(reports_sql.BY_REPORT))
def test_report_matches_sql(setup, name):
    p, con = setup
    df = report(p, name)
    assert rows_of_spark(df, df.columns) == rows_of_sql(con, reports_sql.BY_REPORT[name], df.columns)


def test_approximate_reports_are_within_their_bounds(setup):
    p, con = setup
    est = {(r["year"], r["quarter"]): r["loans_estimate"] for r in R.approx_distinct_loans_by_quarter(
        p.loan_panel).collect()}
    exact = dict(((y, q), n) for y, q, n in con.sql(
        "SELECT year(reportingPeriodEndDate), quarter(reportingPeriodEndDate), count(DISTINCT loanID) "
        "FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL GROUP BY ALL").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
