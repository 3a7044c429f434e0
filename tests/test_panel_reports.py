"""Period-to-period reports on a small made-up loan panel."""

import datetime as dt

from trustpanel.operators import reports as R

D = dt.date
SCHEMA = ("loanID string, CIK string, reportingPeriodBeginningDate date, reportingPeriodEndDate date, "
          "primaryServicerName string, reportPeriodEndActualBalanceAmount double, paymentStatusLoanCode string")
ROWS = [
    ("L1", "C", D(2020, 1, 1), D(2020, 1, 31), "Alpha Servicing", 100.0, "0"),
    ("L1", "C", D(2020, 2, 1), D(2020, 2, 29), "Beta Servicing", 90.0, "1"),
    ("L1", "C", D(2020, 3, 1), D(2020, 3, 31), None, None, "1"),
    ("L1", "C", D(2020, 4, 1), D(2020, 4, 30), "Beta Servicing", 70.0, None),
    ("L2", "C", None, D(2020, 1, 31), "Alpha Servicing", 50.0, "0"),
    ("L2", "C", D(2020, 1, 1), D(2020, 1, 31), "Gamma Servicing", 40.0, "0"),
    ("L3", "C", D(2020, 1, 1), None, "Alpha Servicing", 10.0, "0"),
]


def test_servicer_transfers(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r["loanID"], r["reportingPeriodEndDate"], r["from_servicer"], r["to_servicer"])
                 for r in R.servicer_transfers(df).collect())
    assert got == [("L1", D(2020, 2, 29), "Alpha Servicing", "Beta Servicing"),
                   ("L2", D(2020, 1, 31), "Alpha Servicing", "Gamma Servicing")]


def test_balance_changes_and_status_transitions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    changes = {(r["loanID"], r["reportingPeriodEndDate"], r["reportingPeriodBeginningDate"]): r["balance_change"]
               for r in R.loan_balance_changes(df).collect()}
    assert changes[("L1", D(2020, 1, 31), D(2020, 1, 1))] is None
    assert changes[("L1", D(2020, 2, 29), D(2020, 2, 1))] == -10.0
    assert changes[("L1", D(2020, 3, 31), D(2020, 3, 1))] is None
    assert changes[("L2", D(2020, 1, 31), D(2020, 1, 1))] == -10.0
    assert all(k[0] != "L3" for k in changes)
    pairs = {(r["from_status"], r["to_status"]): (r["pairs"], r["loans"])
             for r in R.delinquency_transitions(df).collect()}
    assert pairs == {("0", "1"): (1, 1), ("1", "1"): (1, 1), ("1", None): (1, 1), ("0", "0"): (1, 1)}
