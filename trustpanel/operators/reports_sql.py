"""DuckDB statements of the panel reports, over the panel tables themselves.

They read views named `loan_panel`, `property_panel`, `checked_rows` (loan
rows left by the superseding check, with `source_file`, `line_no`,
`asset_pos`), `typed_rows` (typed loan rows with the same columns),
`asset_records`, `failed` and `eligible`; tests register those views from the
jobs' outputs and compare each report with its statement.
"""

LOAN_HISTORY_SUMMARY_SQL = """
WITH modes AS (
  SELECT loanID, bucket AS mode_bucket FROM (
    SELECT loanID, bucket, row_number() OVER (PARTITION BY loanID ORDER BY n DESC, bucket) AS r FROM (
      SELECT loanID, CAST(round_even(originalLoanAmount, -2) AS BIGINT) AS bucket, count(*) AS n
      FROM checked_rows WHERE originalLoanAmount IS NOT NULL GROUP BY ALL)) WHERE r = 1),
latest AS (
  SELECT loanID, reportPeriodEndActualBalanceAmount AS latest_balance, paymentStatusLoanCode AS latest_status
  FROM (SELECT *, row_number() OVER (PARTITION BY loanID ORDER BY reportingPeriodEndDate DESC NULLS LAST,
                                     dateFiled DESC, accessionNumber DESC) AS r FROM loan_panel) WHERE r = 1)
SELECT p.loanID, any_value(p.CIK) AS CIK, count(*) AS periods, min(reportingPeriodEndDate) AS first_period_end,
       max(reportingPeriodEndDate) AS last_period_end, any_value(m.mode_bucket) AS original_amount_bucket,
       any_value(l.latest_balance) AS latest_balance, any_value(l.latest_status) AS latest_status
FROM loan_panel p LEFT JOIN modes m USING (loanID) LEFT JOIN latest l USING (loanID)
GROUP BY p.loanID
"""

TRUST_PERIOD_TOTALS_SQL = """
SELECT CIK, reportingPeriodEndDate, count(DISTINCT loanID) AS loans, sum(originalLoanAmount) AS original_total,
       sum(reportPeriodEndActualBalanceAmount) AS balance_total,
       count(*) FILTER (WHERE paymentStatusLoanCode IS NOT NULL AND paymentStatusLoanCode <> '0') AS delinquent
FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL GROUP BY ALL
"""

MISSING_MONTHLY_REPORTS_SQL = """
WITH months AS (SELECT DISTINCT CIK, date_trunc('month', reportingPeriodEndDate)::DATE AS m
                FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL),
spans AS (SELECT CIK, min(m) AS lo, max(m) AS hi FROM months GROUP BY CIK)
SELECT s.CIK, g.missing_month::DATE AS missing_month
FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS missing_month) g
WHERE g.missing_month > s.lo AND g.missing_month < s.hi
  AND (s.CIK, g.missing_month::DATE) NOT IN (SELECT (CIK, m) FROM months)
"""

WORKOUT_CODE_COUNTS_SQL = """
SELECT field, code, count(*) AS periods, count(DISTINCT loanID) AS loans FROM (
  SELECT DISTINCT 'workoutStrategyCode' AS field, loanID, reportingPeriodBeginningDate, reportingPeriodEndDate,
         unnest(string_split(workoutStrategyCode, ',')) AS code FROM loan_panel WHERE workoutStrategyCode IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'modificationCode', loanID, reportingPeriodBeginningDate, reportingPeriodEndDate,
         unnest(string_split(modificationCode, ',')) FROM loan_panel WHERE modificationCode IS NOT NULL)
GROUP BY field, code
"""

LOAN_BALANCE_CHANGES_SQL = """
SELECT loanID, reportingPeriodBeginningDate, reportingPeriodEndDate,
       lag(reportingPeriodEndDate) OVER w AS prev_period_end,
       reportPeriodEndActualBalanceAmount - lag(reportPeriodEndActualBalanceAmount) OVER w AS balance_change
FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL
WINDOW w AS (PARTITION BY loanID ORDER BY reportingPeriodEndDate, reportingPeriodBeginningDate NULLS FIRST)
"""

DELINQUENCY_TRANSITIONS_SQL = """
SELECT from_status, to_status, count(*) AS pairs, count(DISTINCT loanID) AS loans FROM (
  SELECT loanID, lag(paymentStatusLoanCode) OVER w AS from_status, paymentStatusLoanCode AS to_status,
         row_number() OVER w AS r
  FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL
  WINDOW w AS (PARTITION BY loanID ORDER BY reportingPeriodEndDate, reportingPeriodBeginningDate NULLS FIRST))
WHERE r > 1 GROUP BY ALL
"""

LOAN_ID_FORMAT_CONFLICTS_SQL = r"""
SELECT CIK, coalesce(nullif(ltrim(assetNumber, '0'), ''), '0') AS norm,
       string_agg(DISTINCT assetNumber, ',' ORDER BY assetNumber) AS variants,
       count(DISTINCT loanID) AS loan_ids, count(*) AS rows
FROM loan_panel WHERE regexp_matches(assetNumber, '^[0-9]+$')
GROUP BY ALL HAVING count(DISTINCT assetNumber) > 1
"""

MODAL_AMOUNTS_SQL = """
WITH b AS (SELECT loanID, CAST(round_even(originalLoanAmount, -2) AS BIGINT) AS bucket FROM checked_rows),
c AS (SELECT loanID, bucket, count(*) AS n FROM b WHERE bucket IS NOT NULL GROUP BY ALL),
m AS (SELECT loanID, bucket AS mode_bucket, n AS agreeing FROM (
        SELECT *, row_number() OVER (PARTITION BY loanID ORDER BY n DESC, bucket) AS r FROM c) WHERE r = 1)
SELECT m.loanID, m.mode_bucket, (SELECT count(*) FROM b WHERE b.loanID = m.loanID) AS periods, m.agreeing,
       (SELECT count(*) FROM c WHERE c.loanID = m.loanID) AS distinct_buckets
FROM m
"""

AMOUNT_OUTLIERS_SQL = """
WITH b AS (SELECT *, CAST(round_even(originalLoanAmount, -2) AS BIGINT) AS bucket FROM checked_rows),
m AS (SELECT loanID, bucket AS mode_bucket FROM (
        SELECT loanID, bucket, row_number() OVER (PARTITION BY loanID ORDER BY count(*) DESC, bucket) AS r
        FROM b WHERE bucket IS NOT NULL GROUP BY loanID, bucket) WHERE r = 1)
SELECT b.loanID, reportingPeriodBeginningDate, reportingPeriodEndDate, accessionNumber, originalLoanAmount,
       bucket, m.mode_bucket
FROM b LEFT JOIN m USING (loanID)
WHERE bucket IS NULL OR m.mode_bucket IS NULL OR bucket <> m.mode_bucket
"""

SUPERSEDE_AMENDMENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loanID, reportingPeriodBeginningDate, reportingPeriodEndDate
                               ORDER BY dateFiled DESC, source_file DESC, line_no DESC, asset_pos DESC) AS r
  FROM typed_rows)
SELECT d.loanID, d.reportingPeriodBeginningDate, d.reportingPeriodEndDate, d.accessionNumber, d.formType,
       d.dateFiled, d.line_no, d.asset_pos, k.accessionNumber AS kept_accession, k.formType AS kept_form_type,
       k.dateFiled AS kept_date_filed, d.originalLoanAmount IS DISTINCT FROM k.originalLoanAmount AS amount_changed
FROM ranked d JOIN ranked k ON k.r = 1 AND d.r > 1 AND d.loanID = k.loanID
  AND d.reportingPeriodBeginningDate IS NOT DISTINCT FROM k.reportingPeriodBeginningDate
  AND d.reportingPeriodEndDate IS NOT DISTINCT FROM k.reportingPeriodEndDate
"""

LATEST_PROPERTY_SNAPSHOT_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY propertyID ORDER BY dateFiled DESC, accessionNumber DESC) AS r
  FROM property_panel) WHERE r = 1
"""

REPEATED_ASSETS_SQL = """
SELECT cik, accession_number, assetNumber, count(*) AS occurrences, CAST(min(asset_pos) AS INT) AS first_pos
FROM asset_records WHERE assetNumber IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

MULTI_PROPERTY_EXCLUSIONS_SQL = """
SELECT cik, CASE WHEN property_count IS DISTINCT FROM 1 THEN 'count_not_one' ELSE 'split_number' END AS cause,
       count(*) AS assets, count(DISTINCT accession_number) AS filings
FROM asset_records
WHERE is_loan AND kept IS NOT TRUE AND (cik, accession_number) NOT IN (SELECT (cik, accession_number) FROM failed)
GROUP BY ALL
"""

FAILED_THEN_AMENDED_SQL = """
SELECT f.cik, f.accession_number, f.source_file, f.line_no, f.reason,
       arg_min(e.accession_number, (e.date_filed, e.source_file, e.line_no)) AS amended_accession,
       CAST(min(e.date_filed) - f.date_filed AS INT) AS days_to_amend
FROM failed f LEFT JOIN eligible e
  ON e.cik = f.cik AND e.form_type = 'ABS-EE/A'
 AND (e.date_filed, e.source_file, e.line_no) > (f.date_filed, f.source_file, f.line_no)
 AND (e.source_file, e.line_no) NOT IN (SELECT (source_file, line_no) FROM failed)
GROUP BY f.cik, f.accession_number, f.source_file, f.line_no, f.reason, f.date_filed
"""

SERVICER_TRANSFERS_SQL = """
SELECT loanID, CIK, reportingPeriodBeginningDate, reportingPeriodEndDate, prev_period_end, from_servicer,
       to_servicer FROM (
  SELECT *, lag(reportingPeriodEndDate) OVER w AS prev_period_end, lag(primaryServicerName) OVER w AS from_servicer,
         primaryServicerName AS to_servicer
  FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL
  WINDOW w AS (PARTITION BY loanID ORDER BY reportingPeriodEndDate, reportingPeriodBeginningDate NULLS FIRST))
WHERE from_servicer IS NOT NULL AND to_servicer IS NOT NULL AND from_servicer <> to_servicer
"""

BY_REPORT = {
    "servicer_transfers": SERVICER_TRANSFERS_SQL,
    "loan_history_summary": LOAN_HISTORY_SUMMARY_SQL,
    "trust_period_totals": TRUST_PERIOD_TOTALS_SQL,
    "missing_monthly_reports": MISSING_MONTHLY_REPORTS_SQL,
    "workout_code_counts": WORKOUT_CODE_COUNTS_SQL,
    "loan_balance_changes": LOAN_BALANCE_CHANGES_SQL,
    "delinquency_transitions": DELINQUENCY_TRANSITIONS_SQL,
    "loan_id_format_conflicts": LOAN_ID_FORMAT_CONFLICTS_SQL,
    "modal_amounts": MODAL_AMOUNTS_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "supersede_amendments": SUPERSEDE_AMENDMENTS_SQL,
    "latest_property_snapshot": LATEST_PROPERTY_SNAPSHOT_SQL,
    "repeated_assets": REPEATED_ASSETS_SQL,
    "multi_property_exclusions": MULTI_PROPERTY_EXCLUSIONS_SQL,
    "failed_then_amended": FAILED_THEN_AMENDED_SQL,
}
