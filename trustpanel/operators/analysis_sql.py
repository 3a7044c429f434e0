"""DuckDB statements of the panel analyses, over the panel tables themselves.

They read the views `loan_panel` and `property_rows` (typed property rows), both with
`source_file`, `line_no` and `asset_pos`, and `snapshot`, the latest row of every property;
tests register them from the jobs' outputs and compare each analysis with its statement.
"""

OBSERVED_SQL = """
CREATE VIEW observed AS
SELECT l.*, p.* EXCLUDE (CIK, trustName, prospectusDate, formType, dateFiled, accessionNumber, loanID, assetNumber,
                         source_file, line_no, asset_pos)
FROM loan_panel l JOIN property_rows p USING (source_file, line_no, asset_pos)
"""

EXPOSURE_OVER_TIME_SQL = """
WITH last AS (
  SELECT *, date_trunc('month', reportingPeriodEndDate)::DATE AS month FROM observed WHERE reportingPeriodEndDate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loanID, month ORDER BY reportingPeriodEndDate DESC, reportingPeriodBeginningDate DESC NULLS LAST) = 1),
long AS (
  SELECT month, loanID, reportPeriodEndActualBalanceAmount AS b, 'property_type' AS dimension, propertyTypeCode AS value FROM last
  UNION ALL SELECT month, loanID, reportPeriodEndActualBalanceAmount, 'state', propertyState FROM last
  UNION ALL SELECT month, loanID, reportPeriodEndActualBalanceAmount, 'maturity_year', year(maturityDate)::VARCHAR FROM last
  UNION ALL SELECT month, loanID, reportPeriodEndActualBalanceAmount, 'servicer', primaryServicerName FROM last),
total AS (SELECT month, sum(reportPeriodEndActualBalanceAmount) AS t FROM last GROUP BY month)
SELECT month, dimension, value, count(*) AS loans, sum(b) AS balance, sum(b) / nullif(any_value(t), 0) AS share
FROM long JOIN total USING (month) GROUP BY month, dimension, value
"""

VALIDATE_PANELS_SQL = """
SELECT rule, CIK, loanID, accessionNumber, reportingPeriodBeginningDate, reportingPeriodEndDate FROM (
  SELECT *, unnest(['period_reversed', 'maturity_before_origination', 'balance_out_of_range', 'occupancy_out_of_range', 'built_after_filing']) AS rule
  FROM observed)
WHERE CASE rule
  WHEN 'period_reversed' THEN reportingPeriodEndDate < reportingPeriodBeginningDate
  WHEN 'maturity_before_origination' THEN maturityDate < originationDate
  WHEN 'balance_out_of_range' THEN reportPeriodEndActualBalanceAmount < 0 OR reportPeriodEndActualBalanceAmount > originalLoanAmount + 100
  WHEN 'occupancy_out_of_range' THEN physicalOccupancySecuritizationPercentage NOT BETWEEN 0 AND 1
  ELSE yearBuiltNumber > year(dateFiled) END
"""

TRUST_BALANCE_RUNOFF_SQL = """
WITH rows AS (SELECT * FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL),
loans AS (
  SELECT CIK, loanID, max(reportingPeriodEndDate) AS until,
         arg_min(originalLoanAmount, (reportingPeriodEndDate, coalesce(reportingPeriodBeginningDate, DATE '0001-01-01'))) AS amount
  FROM rows GROUP BY CIK, loanID),
dates AS (SELECT DISTINCT CIK, reportingPeriodEndDate AS day FROM rows),
each AS (
  SELECT d.CIK, d.day, l.amount, CASE WHEN l.until < d.day THEN 0 ELSE coalesce((
    SELECT arg_max(reportPeriodEndActualBalanceAmount, (reportingPeriodEndDate, coalesce(reportingPeriodBeginningDate, DATE '0001-01-01')))
    FROM rows r WHERE r.loanID = l.loanID AND r.reportingPeriodEndDate <= d.day AND reportPeriodEndActualBalanceAmount IS NOT NULL), l.amount) END AS balance
  FROM dates d JOIN loans l USING (CIK))
SELECT CIK, day AS reportingPeriodEndDate, sum(amount) AS original_balance, sum(balance) AS outstanding_balance,
       sum(balance) / nullif(sum(amount), 0) AS share
FROM each GROUP BY CIK, day
"""

PROPERTY_HISTORY_SQL = """
SELECT CIK, propertyID, reportingPeriodBeginningDate, reportingPeriodEndDate, valuationSecuritizationAmount AS value,
       physicalOccupancySecuritizationPercentage AS occupancy, mostRecentNetOperatingIncomeAmount AS income,
       lag(reportingPeriodEndDate) OVER w AS prev_period_end,
       valuationSecuritizationAmount - lag(valuationSecuritizationAmount) OVER w AS value_change,
       physicalOccupancySecuritizationPercentage - lag(physicalOccupancySecuritizationPercentage) OVER w AS occupancy_change,
       mostRecentNetOperatingIncomeAmount - lag(mostRecentNetOperatingIncomeAmount) OVER w AS income_change
FROM observed WHERE reportingPeriodEndDate IS NOT NULL
WINDOW w AS (PARTITION BY propertyID ORDER BY reportingPeriodEndDate, reportingPeriodBeginningDate NULLS FIRST)
"""

SHARED_PROPERTIES_SQL = r"""
WITH plain AS (
  SELECT propertyID, CIK, regexp_replace(lower(propertyAddress), '[^\p{L}\p{Nd}]', '', 'g') AS a,
         regexp_replace(lower(propertyCity), '[^\p{L}\p{Nd}]', '', 'g') AS c,
         regexp_replace(lower(propertyState), '[^\p{L}\p{Nd}]', '', 'g') AS s, left(propertyZip, 5) AS z
  FROM snapshot),
groups AS (
  SELECT a, c, s, z, min(propertyID) AS group_id, count(DISTINCT CIK) AS trusts FROM plain
  WHERE a <> '' AND c <> '' AND s <> '' AND z <> '' GROUP BY ALL HAVING trusts > 1)
SELECT propertyID, CIK, group_id, trusts FROM plain JOIN groups USING (a, c, s, z)
"""

PROPERTY_MARKET_BENCHMARKS_SQL = f"""
WITH shared AS ({SHARED_PROPERTIES_SQL}),
last AS (
  SELECT o.*, year(reportingPeriodEndDate)::INT AS year FROM observed o LEFT JOIN shared USING (propertyID) WHERE reportingPeriodEndDate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year, coalesce(group_id, propertyID)
    ORDER BY reportingPeriodEndDate DESC, reportingPeriodBeginningDate DESC NULLS LAST, propertyID DESC) = 1)
SELECT year, propertyTypeCode AS property_type, propertyState AS state, count(*) AS properties,
       median(valuationSecuritizationAmount / nullif(netRentableSquareFeetNumber, 0)) AS value_per_sqft,
       median(mostRecentNetOperatingIncomeAmount / nullif(valuationSecuritizationAmount, 0)) AS income_yield,
       median(physicalOccupancySecuritizationPercentage) AS occupancy
FROM last GROUP BY ALL
"""

DELINQUENCY_BY_LOAN_AGE_SQL = """
WITH rows AS (
  SELECT loanID, min(originationDate) OVER (PARTITION BY loanID) AS origin, paymentStatusLoanCode IS NOT NULL AND paymentStatusLoanCode <> '0' AS late,
         12 * year(reportingPeriodEndDate) + month(reportingPeriodEndDate) AS month
  FROM loan_panel WHERE reportingPeriodEndDate IS NOT NULL),
aged AS (SELECT loanID, year(origin)::INT AS vintage, (month - 12 * year(origin) - month(origin))::INT AS age, late FROM rows WHERE origin IS NOT NULL),
counts AS (
  SELECT vintage, age, count(DISTINCT loanID) AS at_risk, count(DISTINCT loanID) FILTER (late) AS newly_delinquent
  FROM aged a WHERE NOT EXISTS (SELECT 1 FROM aged b WHERE b.loanID = a.loanID AND b.late AND b.age < a.age) GROUP BY ALL)
SELECT *, product(1 - newly_delinquent / at_risk) OVER (PARTITION BY vintage ORDER BY age) AS share_current FROM counts
"""

MONTHLY_LOAN_PANEL_SQL = """
WITH rows AS (SELECT *, date_trunc('month', reportingPeriodEndDate)::DATE AS own FROM observed WHERE reportingPeriodEndDate IS NOT NULL),
months AS (
  SELECT loanID, unnest(generate_series(min(own)::TIMESTAMP, max(own)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM rows GROUP BY loanID)
SELECT month, own <> month AS carried, r.* EXCLUDE (own, source_file, line_no, asset_pos)
FROM months m JOIN rows r ON r.loanID = m.loanID AND r.own <= m.month
QUALIFY row_number() OVER (PARTITION BY m.loanID, month ORDER BY reportingPeriodEndDate DESC, reportingPeriodBeginningDate DESC NULLS LAST) = 1
"""

BY_ANALYSIS = {
    "exposure_over_time": EXPOSURE_OVER_TIME_SQL,
    "validate_panels": VALIDATE_PANELS_SQL,
    "trust_balance_runoff": TRUST_BALANCE_RUNOFF_SQL,
    "property_history": PROPERTY_HISTORY_SQL,
    "shared_properties": SHARED_PROPERTIES_SQL,
    "property_market_benchmarks": PROPERTY_MARKET_BENCHMARKS_SQL,
    "delinquency_by_loan_age": DELINQUENCY_BY_LOAN_AGE_SQL,
    "monthly_loan_panel": MONTHLY_LOAN_PANEL_SQL,
}
