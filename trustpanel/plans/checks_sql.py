"""Relational statements of what some jobs return, in DuckDB SQL.

Each constant computes one job's result directly from the input tables,
registered as views under their table names (index_lines, raw_listing,
raw_texts, data_dictionary, fetch_log). The tests run them with DuckDB and
compare with the Spark jobs; they state the same results a second way and
share no code with the jobs.
"""

# Shared steps: parsed index rows, the asset-report index, classification,
# the CMBS index, co-filing degrees, completeness, prospectus dates, eligibility.
_CHAIN = r"""
layout AS (
  SELECT source_file,
         min(line_no) FILTER (WHERE starts_with(line, 'Form Type')) AS header_line,
         min(line_no) FILTER (WHERE starts_with(line, '---')) AS separator_line
  FROM index_lines GROUP BY source_file),
data_lines AS (
  SELECT l.source_file, l.line_no, l.line
  FROM index_lines l JOIN layout f USING (source_file)
  WHERE l.line_no > f.separator_line),
cut AS (
  SELECT source_file, line_no,
    nullif(trim(substr(line, 1, 16), ' ' || chr(9)), '') AS form_type,
    nullif(trim(substr(line, 17, 62), ' ' || chr(9)), '') AS company_name,
    nullif(trim(substr(line, 79, 12), ' ' || chr(9)), '') AS cik_raw,
    nullif(trim(substr(line, 91, 12), ' ' || chr(9)), '') AS date_raw,
    nullif(trim(substr(line, 103), ' ' || chr(9)), '') AS file_name
  FROM data_lines WHERE NOT regexp_matches(line, '^\s*$')),
rows AS (
  SELECT form_type, company_name,
    CASE WHEN length(cik_raw) >= 10 THEN cik_raw ELSE lpad(cik_raw, 10, '0') END AS cik,
    CAST(strptime(date_raw, '%Y-%m-%d') AS DATE) AS date_filed, file_name,
    regexp_replace(regexp_extract(file_name, '[^/]*$'), '\.txt$', '') AS accession_number,
    source_file, line_no
  FROM cut),
abs_rows AS (SELECT * FROM rows WHERE form_type IN ('ABS-EE', 'ABS-EE/A')),
auto_kw AS (
  SELECT *, CASE
    WHEN contains(upper(company_name), 'AUTO') THEN 'AUTO'
    WHEN contains(upper(company_name), 'VEHICLE') THEN 'VEHICLE'
    WHEN contains(upper(company_name), 'CARMAX') THEN 'CARMAX'
    WHEN contains(upper(company_name), 'TOYOTA') THEN 'TOYOTA'
    WHEN contains(upper(company_name), 'FORD') THEN 'FORD'
    WHEN contains(upper(company_name), 'HYUNDAI') THEN 'HYUNDAI'
    WHEN contains(upper(company_name), 'HONDA') THEN 'HONDA'
    WHEN contains(upper(company_name), 'NISSAN') THEN 'NISSAN'
    WHEN contains(upper(company_name), 'DAIMLER') THEN 'DAIMLER'
    WHEN contains(upper(company_name), 'MERCEDES') THEN 'MERCEDES'
    WHEN contains(upper(company_name), 'HARLEY-DAVIDSON') THEN 'HARLEY-DAVIDSON'
    WHEN contains(upper(company_name), 'VOLKSWAGEN') THEN 'VOLKSWAGEN' END AS keyword
  FROM abs_rows),
abs_kept AS (SELECT * EXCLUDE (keyword) FROM auto_kw WHERE keyword IS NULL),
latest AS (
  SELECT cik,
    arg_max(form_type, (date_filed, source_file, line_no)) FILTER (WHERE form_type IS NOT NULL) AS form_type,
    arg_max(company_name, (date_filed, source_file, line_no)) FILTER (WHERE company_name IS NOT NULL) AS company_name,
    max(date_filed) AS date_filed,
    arg_max(file_name, (date_filed, source_file, line_no)) FILTER (WHERE file_name IS NOT NULL) AS file_name,
    arg_max(accession_number, (date_filed, source_file, line_no)) FILTER (WHERE accession_number IS NOT NULL)
      AS accession_number,
    arg_max(source_file, (date_filed, source_file, line_no)) AS source_file,
    arg_max(line_no, (date_filed, source_file, line_no)) AS line_no
  FROM abs_kept GROUP BY cik),
classified AS (
  SELECT l.cik, l.company_name, l.accession_number,
    coalesce(length(t.text) > 0, false) AS request_ok,
    CASE WHEN coalesce(length(t.text) > 0, false) THEN
      contains(t.text, '<NumberProperties>') OR contains(t.text, '<propertyName>')
      OR contains(t.text, '<propertyAddress>') END AS is_cmbs
  FROM latest l LEFT JOIN raw_texts t ON t.path = 'raw/' || l.cik || '/' || l.accession_number || '.txt'),
cmbs AS (SELECT * FROM abs_kept WHERE cik IN (SELECT cik FROM classified WHERE is_cmbs)),
pairs AS (
  SELECT accession_number, cik, min(date_filed) AS d0, max(date_filed) AS d1 FROM cmbs
  WHERE cik IS NOT NULL AND accession_number IS NOT NULL GROUP BY ALL),
edges AS (
  SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) AS shared_filings,
         min(least(a.d0, b.d0)) AS first_shared, max(greatest(a.d1, b.d1)) AS last_shared
  FROM pairs a JOIN pairs b ON a.accession_number = b.accession_number AND a.cik < b.cik
  GROUP BY a.cik, b.cik),
names AS (SELECT cik, arg_max(company_name, (date_filed, source_file, line_no)) AS company_name
          FROM cmbs GROUP BY cik),
degrees AS (
  SELECT d.cik, n.company_name, d.num_edges, d.num_edges > 1 AS is_depositor
  FROM (SELECT cik, count(DISTINCT other) AS num_edges FROM (
          SELECT cik_a AS cik, cik_b AS other FROM edges UNION ALL SELECT cik_b, cik_a FROM edges)
        GROUP BY cik) d LEFT JOIN names n USING (cik)),
landed AS (SELECT path FROM raw_listing WHERE length > 0),
completeness AS (
  SELECT cik, count(*) AS rows, count(l.path) AS downloaded,
         count(l.path) / count(*) AS share, count(l.path) = count(*) AS complete
  FROM cmbs c LEFT JOIN landed l ON l.path = 'raw/' || c.cik || '/' || c.accession_number || '.txt'
  WHERE c.cik NOT IN (SELECT cik FROM degrees WHERE is_depositor)
  GROUP BY cik),
history AS (SELECT * FROM rows WHERE cik IN (SELECT cik FROM abs_rows WHERE cik IS NOT NULL)),
prospectus AS (
  SELECT cik, min(date_filed) AS prospectus_date, count(*) AS prospectus_count FROM history
  WHERE form_type = '424B2' AND cik IN (SELECT cik FROM completeness WHERE complete) GROUP BY cik),
gated AS (
  SELECT c.* FROM cmbs c
  WHERE c.cik NOT IN (SELECT cik FROM degrees WHERE is_depositor)
    AND c.cik IN (SELECT cik FROM completeness WHERE complete)),
kept AS (
  SELECT g.*, p.prospectus_date FROM gated g JOIN prospectus p USING (cik)
  WHERE g.date_filed > p.prospectus_date),
eligible AS (
  SELECT k.form_type, k.company_name, k.cik, k.date_filed, k.file_name, k.accession_number, k.source_file,
         k.line_no, k.prospectus_date, t.trust_name,
         'raw/' || k.cik || '/' || k.accession_number || '.txt' AS file_path
  FROM kept k JOIN (SELECT cik, arg_max(company_name, (date_filed, source_file, line_no)) AS trust_name
                    FROM kept GROUP BY cik) t USING (cik))
"""


def _with(select: str) -> str:
    return "WITH " + _CHAIN.strip() + "\n" + select.strip()


INDEX_ROWS_SQL = _with("SELECT * FROM rows")

INDEX_FILE_CHECK_SQL = r"""
WITH layout AS (
  SELECT source_file,
         min(line_no) FILTER (WHERE starts_with(line, 'Form Type')) AS header_line,
         min(line_no) FILTER (WHERE starts_with(line, '---')) AS separator_line
  FROM index_lines GROUP BY source_file)
SELECT f.source_file, f.header_line, f.separator_line,
       coalesce(f.header_line < f.separator_line, false) AS valid,
       CASE WHEN coalesce(f.header_line < f.separator_line, false) THEN
         (SELECT count(*) FROM index_lines l WHERE l.source_file = f.source_file
            AND l.line_no > f.separator_line AND NOT regexp_matches(l.line, '^\s*$')) ELSE 0 END AS data_lines,
       (SELECT count(*) FROM index_lines l WHERE l.source_file = f.source_file
            AND l.line_no > f.separator_line AND regexp_matches(l.line, '^\s*$')) AS blank_lines
FROM layout f
"""

BUILD_ABS_INDEX_SQL = _with(
    "SELECT *, row_number() OVER (ORDER BY cik, date_filed NULLS FIRST, source_file, line_no) AS position "
    "FROM abs_rows")

BUILD_HISTORY_INDEX_SQL = _with(
    "SELECT *, row_number() OVER (ORDER BY cik, date_filed NULLS FIRST, source_file, line_no) AS position "
    "FROM history")

AUTO_NAME_EXCLUSION_SQL = _with("SELECT * FROM auto_kw WHERE keyword IS NOT NULL")

LATEST_ABS_FILING_SQL = _with(
    "SELECT form_type, company_name, cik, date_filed, file_name, accession_number, source_file, line_no "
    "FROM latest")

CMBS_CLASSIFICATION_SQL = _with("SELECT * FROM classified")

IDENTIFY_CMBS_DEALS_SQL = _with(
    "SELECT *, row_number() OVER (ORDER BY cik, date_filed NULLS FIRST, source_file, line_no) AS position "
    "FROM cmbs")

COFILING_EDGES_SQL = _with("SELECT cik_a, cik_b, shared_filings FROM edges")

DEPOSITOR_DEGREES_SQL = _with("SELECT * FROM degrees")

DEPOSITOR_TRUST_MAP_SQL = _with("""
SELECT e.depositor_cik, e.partner_cik, e.shared_filings, e.first_shared, e.last_shared,
       coalesce(p.is_depositor, false) AS partner_is_depositor
FROM (SELECT cik_a AS depositor_cik, cik_b AS partner_cik, shared_filings, first_shared, last_shared FROM edges
      UNION ALL
      SELECT cik_b, cik_a, shared_filings, first_shared, last_shared FROM edges) e
JOIN degrees d ON d.cik = e.depositor_cik AND d.is_depositor
LEFT JOIN degrees p ON p.cik = e.partner_cik
""")

DOWNLOAD_COMPLETENESS_SQL = _with("SELECT * FROM completeness")

PROSPECTUS_DATES_SQL = _with("SELECT * FROM prospectus")

ELIGIBLE_FILINGS_SQL = _with("SELECT * FROM eligible")

EXCLUSION_REPORT_SQL = _with("""
SELECT x.cik, x.reason, n.company_name, n.company_name || ' (CIK ' || x.cik || ')' AS label
FROM (SELECT cik, 'depositor' AS reason FROM degrees WHERE is_depositor
      UNION ALL SELECT cik, 'incomplete' FROM completeness WHERE NOT complete) x
LEFT JOIN names n USING (cik)
""")

SCOPE_SUMMARY_SQL = _with("SELECT count(*) AS filings, count(DISTINCT cik) AS trusts FROM eligible")

TRUST_NAMES_SQL = _with("""
SELECT cik, arg_max(company_name, (date_filed, source_file, line_no)) AS trust_name, count(*) AS filings,
       min(date_filed) AS first_filed, max(date_filed) AS last_filed
FROM eligible GROUP BY cik
""")

PROSPECTUS_GATE_DROPS_SQL = _with("""
SELECT g.cik, g.accession_number, g.date_filed, g.source_file, g.line_no, p.prospectus_date,
       CASE WHEN p.prospectus_date IS NULL THEN 'no_prospectus'
            WHEN g.date_filed = p.prospectus_date THEN 'same_day' ELSE 'before_prospectus' END AS reason
FROM gated g LEFT JOIN prospectus p USING (cik)
WHERE (g.source_file, g.line_no) NOT IN (SELECT (source_file, line_no) FROM eligible)
""")

DUPLICATE_TRUST_PANELS_SQL = _with("""
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) AS shared,
       (SELECT count(DISTINCT accession_number) FROM eligible e WHERE e.cik = a.cik) AS a_filings,
       (SELECT count(DISTINCT accession_number) FROM eligible e WHERE e.cik = b.cik) AS b_filings
FROM (SELECT DISTINCT cik, accession_number FROM eligible) a
JOIN (SELECT DISTINCT cik, accession_number FROM eligible) b
  ON a.accession_number = b.accession_number AND a.cik < b.cik
GROUP BY a.cik, b.cik
""")

PLAN_FILING_FETCH_SQL = _with("""
SELECT cik, accession_number,
       arg_min(date_filed, (date_filed, source_file, line_no)) AS date_filed,
       arg_min(company_name, (date_filed, source_file, line_no)) AS company_name,
       'https://filings.example.net/Archives/' || arg_min(file_name, (date_filed, source_file, line_no)) AS url,
       'raw/' || cik || '/' || accession_number || '.txt' AS target_path
FROM cmbs WHERE cik IS NOT NULL AND accession_number IS NOT NULL
  AND 'raw/' || cik || '/' || accession_number || '.txt' NOT IN (SELECT path FROM landed)
GROUP BY cik, accession_number
""")

CLASSIFICATION_FETCH_PLAN_SQL = _with("""
SELECT cik, accession_number, 'https://filings.example.net/Archives/' || file_name AS url,
       'raw/' || cik || '/' || accession_number || '.txt' AS target_path
FROM latest WHERE 'raw/' || cik || '/' || accession_number || '.txt' NOT IN (SELECT path FROM landed)
""")

INDEX_FORM_PROFILE_SQL = _with("""
SELECT CAST(year(date_filed) AS INT) AS year, CAST(quarter(date_filed) AS INT) AS quarter, form_type,
       count(*) AS row_count, count(DISTINCT cik) AS filer_count, count(DISTINCT accession_number) AS filing_count
FROM rows GROUP BY ALL
""")

FILER_NAME_HISTORY_SQL = _with("""
SELECT cik, company_name, min(date_filed) AS first_filed, max(date_filed) AS last_filed, count(*) AS row_count
FROM rows WHERE cik IS NOT NULL AND company_name IS NOT NULL
  AND cik IN (SELECT cik FROM rows WHERE cik IS NOT NULL AND company_name IS NOT NULL
              GROUP BY cik HAVING count(DISTINCT company_name) > 1)
GROUP BY cik, company_name
""")

LANDED_FILES_SQL = r"""
SELECT path, regexp_extract(path, '(^|/)raw/([^/]*)/', 2) AS cik,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS accession_number,
       length, length = 0 AS is_empty, modification_time
FROM raw_listing
"""

ORPHAN_LANDED_FILES_SQL = _with(r"""
SELECT path, regexp_extract(path, '(^|/)raw/([^/]*)/', 2) AS cik,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS accession_number, length, modification_time
FROM raw_listing
WHERE (regexp_extract(path, '(^|/)raw/([^/]*)/', 2), regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', ''))
  NOT IN (SELECT (cik, accession_number) FROM rows WHERE cik IS NOT NULL AND accession_number IS NOT NULL)
""")

DUPLICATE_LANDED_TEXTS_SQL = """
SELECT t.path, g.group_path, g.copies, CAST(octet_length(encode(t.text)) AS BIGINT) AS length
FROM raw_texts t JOIN (SELECT text, min(path) AS group_path, count(*) AS copies FROM raw_texts
                       WHERE length(text) > 0 GROUP BY text HAVING count(*) > 1) g USING (text)
"""

LANDING_LAG_BY_QUARTER_SQL = _with("""
SELECT CAST(year(f.date_filed) AS INT) AS year, CAST(quarter(f.date_filed) AS INT) AS quarter, count(*) AS files,
       CAST(min(CAST(l.modification_time AS DATE) - f.date_filed) AS INT) AS min_lag,
       CAST(max(CAST(l.modification_time AS DATE) - f.date_filed) AS INT) AS max_lag,
       avg(CAST(l.modification_time AS DATE) - f.date_filed) AS avg_lag
FROM (SELECT cik, accession_number, min(date_filed) AS date_filed FROM cmbs
      WHERE cik IS NOT NULL AND accession_number IS NOT NULL GROUP BY ALL) f
JOIN raw_listing l ON l.path = 'raw/' || f.cik || '/' || f.accession_number || '.txt'
GROUP BY ALL
""")

FETCH_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_log)
SELECT purpose, count(DISTINCT url) AS attempted,
       count(DISTINCT url) FILTER (WHERE status_code = 200) AS succeeded,
       count(DISTINCT url) - count(DISTINCT url) FILTER (WHERE status_code = 200) AS failed,
       count(*) AS requests,
       round(100.0 * count(DISTINCT url) FILTER (WHERE status_code = 200) / count(DISTINCT url), 2) AS pct_success
FROM a GROUP BY purpose
"""

FETCH_RETRIES_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_log WHERE purpose IN ('filing', 'index')),
u AS (SELECT url, count(*) AS attempts, min(requested_at) FILTER (WHERE status_code = 200) AS first_ok,
             min(requested_at) AS first_try FROM a GROUP BY url)
SELECT u.url, u.attempts, u.first_ok,
       (SELECT count(*) FROM a WHERE a.url = u.url AND (u.first_ok IS NULL OR a.requested_at < u.first_ok))
         AS attempts_before_ok,
       epoch(u.first_ok) - epoch(u.first_try) AS wait_seconds
FROM u
"""

RATE_CAP_VIOLATIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_log)
SELECT date_trunc('second', requested_at) AS window_start, count(*) AS requests, count(DISTINCT url) AS distinct_urls
FROM a GROUP BY 1 HAVING count(*) > 10
"""

DICTIONARY_SCHEMA_SQL = """
SELECT entity, ordinal AS position, variable, data_type,
       CASE data_type WHEN 'string' THEN 'string' WHEN 'float' THEN 'double' WHEN 'int' THEN 'bigint'
                      WHEN 'boolean' THEN 'boolean' WHEN 'datetime' THEN 'date' ELSE 'string' END AS spark_type,
       data_type IN ('string', 'float', 'int', 'boolean', 'datetime') AS "cast"
FROM data_dictionary
"""

# Job name -> statement.
BY_JOB = {
    "index_rows": INDEX_ROWS_SQL,
    "index_file_check": INDEX_FILE_CHECK_SQL,
    "build_abs_index": BUILD_ABS_INDEX_SQL,
    "build_history_index": BUILD_HISTORY_INDEX_SQL,
    "auto_name_exclusion": AUTO_NAME_EXCLUSION_SQL,
    "latest_abs_filing": LATEST_ABS_FILING_SQL,
    "cmbs_classification": CMBS_CLASSIFICATION_SQL,
    "identify_cmbs_deals": IDENTIFY_CMBS_DEALS_SQL,
    "cofiling_edges": COFILING_EDGES_SQL,
    "depositor_degrees": DEPOSITOR_DEGREES_SQL,
    "depositor_trust_map": DEPOSITOR_TRUST_MAP_SQL,
    "download_completeness": DOWNLOAD_COMPLETENESS_SQL,
    "prospectus_dates": PROSPECTUS_DATES_SQL,
    "eligible_filings": ELIGIBLE_FILINGS_SQL,
    "exclusion_report": EXCLUSION_REPORT_SQL,
    "scope_summary": SCOPE_SUMMARY_SQL,
    "trust_names": TRUST_NAMES_SQL,
    "prospectus_gate_drops": PROSPECTUS_GATE_DROPS_SQL,
    "duplicate_trust_panels": DUPLICATE_TRUST_PANELS_SQL,
    "plan_filing_fetch": PLAN_FILING_FETCH_SQL,
    "classification_fetch_plan": CLASSIFICATION_FETCH_PLAN_SQL,
    "index_form_profile": INDEX_FORM_PROFILE_SQL,
    "filer_name_history": FILER_NAME_HISTORY_SQL,
    "landed_files": LANDED_FILES_SQL,
    "orphan_landed_files": ORPHAN_LANDED_FILES_SQL,
    "duplicate_landed_texts": DUPLICATE_LANDED_TEXTS_SQL,
    "landing_lag_by_quarter": LANDING_LAG_BY_QUARTER_SQL,
    "fetch_summary": FETCH_SUMMARY_SQL,
    "fetch_retries": FETCH_RETRIES_SQL,
    "rate_cap_violations": RATE_CAP_VIOLATIONS_SQL,
    "dictionary_schema": DICTIONARY_SCHEMA_SQL,
}
