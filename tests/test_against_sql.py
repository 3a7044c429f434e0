"""Jobs compared with their DuckDB statements, and asset jobs with the plain-Python statement."""

import os

import pytest

from tests import bruteforce
from tests.compare import _key, _norm, duck, rows_of_spark, rows_of_sql
from trustpanel.plans import checks_sql, jobs

SCALES = ("sf0.01",)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(checks_sql.BY_JOB))
def test_job_matches_sql(spark, data_dir, scale, job):
    folder = os.path.join(data_dir, scale)
    df = getattr(jobs, job)(spark, folder)
    assert rows_of_spark(df, df.columns) == rows_of_sql(duck(folder), checks_sql.BY_JOB[job], df.columns)


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


@pytest.mark.parametrize("scale", SCALES)
def test_asset_jobs_match_plain_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    ref = bruteforce.build(duck(folder))
    assert rows_of_spark(jobs.failed_filings(spark, folder), ["source_file", "line_no", "reason"]) == _sorted(
        ref["failed"])
    cols = ["cik", "accession_number", "asset_pos", "assetNumber", "is_loan", "property_count", "kept"]
    assert rows_of_spark(jobs.asset_records(spark, folder), cols) == _sorted(ref["records"])
    names = ref["loan_names"]
    assert rows_of_spark(jobs.build_loan_panel(spark, folder), names) == _sorted(
        [[r[c] for c in names] for r in ref["loans"]])
    pnames = ref["prop_names"]
    assert rows_of_spark(jobs.build_property_panel(spark, folder), pnames) == _sorted(
        [[r[c] for c in pnames] for r in ref["props"]])
