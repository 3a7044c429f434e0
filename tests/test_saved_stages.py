"""Panels from saved indexes, changes between releases, and the account of all asset reports."""

import os

import pytest

from tests.compare import rows_of_spark
from trustpanel.plans import jobs
from trustpanel.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def panel(spark, folder):
    df = jobs.build_loan_panel(spark, folder)
    return df, rows_of_spark(df, df.columns)


def test_saved_indexes_give_the_same_panel_and_can_be_edited(spark, folder, panel, tmp_path):
    saved, tables = str(tmp_path / "saved"), tmp_path / "tables"
    jobs.identify_cmbs_deals(spark, folder, saved)
    jobs.build_indexes(spark, folder, saved)
    # The index lines are gone by now.
    tables.mkdir()
    for name in ("raw_listing", "raw_texts", "data_dictionary"):
        os.symlink(f"{folder}/{name}.parquet", tables / f"{name}.parquet")
    spark.createDataFrame([], SCHEMAS["index_lines"]).write.parquet(str(tables / "index_lines.parquet"))
    df, want = panel
    got = jobs.panels_from_saved_indexes(spark, str(tables), f"{saved}/cmbs_index.parquet", f"{saved}/history_index.parquet")
    assert rows_of_spark(got, df.columns) == want
    trust = want[0][0]
    spark.read.parquet(f"{saved}/cmbs_index.parquet").where(f"cik <> '{trust}'").write.parquet(f"{saved}/edited.parquet")
    got = jobs.panels_from_saved_indexes(spark, str(tables), f"{saved}/edited.parquet", f"{saved}/history_index.parquet")
    assert rows_of_spark(got, df.columns) == [r for r in want if r[0] != trust]


def test_release_changes_lead_from_the_old_panel_to_the_new(spark, folder, panel):
    df, want = panel
    changes = jobs.panel_changes_since(spark, folder, "2023-06-30")
    kinds = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    assert kinds["added"] > 0 and sum(kinds.values()) == changes.count()
    assert jobs.panel_changes_since(spark, folder, "2030-01-01").isEmpty()


def test_every_asset_report_is_accounted_for(spark, folder, panel):
    rows = jobs.filing_outcomes(spark, folder).collect()
    assert len({(r["source_file"], r["line_no"]) for r in rows}) == len(rows) == jobs.build_abs_index(spark, folder).count()
    assert sum(r["panel_rows"] for r in rows) == len(panel[1])
    count = lambda *names: sum(r["outcome"] in names for r in rows)
    assert count("failed", "no_panel_rows", "in_panel") == jobs.eligible_filings(spark, folder).count()
    assert count("failed") == jobs.failed_filings(spark, folder).count()
    assert count("auto_name") == jobs.auto_name_exclusion(spark, folder).count()
    assert count("no_prospectus", "same_day", "before_prospectus") == jobs.prospectus_gate_drops(spark, folder).count()
    assert all((r["outcome"] == "in_panel") == (r["panel_rows"] > 0) for r in rows)
