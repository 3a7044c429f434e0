"""Full runs, resumed runs, refreshes and upserts end with the same panels as one full build."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from trustpanel.plans import build as B
from trustpanel.plans import jobs
from trustpanel.plans.pipeline import Pipeline
from trustpanel.sources.tables import Inputs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def expected(spark, folder):
    p = Pipeline.from_folder(spark, folder)
    return {"loan": rows_of_spark(p.loan_panel, p.loan_panel.columns),
            "prop": rows_of_spark(p.property_panel, p.property_panel.columns), "columns": p.loan_panel.columns}


def test_resume_after_a_stop_equals_one_run(spark, folder, scratch, expected):
    out = os.path.join(scratch, "resumable")
    with pytest.raises(B.StopRequested):
        B.build_panels_resumable(spark, folder, out, batches=3, stop_after=1)
    done = spark.read.parquet(os.path.join(out, "progress")).count()
    assert done == 1
    loans = B.build_panels_resumable(spark, folder, out, batches=3)
    assert rows_of_spark(loans, expected["columns"]) == expected["loan"]
    again = B.build_panels_resumable(spark, folder, out, batches=3)
    assert rows_of_spark(again, expected["columns"]) == expected["loan"]


def test_refresh_after_new_files_equals_a_full_build(spark, folder, scratch, expected):
    now = Inputs.from_folder(spark, folder)
    cutoff = now.raw_listing.agg(F.percentile_approx(F.col("modification_time").cast("timestamp"), 0.5)).first()[0]
    out = os.path.join(scratch, "refresh")
    B.build_with_state(Pipeline(spark, now.as_of(cutoff)), out)
    loans = B.refresh_panels(spark, now, out)
    assert rows_of_spark(loans, expected["columns"]) == expected["loan"]
    store = B.PanelStore.for_pipeline(Pipeline.from_folder(spark, folder), os.path.join(out, "trusts"))
    assert rows_of_spark(store.read("prop"), store.schemas["prop"].fieldNames()) == expected["prop"]
    last = store.snapshots.last()
    B.refresh_panels(spark, now, out)
    assert store.snapshots.last() == last


def test_upsert_equals_a_full_build(spark, folder, scratch, expected):
    now = Inputs.from_folder(spark, folder)
    cutoff = now.raw_listing.agg(F.percentile_approx(F.col("modification_time").cast("timestamp"), 0.5)).first()[0]
    before, after = Pipeline(spark, now.as_of(cutoff)), Pipeline(spark, now)
    state = before.typed_loans.drop("_key_loan", "_key_acc")
    current = after.typed_loans.drop("_key_loan", "_key_acc")
    merged = B.upsert_loan_rows(spark, state, before.loan_panel, current.exceptAll(state), state.exceptAll(current),
                                os.path.join(scratch, "upsert"))
    assert rows_of_spark(merged, expected["columns"]) == expected["loan"]


def test_run_all_stages_counts_match_the_single_jobs(spark, folder, scratch):
    counts = {r["stage"]: r["rows"] for r in jobs.run_all_stages(spark, folder, os.path.join(scratch, "run")).collect()}
    assert counts["abs_index"] == jobs.build_abs_index(spark, folder).count()
    assert counts["eligible"] == jobs.eligible_filings(spark, folder).count()
    assert counts["loan"] == jobs.consolidate_panels(spark, folder).count()
    assert counts["failed"] == jobs.failed_filings(spark, folder).count()


def test_consolidated_positions_follow_panel_order(spark, folder, scratch):
    loans = jobs.consolidate_panels(spark, folder, os.path.join(scratch, "all")).collect()
    positions = sorted(r["position"] for r in loans)
    assert positions == list(range(1, len(loans) + 1))
    ordered = sorted(loans, key=lambda r: r["position"])
    assert [r["CIK"] for r in ordered] == sorted(r["CIK"] for r in ordered)
    assert all(len(r["CIK"]) == 10 for r in ordered)
