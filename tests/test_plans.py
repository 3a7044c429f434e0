"""Plan shape and invariants of the main jobs."""

import os
import re

import pytest
from pyspark.sql import functions as F

from trustpanel.plans import jobs
from trustpanel.plans.pipeline import Pipeline


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def pipeline(spark, folder):
    return Pipeline.from_folder(spark, folder)


@pytest.mark.parametrize("job", ["eligible_filings", "failed_filings", "typed_loan_rows", "build_property_panel",
                                 "supersede_amendments", "cofiling_edges", "loan_balance_changes",
                                 "dictionary_coverage", "index_anomalies", "plan_index_fetch"])
def test_no_python_or_cartesian_operators(spark, folder, job):
    plan = plan_of(getattr(jobs, job)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job} plan has {bad}"


def test_xml_is_parsed_once_per_pipeline(spark, pipeline):
    found = pipeline.parsed.filings
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_xml") <= 1
    assert plan_of(pipeline.typed_loans).count("from_xml") == 0


def test_parse_counts_no_tags_or_characters(pipeline):
    # Each would read every text once more, and no panel needs them.
    assert not {"open_tags", "block_length"} & set(pipeline.parsed.filings.columns)


def test_no_shuffle_carries_texts(spark, folder, pipeline):
    from trustpanel.operators import assets as A
    from trustpanel.operators import deals as D
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = pipeline.inputs.raw_texts
        parsed = A.parse_texts(A.needed_texts(A.filings_of(pipeline.eligible), texts), pipeline.dictionary)
        filings = A.filings_of(pipeline.eligible).withColumnRenamed("file_path", "path")
        for df in (filings.join(parsed, "path"), A.asset_blocks(pipeline.eligible, texts), D.classify(pipeline.latest_abs, texts)):
            plan = df._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            # A text table with few splits is dealt out to all cores on purpose.
            shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part and "RoundRobinPartitioning" not in part]
            assert shuffled and not any(re.search(r"\b(text|block|_head)#", part) for part in shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_index_scan_prunes_columns_and_texts_scan_reads_what_it_needs(spark, folder):
    from trustpanel.sources.tables import read_table
    listing = read_table(spark, folder, "raw_listing").where(F.col("length") > 0).select("path")
    plan = plan_of(listing)
    assert "PushedFilters: [IsNotNull(length), GreaterThan(length,0)]" in plan
    assert "ReadSchema: struct<path:string,length:bigint>" in plan


def test_invariants(spark, pipeline):
    eligible_filings = pipeline.eligible.select("cik", "accession_number").distinct()
    failed = pipeline.failed.select("cik", "accession_number").distinct()
    parsed = (pipeline.parsed.filings.where(F.col("reason").isNull()).select("cik", "accession_number"))
    assert parsed.count() + failed.count() == eligible_filings.count()
    loans = pipeline.loan_panel
    keys = loans.select("loanID", "reportingPeriodBeginningDate", "reportingPeriodEndDate")
    assert keys.count() == keys.distinct().count()
    props = pipeline.property_panel.select("loanID", "accessionNumber")
    assert props.join(loans.select("loanID", "accessionNumber"), ["loanID", "accessionNumber"], "left_anti").count() == 0


def test_quality_control_is_idempotent(spark, pipeline):
    from trustpanel.operators import quality as Q
    once = pipeline.loan_panel_full
    twice = Q.consistent_rows(Q.supersede(once), Q.modal_amounts(Q.supersede(once)))
    cols = pipeline.loan_panel.columns
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0


def test_results_do_not_depend_on_input_order(spark, folder, pipeline):
    from trustpanel.sources.tables import Inputs
    base = Inputs.from_folder(spark, folder)
    shuffled = Inputs(base.index_lines.repartition(7, "line"), base.raw_listing.repartition(3),
                      base.raw_texts.repartition(5, "path"), base.data_dictionary)
    other = Pipeline(spark, shuffled)
    cols = pipeline.loan_panel.columns
    assert other.loan_panel.select(*cols).exceptAll(pipeline.loan_panel.select(*cols)).count() == 0
    assert other.loan_panel.count() == pipeline.loan_panel.count()


def test_gates_read_small_stored_tables(pipeline):
    # Several gates read both; neither may bring the joins of all filings with it each time.
    for table in (pipeline.degrees, pipeline.completeness):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan
