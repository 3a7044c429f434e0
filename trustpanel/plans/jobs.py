"""Jobs of the filing-panel pipeline, each a function of (spark, tables folder).

Every job reads the input tables of the folder (see trustpanel.sources.tables),
builds its result with the pipeline's shared stages and returns a DataFrame.
Jobs that publish data also write it, under `output_dir` when given, else
under a new folder below the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustpanel.functions import constants as C
from trustpanel.operators import analysis, forecast
from trustpanel.operators import assets as A
from trustpanel.operators import deals as D
from trustpanel.operators import eligibility as E
from trustpanel.operators import fetchlog as FL
from trustpanel.operators import graph as G
from trustpanel.operators import index as I
from trustpanel.operators import names as N
from trustpanel.operators import quality as Q
from trustpanel.operators import reports as R
from trustpanel.operators.dictionary import dictionary_schema as _dictionary_schema
from trustpanel.plans import build as B
from trustpanel.plans.pipeline import Pipeline
from trustpanel.sources import sinks as S
from trustpanel.sources.snapshots import Snapshots
from trustpanel.sources.tables import Inputs, read_table
from trustpanel.sources.text_store import TextStore


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    return f"{S.output_root(spark)}/trustpanel/{job}-{uuid.uuid4().hex[:12]}"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "index_lines")


# ================================================================ index


def index_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Typed filing rows of every quarterly index file; fails on a bad layout or date."""
    return I.index_rows(spark, _lines(spark, tables))


def index_file_check(spark: SparkSession, tables: str) -> DataFrame:
    """Header and separator position, validity and line counts of each index file."""
    return I.index_file_check(_lines(spark, tables))


def build_indexes(spark: SparkSession, tables: str, output_dir: str | None = None,
                  pipeline: Pipeline | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Validate the index files and write the asset-report and filer-history indexes.

    Jobs given the same `pipeline` over the tables read the index files once.
    """
    out = _out(spark, output_dir, "indexes")
    p = pipeline or Pipeline.from_folder(spark, tables)
    abs_index = I.numbered(p.abs_index)
    history = I.numbered(p.history_index)
    S.write_index(abs_index, out, "abs_index")
    S.write_index(history, out, "history_index")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in abs_index.schema.fields)
    return S.read_index(spark, out, "abs_index", schema), S.read_index(spark, out, "history_index", schema), out


def build_abs_index(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Every ABS-EE and ABS-EE/A row, numbered in published order; written with the history index."""
    return build_indexes(spark, tables, output_dir)[0]


def build_history_index(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Every filing, of any form, of filers with an asset report; written as Parquet and CSV."""
    return build_indexes(spark, tables, output_dir)[1]


def plan_index_fetch(spark: SparkSession, tables: str, start: str = C.DEFAULT_CALENDAR_START, as_of=None,
                     base_url: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """Completed quarters without an index file, with URL and local name."""
    return I.pending_quarters(spark, _lines(spark, tables), start, as_of, base_url)


def index_form_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct filers and distinct filings per quarter filed and form type."""
    return I.form_profile(index_rows(spark, tables))


def index_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Index data lines that are blank, repeated, carry an over-long filer id or miss a field."""
    return I.anomalies(spark, _lines(spark, tables))


def filer_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """First and last filing date of each name of filers that filed under several names."""
    return I.name_history(index_rows(spark, tables))


# ================================================================ deals


def auto_name_exclusion(spark: SparkSession, tables: str) -> DataFrame:
    """Asset-report rows set aside by auto or vehicle keywords in the company name, with the keyword."""
    return D.auto_name_exclusion(Pipeline.from_folder(spark, tables).abs_index)


def latest_abs_filing(spark: SparkSession, tables: str) -> DataFrame:
    """Each filer's latest asset report (last non-null values in filing order), which decides its class."""
    return Pipeline.from_folder(spark, tables).latest_abs


def cmbs_classification(spark: SparkSession, tables: str) -> DataFrame:
    """Each filer flagged from its latest report's text: property tags present, absent, or text missing."""
    return Pipeline.from_folder(spark, tables).classification


def classification_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Filers not classified as CMBS, with the counts of filers checked, texts found and CMBS deals."""
    return D.classification_summary(Pipeline.from_folder(spark, tables).classification)


def identify_cmbs_deals(spark: SparkSession, tables: str, output_dir: str | None = None,
                        pipeline: Pipeline | None = None) -> DataFrame:
    """The CMBS index, numbered and written as Parquet and CSV, with the classification summary."""
    out = _out(spark, output_dir, "cmbs")
    p = pipeline or Pipeline.from_folder(spark, tables)
    cmbs = I.numbered(p.cmbs_index)
    S.write_index(cmbs, out, "cmbs_index")
    D.classification_summary(p.classification).write.mode("overwrite").parquet(f"{out}/classification_summary")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cmbs.schema.fields)
    return S.read_index(spark, out, "cmbs_index", schema)


def classification_fetch_plan(spark: SparkSession, tables: str, base_url: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """Latest asset reports whose file has not landed, which must be fetched before classifying."""
    p = Pipeline.from_folder(spark, tables)
    return D.classification_fetch_plan(p.latest_abs, p.inputs.raw_listing, base_url)


def plan_filing_fetch(spark: SparkSession, tables: str, base_url: str = C.DEFAULT_BASE_URL,
                      output_dir: str | None = None) -> DataFrame:
    """CMBS filings not landed yet; the manifest is written for the outside fetcher."""
    p = Pipeline.from_folder(spark, tables)
    plan = D.filing_fetch_plan(p.cmbs_index, p.inputs.raw_listing, base_url)
    out = _out(spark, output_dir, "fetch")
    S.write_manifest(plan, out, "filing_manifest")
    return spark.read.schema(plan.schema).option("header", True).csv(f"{out}/filing_manifest.csv")


# ================================================================ landed files and fetch log


def landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """The landed-file listing as (filer, filing) pairs with size, emptiness and landing time."""
    return R.landed_files(read_table(spark, tables, "raw_listing"))


def duplicate_landed_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files whose text is byte-identical to another file's, grouped by content."""
    return R.duplicate_landed_texts(read_table(spark, tables, "raw_texts"))


def orphan_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files no index line lists; they are never parsed, as parsing starts from index rows."""
    return R.orphan_landed_files(read_table(spark, tables, "raw_listing"), index_rows(spark, tables))


def landing_lag_by_quarter(spark: SparkSession, tables: str) -> DataFrame:
    """Days from filing to landing of the CMBS filings' files, per quarter filed."""
    p = Pipeline.from_folder(spark, tables)
    return R.landing_lag_by_quarter(p.cmbs_index, p.inputs.raw_listing)


# ================================================================ graph and gates


def cofiling_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The co-filing graph: one edge per pair of filers listed on the same CMBS filing."""
    return Pipeline.from_folder(spark, tables).edges


def depositor_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct co-filing partners per filer; more than one marks a depositor."""
    return Pipeline.from_folder(spark, tables).degrees


def depositor_trust_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each depositor with every filer it co-filed with, the shared filings and their date range."""
    p = Pipeline.from_folder(spark, tables)
    return G.depositor_trust_map(p.edges_dated, p.degrees)


def cofiling_components(spark: SparkSession, tables: str) -> DataFrame:
    """Filer families: connected components of the co-filing graph, named by their smallest filer id."""
    p = Pipeline.from_folder(spark, tables)
    nodes = p.cmbs_index.where(F.col("cik").isNotNull()).select("cik")
    return G.connected_components(nodes, p.edges)


def download_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per non-depositor filer, the share of its CMBS-index rows whose file landed non-empty."""
    return Pipeline.from_folder(spark, tables).completeness


def prospectus_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Date and count of each complete trust's final prospectuses (the earliest date counts)."""
    return Pipeline.from_folder(spark, tables).prospectus


def eligible_filings(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Asset reports that pass the three gates; exclusions and scope counts are written beside them."""
    p = Pipeline.from_folder(spark, tables)
    out = _out(spark, output_dir, "eligible")
    E.exclusion_report(p.degrees, p.completeness, p.cmbs_index).write.mode("overwrite").parquet(
        f"{out}/exclusion_report")
    E.scope_summary(p.eligible).write.mode("overwrite").parquet(f"{out}/scope_summary")
    return p.eligible


def exclusion_report(spark: SparkSession, tables: str) -> DataFrame:
    """Filers excluded as depositors and trusts excluded as incompletely downloaded, with labels."""
    p = Pipeline.from_folder(spark, tables)
    return E.exclusion_report(p.degrees, p.completeness, p.cmbs_index)


def scope_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Number of eligible asset-report filings and of trusts they belong to."""
    return E.scope_summary(Pipeline.from_folder(spark, tables).eligible)


def trust_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each eligible trust's name on its last eligible filing, its filing count and date span."""
    return E.trust_names(Pipeline.from_folder(spark, tables).eligible)


def prospectus_gate_drops(spark: SparkSession, tables: str) -> DataFrame:
    """Asset reports the prospectus gate removes, with the reason."""
    p = Pipeline.from_folder(spark, tables)
    return E.prospectus_gate_drops(p.cmbs_index, p.degrees, p.completeness, p.prospectus, p.eligible)


def duplicate_trust_panels(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of eligible filers sharing filings, which would count the same loans twice."""
    return E.duplicate_trust_panels(Pipeline.from_folder(spark, tables).eligible)


def sample_filings_for_review(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of eligible rows; the same seed gives the same rows.

    Each row's draw is a hash of its (source_file, line_no) key and the seed,
    so the sample does not depend on partitioning or row order.
    """
    eligible = Pipeline.from_folder(spark, tables).eligible
    u = (F.xxhash64(F.col("source_file"), F.col("line_no"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return eligible.where(u < fraction).select("cik", "accession_number", "source_file", "line_no", "form_type",
                                               "date_filed")


# ================================================================ assets


def asset_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Where each eligible filing's asset block is, and whether one was found."""
    p = Pipeline.from_folder(spark, tables)
    return A.asset_blocks(p.eligible, p.inputs.raw_texts)


def asset_records(spark: SparkSession, tables: str) -> DataFrame:
    """One record per asset element of each well-formed block, with the single-property loan tests."""
    return Pipeline.from_folder(spark, tables).parsed.asset_records()


def failed_filings(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Eligible filings whose asset data cannot be used, with the first reason; they add no rows.

    They are also written per trust, in place of each trust's earlier log.
    """
    p = Pipeline.from_folder(spark, tables)
    store = B.PanelStore.for_pipeline(p, f"{_out(spark, output_dir, 'failed')}/trusts")
    store.replace(B.every_trust(p, store), failed=S.published_failed(p.failed))
    return p.failed


def typed_loan_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Kept assets of usable eligible filings as loan rows typed by the data dictionary."""
    return Pipeline.from_folder(spark, tables).typed_loan_output()


def repeated_assets(spark: SparkSession, tables: str) -> DataFrame:
    """Asset numbers listed more than once within one filing's block."""
    return R.repeated_assets(Pipeline.from_folder(spark, tables).parsed.asset_records())


def multi_property_exclusions(spark: SparkSession, tables: str) -> DataFrame:
    """Per trust, loan assets left out as multi-property or split entries, by cause."""
    p = Pipeline.from_folder(spark, tables)
    return R.multi_property_exclusions(p.parsed.asset_records(), p.failed)


def dictionary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Element names of kept assets against the dictionary's loan variables: mapped, dropped, never seen."""
    p = Pipeline.from_folder(spark, tables)
    blocks = A.filing_blocks(p.eligible, p.inputs.raw_texts)
    return R.dictionary_coverage(A.element_counts(blocks, p.dictionary), p.dictionary.names("loan"))


def cast_nulls_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per typed variable, values present in the XML that typing turned into nulls."""
    p = Pipeline.from_folder(spark, tables)
    return R.cast_nulls(p.parsed.typed_base(), p.dictionary)


def dictionary_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The dictionary as the ordered, typed output schema of each entity."""
    return _dictionary_schema(read_table(spark, tables, "data_dictionary"))


# ================================================================ panels


def build_panels(spark: SparkSession, tables: str, output_dir: str | None = None) -> tuple[Pipeline, str]:
    """Build and write the per-trust loan, property and failed datasets and the parse summary."""
    out = _out(spark, output_dir, "panels")
    p = Pipeline.from_folder(spark, tables)
    B.build_with_state(p, out)
    R.trust_parse_summary(p.eligible, p.failed, p.loan_panel, p.property_panel).write.mode("overwrite").parquet(
        f"{out}/trust_parse_summary")
    return p, out


def build_loan_panel(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """The loan panel after superseding and amount checks, written per trust."""
    p, out = build_panels(spark, tables, output_dir)
    return B.PanelStore.for_pipeline(p, f"{out}/trusts").read("loan")


def build_property_panel(spark: SparkSession, tables: str) -> DataFrame:
    """The property of each loan observation, kept where that loan survived quality control."""
    return Pipeline.from_folder(spark, tables).property_panel


def supersede_amendments(spark: SparkSession, tables: str) -> DataFrame:
    """Loan rows removed as duplicates or superseded reports, with the row that replaced each."""
    p = Pipeline.from_folder(spark, tables)
    return Q.superseded_rows(p.typed_loans, p.superseding)


def modal_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Each loan's consensus original-amount bucket and how many periods agree with it."""
    return Pipeline.from_folder(spark, tables).modes


def amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Loan rows dropped because their amount disagrees with the loan's consensus or is missing."""
    p = Pipeline.from_folder(spark, tables)
    return Q.amount_outliers(p.superseding, p.modes)


def trust_parse_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per eligible trust: filings, parsed, failed, and its loan and property row counts."""
    p = Pipeline.from_folder(spark, tables)
    return R.trust_parse_summary(p.eligible, p.failed, p.loan_panel, p.property_panel)


def panels_from_saved_indexes(spark: SparkSession, tables: str, cmbs_index: str, history_index: str,
                              output_dir: str | None = None) -> DataFrame:
    """The panels built from two saved indexes, given by path, instead of the index lines.

    The indexes are those that `identify_cmbs_deals` and `build_history_index` write. They
    may be edited: a filer without rows in the CMBS index has none in any dataset.
    """
    saved = S.read_saved_index(spark, cmbs_index), S.read_saved_index(spark, history_index)
    p = Pipeline.from_folder(spark, tables, saved_indexes=saved)
    store = B.PanelStore.for_pipeline(p, f"{_out(spark, output_dir, 'panels')}/trusts")
    B.write_panels(p, store)
    return store.read("loan")


def build_pools(spark: SparkSession, tables: str, output_dir: str | None = None) -> B.PanelStore:
    """Write the loans and properties of every trust's whole pool, those with several properties included."""
    p = Pipeline.from_folder(spark, tables)
    store = B.PanelStore.for_pools(p, f"{_out(spark, output_dir, 'pools')}/trusts")
    B.write_pools(p, store)
    return store


def build_pool_loan_panel(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """The loan panel of each trust's whole pool; split entries of one loan count once."""
    return build_pools(spark, tables, output_dir).read("loan")


def build_pool_property_panel(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Every property of each loan observation of the whole pools, with its place."""
    return build_pools(spark, tables, output_dir).read("prop")


def store_texts_by_filer(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Bring the landed texts into a store laid out by filer and return its content."""
    store = TextStore(spark, f"{_out(spark, output_dir, 'texts')}/store")
    store.update(read_table(spark, tables, "raw_texts"), read_table(spark, tables, "raw_listing"))
    return store.read()


def panel_changes_since(spark: SparkSession, tables: str, cutoff="2026-03-31") -> DataFrame:
    """Loan periods added, removed or changed since the release built from the inputs of an earlier time."""
    then, now = B.releases(spark, Inputs.from_folder(spark, tables), cutoff)
    return analysis.panel_changes(then.loan_panel, now.loan_panel)


def consolidate_panels(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Build the per-trust datasets, then combine them into all-trust datasets in panel order."""
    p, out = build_panels(spark, tables, output_dir)
    return B.consolidate_store(B.PanelStore.for_pipeline(p, f"{out}/trusts"), f"{out}/all")["loan"]


def run_all_stages(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Every stage in order, from index lines to consolidated panels, with each output's row count."""
    return B.run_all_stages(spark, tables, output_dir)


def resume_after_stop(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Build or finish building the panels in `output_dir`, redoing only unfinished trust batches."""
    return B.resume_after_stop(spark, tables, output_dir)


# ================================================================ panel reports


def loan_history_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per loan: periods reported, first and last period end, consensus amount, latest balance and status."""
    p = Pipeline.from_folder(spark, tables)
    return R.loan_history_summary(p.loan_panel, p.modes)


def trust_period_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per trust and period end: loans, original and period-end balance totals, delinquent loans."""
    return R.trust_period_totals(Pipeline.from_folder(spark, tables).loan_panel)


def failed_then_amended(spark: SparkSession, tables: str) -> DataFrame:
    """For each failed filing, the first later amendment of its trust that parsed."""
    p = Pipeline.from_folder(spark, tables)
    return R.failed_then_amended(p.failed, p.eligible)


def missing_monthly_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Months with no loan row between each trust's first and last reported period."""
    return R.missing_monthly_reports(Pipeline.from_folder(spark, tables).loan_panel)


def latest_property_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The latest observation of every property in the property panel."""
    return R.latest_property_snapshot(Pipeline.from_folder(spark, tables).property_panel)


def workout_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Loan periods and loans per workout-strategy and modification code."""
    return R.workout_code_counts(Pipeline.from_folder(spark, tables).loan_panel)


def delinquency_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of payment-status changes between loans' consecutive reported periods."""
    return R.delinquency_transitions(Pipeline.from_folder(spark, tables).loan_panel)


def loan_balance_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Change in period-end balance from each loan's previous reported period."""
    return R.loan_balance_changes(Pipeline.from_folder(spark, tables).loan_panel)


def servicer_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Loan periods whose primary servicer changed from the loan's previous reported period."""
    return R.servicer_transfers(Pipeline.from_folder(spark, tables).loan_panel)


def loan_id_format_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Trusts reporting one asset under differently written numbers ('3' and '03')."""
    return R.loan_id_format_conflicts(Pipeline.from_folder(spark, tables).loan_panel)


def approx_distinct_loans_by_quarter(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Distinct loans per quarter of the period end, estimated with HyperLogLog++."""
    return R.approx_distinct_loans_by_quarter(Pipeline.from_folder(spark, tables).loan_panel, rsd)


def approx_amount_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of loans' consensus amounts per property type from a quantile sketch."""
    p = Pipeline.from_folder(spark, tables)
    snapshot = R.latest_property_snapshot(p.property_panel)
    return R.approx_amount_quantiles(p.modes, snapshot, accuracy)


# ================================================================ analyses


def exposure_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each month's balances by property type, state, maturity year and servicer."""
    return analysis.exposure_over_time(Pipeline.from_folder(spark, tables).observed)


def validate_panels(spark: SparkSession, tables: str) -> DataFrame:
    """Implausible values in the finished panels, one row per violation."""
    return analysis.validate_panels(Pipeline.from_folder(spark, tables).observed)


def trust_balance_runoff(spark: SparkSession, tables: str) -> DataFrame:
    """Per trust and period end, the share of the original pool balance still outstanding."""
    return analysis.trust_balance_runoff(Pipeline.from_folder(spark, tables).loan_panel)


def property_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every property's periods with changes in value, occupancy and income."""
    return analysis.property_history(Pipeline.from_folder(spark, tables).observed)


def shared_properties(spark: SparkSession, tables: str) -> DataFrame:
    """Properties that secure loans in more than one trust."""
    return analysis.shared_properties(latest_property_snapshot(spark, tables))


def property_market_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """Median property figures by year, type and state, each property counted once."""
    p = Pipeline.from_folder(spark, tables)
    return analysis.property_market_benchmarks(p.observed, analysis.shared_properties(R.latest_property_snapshot(p.property_panel)))


def delinquency_by_loan_age(spark: SparkSession, tables: str, current: tuple[str, ...] = ("0",)) -> DataFrame:
    """Per origination year and loan age, the share of loans not yet delinquent."""
    return analysis.delinquency_by_loan_age(Pipeline.from_folder(spark, tables).loan_panel, current)


def delinquency_forecast(spark: SparkSession, tables: str, split: str = "2024-01-01") -> DataFrame:
    """The chance that each loan is delinquent in its next reported period."""
    return forecast.delinquency_forecast(Pipeline.from_folder(spark, tables).loan_panel, split)


def monthly_loan_panel(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """One row per loan and calendar month with its property's data, written as one dataset."""
    p = Pipeline.from_folder(spark, tables)
    monthly = analysis.monthly_loan_panel(p.observed)
    versions = Snapshots(spark, f"{_out(spark, output_dir, 'monthly')}/monthly", monthly.schema)
    versions.commit(monthly)
    return versions.read()


def filing_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Every asset report of the index with the stage that dropped it, or its rows in the panel."""
    p = Pipeline.from_folder(spark, tables)
    stages = {"named": D.auto_name_exclusion(p.abs_index), "classes": p.classification, "degrees": p.degrees, "completeness": p.completeness,
              "gate_drops": E.prospectus_gate_drops(p.cmbs_index, p.degrees, p.completeness, p.prospectus, p.eligible), "failed": p.failed}
    return analysis.filing_outcomes(p.abs_index, stages, p.loan_panel_full)


# ================================================================ fetch log


def fetch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per purpose: targets attempted, succeeded and failed, requests, percent successful."""
    return FL.fetch_summary(read_table(spark, tables, "fetch_log"))


def fetch_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Per fetched target: attempts, first success, attempts before it and the wait."""
    return FL.fetch_retries(read_table(spark, tables, "fetch_log"))


def rate_cap_violations(spark: SparkSession, tables: str, cap: int = FL.RATE_CAP) -> DataFrame:
    """One-second windows in which the fetcher sent more requests than the cap."""
    return FL.rate_cap_violations(read_table(spark, tables, "fetch_log"), cap)


# ================================================================ name classifier


def cmbs_name_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Per asset-report filer: label from its text (if classified), split, and the name model's score."""
    p = Pipeline.from_folder(spark, tables)
    return N.classify_names(N.name_examples(p.classification, p.latest_abs))
