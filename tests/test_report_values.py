"""Values of the reports on parsed filings, classification and names, on made-up inputs."""

import os

from tests.builders import asset, filing_text
from tests.test_assets import FILINGS, NAME, PAD, acc, pipeline  # the made-up trust and its pipeline
from trustpanel.operators import assets as A
from trustpanel.operators import deals as D
from trustpanel.operators import names as N
from trustpanel.operators import reports as R
from trustpanel.plans import jobs


def test_asset_blocks(pipeline):
    want = {}
    for n, (_, _, text) in FILINGS.items():
        close = text.find("</assetData>")
        start = text.rfind("<assetData", 0, close) if close >= 0 else -1
        length = close + len("</assetData>") - start if start >= 0 else None
        want[acc(n)] = ("ok" if start >= 0 else "no_asset_block", text.count("<assetData"), length)
    got = {r["accession_number"]: (r["status"], r["open_tags"], r["block_length"])
           for r in A.asset_blocks(pipeline.eligible, pipeline.inputs.raw_texts).collect()}
    assert got == want and want[acc(9)][1] == 2 and want[acc(2)][0] == "no_asset_block"


def test_trust_parse_summary(pipeline):
    got = R.trust_parse_summary(pipeline.eligible, pipeline.failed, pipeline.loan_panel, pipeline.property_panel)
    assert [tuple(r) for r in got.collect()] == [(PAD, NAME, 9, 3, 6, 5, 5)]


def test_cast_nulls(pipeline):
    got = {(r["entity"], r["variable"]): (r["data_type"], r["present"], r["nulled"])
           for r in R.cast_nulls(pipeline.typed_base, pipeline.dictionary).collect()}
    assert got == {
        ("loan", "reportingPeriodBeginningDate"): ("datetime", 7, 1), ("loan", "reportingPeriodEndDate"): ("datetime", 7, 0),
        ("loan", "originalLoanAmount"): ("float", 7, 0), ("loan", "NumberProperties"): ("int", 2, 0),
        ("loan", "testIndicator"): ("boolean", 2, 1), ("property", "yearBuiltNumber"): ("int", 1, 0)}


def test_dictionary_coverage(spark, pipeline):
    texts = [
        ("a", filing_text([], block="<assetData xmlns:x='urn:x'>" + asset("1").replace("assets>", "Assets>")
                          + asset("2", extra="<x:note kind='k'>n</x:note><note/><numberproperties>5</numberproperties>")
                          + asset("3", NumberProperties="2", extra="<unkept>u</unkept>") + "</assetData>")),
        ("b", filing_text([asset("4", extra="<note>n</note>", workoutStrategyCode=["1", "2"])])),
        ("c", filing_text([asset("5", amount="bad", extra="<failed>f</failed>")])),
    ]
    blocks = A.cut_blocks(spark.createDataFrame([("c", a, t) for a, t in texts], "cik string, accession_number string, text string"),
                          ["cik", "accession_number"])
    got = {r["name"]: (r["assets"], r["in_dictionary"], r["status"]) for r in R.dictionary_coverage(
        A.element_counts(blocks, pipeline.dictionary), pipeline.dictionary.names("loan")).collect()}
    seen = {"assetNumber": 2, "reportingPeriodBeginningDate": 2, "reportingPeriodEndDate": 2, "originalLoanAmount": 2,
            "workoutStrategyCode": 1}
    provenance = {"CIK", "trustName", "prospectusDate", "formType", "dateFiled", "accessionNumber", "loanID"}
    want = {v: (seen.get(v, 0), True, "mapped" if v in seen or v in provenance else "never_seen")
            for v in pipeline.dictionary.names("loan")}
    assert got == want | {"note": (2, False, "dropped"), "numberproperties": (1, False, "dropped")}


def test_classification_summary(spark):
    schema = "cik string, company_name string, accession_number string, request_ok boolean, is_cmbs boolean"
    rows = [("1", "A", "x", True, True), ("2", "B", "x", True, False), ("3", "C", "x", False, None)]
    got = sorted(map(tuple, D.classification_summary(spark.createDataFrame(rows, schema)).collect()))
    assert got == [("2", "B", False, 3, 2, 1), ("3", "C", None, 3, 2, 1)]
    only = D.classification_summary(spark.createDataFrame(rows[:1], schema)).collect()
    assert list(map(tuple, only)) == [(None, None, None, 1, 1, 1)]


def test_amount_quantiles(spark):
    modes = spark.createDataFrame([(f"L{i}", i) for i in range(1, 101)] + [("none", 7)], "loanID string, mode_bucket long")
    snapshot = spark.createDataFrame([(f"L{i}", "MF") for i in range(1, 101)], "loanID string, propertyTypeCode string")
    got = {r["propertyTypeCode"]: tuple(r)[1:] for r in R.approx_amount_quantiles(modes, snapshot).collect()}
    assert got == {"MF": (100, 25.0, 50.0, 75.0), None: (1, 7.0, 7.0, 7.0)}


def test_review_sample_is_stable_and_grows_with_its_fraction(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    drawn = [set(map(tuple, jobs.sample_filings_for_review(spark, folder, fraction).collect())) for fraction in (0.0, 0.3, 0.3, 1.0)]
    every = jobs.eligible_filings(spark, folder).count()
    assert not drawn[0] and drawn[1] == drawn[2] and drawn[1] < drawn[3] and len(drawn[3]) == every
    assert 0.1 * every < len(drawn[1]) < 0.5 * every


def test_name_model_predicts_held_out_filers(spark):
    kinds = [("EXAMPLE COMMERCIAL MORTGAGE TRUST", 1.0), ("EXAMPLE CARD RECEIVABLES", 0.0)]
    rows = [(str(i), f"{kinds[i % 2][0]} {i}", bool(kinds[i % 2][1])) for i in range(80)] + [("80", None, None)]
    table = spark.createDataFrame(rows, "cik string, company_name string, is_cmbs boolean")
    scores = N.classify_names(N.name_examples(table, table.select("cik", "company_name")))
    got = N.held_out_accuracy(scores).first()
    assert scores.count() == 81 and got["filers"] > 5 and got["accuracy"] > 0.9
