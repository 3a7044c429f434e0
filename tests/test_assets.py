"""Asset parsing, failure reasons, typing and quality control on a made-up trust."""

import datetime as dt

import pytest

from tests.builders import asset, filing_text, index_file, index_line, inputs
from trustpanel.operators import assets as A
from trustpanel.plans.pipeline import Pipeline

CIK = "1000007"
PAD = "0001000007"
NAME = "SAMPLE MORTGAGE TRUST 7"


def acc(n: int) -> str:
    return f"0000900000-20-{n:06d}"


def row(form, n, date):
    return index_line(form, NAME, CIK, date, f"edgar/data/{CIK}/{acc(n)}.txt")


FILINGS = {
    # n: (form, date, text)
    1: ("ABS-EE", "2020-02-15", filing_text([
        asset("3", amount="1000049", testIndicator="T", workoutStrategyCode=["1", "13"],
              props=[{"propertyName": "Plaza &amp; Court", "yearBuiltNumber": "1999"}]),
        asset("03", amount="2000000", testIndicator="TRUE", NumberProperties="1"),
        asset("3-001", amount="5"),
        asset("3.01", amount="5"),
        asset("4", NumberProperties="0"),
        asset("5", NumberProperties="1", props=[{"propertyName": "First"}, {"propertyName": "Second"}]),
        asset("6", props=[{"propertyName": "A"}, {"propertyName": "B"}]),
        asset("7", begin="02-30-2020", modificationCode="", workoutStrategyCode="13"),
        "<assets><assetNumber>8</assetNumber><assetTypeNumber>no loan fields</assetTypeNumber>"
        "<property><propertyName>X</propertyName></property></assets>",
    ])),
    2: ("ABS-EE", "2020-03-15", filing_text([asset("9")])[:-80]),
    3: ("ABS-EE", "2020-03-16", filing_text([asset("9", extra="<note>A & B</note>")])),
    4: ("ABS-EE", "2020-03-17", filing_text([asset("9", NumberProperties="x")])),
    5: ("ABS-EE", "2020-03-18", filing_text([asset("9", amount="1,000")])),
    6: ("ABS-EE", "2020-03-19", filing_text([asset(None)])),
    7: ("ABS-EE", "2020-03-20", filing_text([], block='<assetData xmlns="urn:x" xmlns:ns1="urn:y">'
                                                      '<ns1:assets><assetNumber>1</assetNumber></ns1:assets>'
                                                      '</assetData><propertyName>p</propertyName>')),
    8: ("ABS-EE/A", "2020-04-01", filing_text([asset("3", amount="1000051"), asset("03", amount="2000000")])),
    9: ("ABS-EE", "2020-04-02", filing_text([asset("9", begin="02-01-2020", end="02-29-2020")])
        + filing_text([asset("99")])),
}


@pytest.fixture(scope="module")
def pipeline(spark):
    rows = [index_line("424B2", NAME, CIK, "2020-01-10", f"edgar/data/{CIK}/{acc(100)}.txt")]
    rows += [row(form, n, date) for n, (form, date, _) in sorted(FILINGS.items())]
    texts = {f"raw/{PAD}/{acc(n)}.txt": text for n, (_, _, text) in FILINGS.items()}
    return Pipeline(spark, inputs(spark, index_file("full-index/2020Q1_form.idx", rows), texts))


def test_every_filing_is_eligible(pipeline):
    assert pipeline.eligible.count() == len(FILINGS)


def test_failure_reasons(pipeline):
    got = {r["accession_number"]: r["reason"] for r in pipeline.failed.collect()}
    assert got == {acc(2): "no_asset_block", acc(3): "malformed_xml", acc(4): "bad_property_count",
                   acc(5): "bad_numeric", acc(6): "missing_asset_number", acc(7): "no_assets"}


def test_asset_records_of_the_first_filing(pipeline):
    recs = {r["assetNumber"]: r for r in pipeline.parsed.asset_records().where(
        f"accession_number = '{acc(1)}'").collect()}
    assert [recs[n]["kept"] for n in ("3", "03", "3-001", "3.01", "4", "5", "6", "7", "8")] == [
        True, True, False, False, False, True, False, True, False]
    assert recs["4"]["property_count"] == 0 and recs["6"]["property_count"] == 2
    assert recs["8"]["is_loan"] is False
    assert [recs[n]["asset_pos"] for n in ("3", "8")] == [0, 8]


def test_typed_rows(pipeline):
    rows = {(r["accessionNumber"], r["assetNumber"]): r for r in pipeline.typed_loan_output().collect()}
    first = rows[(acc(1), "3")]
    assert first["CIK"] == PAD and first["loanID"] == f"{PAD}-3" and first["trustName"] == NAME
    assert first["prospectusDate"] == dt.date(2020, 1, 10) and first["workoutStrategyCode"] == "1,13"
    assert first["testIndicator"] is True and first["reportingPeriodBeginningDate"] == dt.date(2020, 1, 1)
    assert rows[(acc(1), "03")]["testIndicator"] is None
    assert rows[(acc(1), "7")]["reportingPeriodBeginningDate"] is None
    assert rows[(acc(1), "7")]["workoutStrategyCode"] == "13" and rows[(acc(1), "7")]["modificationCode"] is None
    assert (acc(9), "99") not in rows and (acc(9), "9") in rows


def test_loan_panel_keeps_the_amendment_and_consistent_amounts(pipeline):
    panel = {(r["loanID"], r["reportingPeriodEndDate"]): r for r in pipeline.loan_panel.collect()}
    three = panel[(f"{PAD}-3", dt.date(2020, 1, 31))]
    assert three["accessionNumber"] == acc(8) and three["originalLoanAmount"] == 1000051.0
    assert (f"{PAD}-03", dt.date(2020, 1, 31)) in panel
    keys = [(r["loanID"], r["reportingPeriodBeginningDate"], r["reportingPeriodEndDate"])
            for r in pipeline.loan_panel.collect()]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("amount", ["1e19", "1e400", "-1e19"])
def test_an_absurd_amount_costs_only_its_own_row(spark, amount):
    texts = {f"raw/{PAD}/{acc(1)}.txt": filing_text([asset("1", amount=amount), asset("2")]),
             f"raw/{PAD}/{acc(2)}.txt": filing_text([asset("1", begin="02-01-2020", end="02-29-2020")])}
    lines = index_file("full-index/2020Q1_form.idx", [
        index_line("424B2", NAME, CIK, "2020-01-10", f"edgar/data/{CIK}/{acc(100)}.txt"),
        row("ABS-EE", 1, "2020-02-15"), row("ABS-EE", 2, "2020-03-15")])
    p = Pipeline(spark, inputs(spark, lines, texts))
    assert sorted((r["assetNumber"], r["accessionNumber"]) for r in p.loan_panel.collect()) == [("1", acc(2)), ("2", acc(1))]
    assert p.failed.isEmpty()


def test_property_rows_follow_surviving_loans(pipeline):
    props = pipeline.property_panel.collect()
    loans = {(r["loanID"], r["accessionNumber"]) for r in pipeline.loan_panel.collect()}
    assert all((p["loanID"], p["accessionNumber"]) in loans for p in props)
    first = [p for p in props if p["loanID"] == f"{PAD}-5"][0]
    assert first["propertyName"] == "First" and first["propertyID"] == f"{PAD}-5"


def test_property_values_are_decoded_and_typed(pipeline):
    named = [p for p in pipeline.typed_properties.collect() if p["propertyName"] == "Plaza & Court"]
    assert [(p["propertyID"], p["yearBuiltNumber"]) for p in named] == [(f"{PAD}-3", 1999)]


def parsed_block(spark, pipeline, block):
    texts = spark.createDataFrame([("p", filing_text([], block=block))], "path string, text string")
    return A.parse_texts(texts, pipeline.dictionary).first()


def test_element_names_are_case_sensitive(spark, pipeline):
    upper = asset("1").replace("assets>", "Assets>")
    other = asset("2", numberproperties="2", extra="<Property/>")
    got = parsed_block(spark, pipeline, f"<assetData>{upper}{other}</assetData>")
    assert [a["assetNumber"] for a in got["assets"]] == ["2"] and got["reason"] is None
    assert got["assets"][0]["NumberProperties"] is None and len(got["assets"][0]["property"]) == 1


@pytest.mark.parametrize("block, reason", [
    (f"<assetData>{asset('1', extra='<x:note>a</x:note>')}</assetData>", "malformed_xml"),
    ("<assetData><x:assets/></assetData>", "malformed_xml"),
    (f"<assetData>{asset('1', extra='<note x:kind=' + chr(34) + 'a' + chr(34) + '/>')}</assetData>", "malformed_xml"),
    (f"<assetData xmlns:x='urn:x'>{asset('1', extra='<x:note>a</x:note>')}</assetData>", None),
    (f"<assetData xmlns='urn:a'>{asset('1', extra='<!-- <y:z> --><note xml:lang=' + chr(39) + 'en:x' + chr(39) + '/>')}"
     "</assetData>", None),
    (f"<assetData>{asset('1', extra='<note>at 10:30</note><![CDATA[<y:z>]]>')}</assetData>", None),
    # A prefix counts inside the element that declares it and nowhere else.
    (f"<assetData>{asset('1', extra='<a xmlns:x=' + chr(39) + 'urn:x' + chr(39) + '/><x:note>a</x:note>')}</assetData>", "malformed_xml"),
    (f"<assetData>{asset('1', extra='<a xmlns:x=' + chr(39) + 'urn:x' + chr(39) + '><x:b/></a><x:note/>')}</assetData>", "malformed_xml"),
    (f"<assetData>{asset('1', extra='<a xmlns:x=' + chr(39) + 'urn:x' + chr(39) + '><b><x:b c=' + chr(34) + 'd>e' + chr(34) + '/></b><x:c>1</x:c></a>')}</assetData>", None),
    (f"<assetData>{asset('1', extra='<x:a xmlns:x=' + chr(39) + 'urn:x' + chr(39) + '>1</x:a>')}</assetData>", None),
])
def test_prefixes_must_be_declared(spark, pipeline, block, reason):
    assert parsed_block(spark, pipeline, block)["reason"] == reason
