"""Classification, depositor, completeness and prospectus gates on made-up filers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import asset, filing_text, index_file, index_line, inputs
from trustpanel.operators import deals as D
from trustpanel.plans import build as B
from trustpanel.plans.pipeline import Pipeline

TEXT = filing_text([asset("1")])
NO_MARKERS = "<SUBMISSION>\nmade-up auto receivables filing without property tags\n"


def acc(n):
    return f"0000900000-20-{n:06d}"


def line(form, name, cik, date, n):
    return index_line(form, name, str(cik), date, f"edgar/data/{cik}/{acc(n)}.txt")


def path(cik, n):
    return f"raw/{int(cik):010d}/{acc(n)}.txt"


def scenario():
    rows, texts = [], {}

    def filing(cik, name, n, date="2020-03-01", form="ABS-EE", text=TEXT, land=True):
        rows.append(line(form, name, cik, date, n))
        if land and text is not None:
            texts[path(cik, n)] = text

    def prospectus(cik, name, n, date="2020-01-10"):
        rows.append(line("424B2", name, cik, date, n))

    # 11: a trust; 12: a trust whose latest report lacks property tags; 13: latest report missing.
    prospectus(11, "TRUST ELEVEN", 1)
    filing(11, "TRUST ELEVEN", 2)
    filing(12, "TRUST TWELVE", 3, date="2020-02-01")
    filing(12, "TRUST TWELVE", 4, date="2020-03-01", text=NO_MARKERS)
    filing(13, "TRUST THIRTEEN", 5, land=False)
    # 21 co-files with trusts 22 and 23 (a depositor); 24 co-files only with 25 (kept).
    for cik, n in ((22, 10), (23, 11)):
        prospectus(cik, f"TRUST {cik}", 100 + n)
        filing(cik, f"TRUST {cik}", n)
        filing(21, "DEPOSITOR 21", n)
    prospectus(25, "TRUST 25", 120)
    filing(25, "TRUST 25", 12)
    filing(24, "DEPOSITOR 24", 12)
    # 31, 32, 33 on one filing: all three are depositors.
    for cik in (31, 32, 33):
        filing(cik, f"FILER {cik}", 13)
    # 41: one pre-prospectus file missing -> incomplete; 42: an empty file -> incomplete.
    prospectus(41, "TRUST 41", 130)
    filing(41, "TRUST 41", 14, date="2020-01-05", land=False)
    filing(41, "TRUST 41", 15)
    prospectus(42, "TRUST 42", 131)
    filing(42, "TRUST 42", 16, text="")
    filing(42, "TRUST 42", 17)
    # 51: two prospectuses, a same-day filing and a later one; 52: no prospectus.
    prospectus(51, "TRUST 51", 140, date="2020-02-01")
    prospectus(51, "TRUST 51", 141, date="2020-01-15")
    filing(51, "TRUST 51", 18, date="2020-01-15")
    filing(51, "TRUST 51", 19, date="2020-01-20")
    filing(52, "TRUST 52", 20)
    return rows, texts


@pytest.fixture(scope="module")
def pipeline(spark):
    rows, texts = scenario()
    return Pipeline(spark, inputs(spark, index_file("full-index/2020Q1_form.idx", rows), texts))


def flags(p):
    return {r["cik"]: r["is_cmbs"] for r in p.classification.collect()}


def test_classification_true_false_null(pipeline):
    f = flags(pipeline)
    assert f["0000000011"] is True and f["0000000012"] is False and f["0000000013"] is None


def test_depositors(pipeline):
    deps = {r["cik"] for r in pipeline.degrees.where("is_depositor").collect()}
    assert deps == {"0000000021", "0000000031", "0000000032", "0000000033"}


def test_completeness_and_prospectus_gates(pipeline):
    complete = {r["cik"]: r["complete"] for r in pipeline.completeness.collect()}
    assert complete["0000000041"] is False and complete["0000000042"] is False
    dates = {r["cik"]: (r["prospectus_date"], r["prospectus_count"]) for r in pipeline.prospectus.collect()}
    assert dates["0000000051"] == (dt.date(2020, 1, 15), 2)
    eligible = {(r["cik"], r["accession_number"]) for r in pipeline.eligible.collect()}
    assert ("0000000051", acc(19)) in eligible and ("0000000051", acc(18)) not in eligible
    ciks = {c for c, _ in eligible}
    # 24 is a single-trust co-filer, so not a depositor, but it has no final prospectus.
    assert complete["0000000024"] is True and "0000000024" not in dates
    assert ciks == {"0000000011", "0000000022", "0000000023", "0000000025", "0000000051"}


def test_zero_padded_ids_survive_the_sink_and_fixed_failures_leave_no_stale_rows(spark, scratch):
    rows = [line("424B2", "TRUST TWELVE", 12, "2020-01-10", 1), line("ABS-EE", "TRUST TWELVE", 12, "2020-03-01", 2)]
    lines = index_file("full-index/2020Q1_form.idx", rows)
    broken = {path(12, 2): filing_text([asset("1", extra="<note>A & B</note>")])}
    fixed = {path(12, 2): TEXT}
    out = os.path.join(scratch, "panels")
    first = Pipeline(spark, inputs(spark, lines, broken, landed_at=dt.datetime(2020, 3, 2)))
    B.build_with_state(first, out)
    store = B.PanelStore.for_pipeline(first, os.path.join(out, "trusts"))
    assert [r["CIK"] for r in store.read("failed").collect()] == ["0000000012"]
    later = inputs(spark, lines, fixed, landed_at=dt.datetime(2020, 3, 5))
    loans = B.refresh_panels(spark, later, out)
    assert store.read("failed").count() == 0
    assert {r["CIK"] for r in loans.collect()} == {"0000000012"}
    raw = spark.read.schema("CIK string").parquet(os.path.join(out, "trusts", "loan"))
    assert raw.select(F.length("CIK")).distinct().collect()[0][0] == 10


def test_classification_searches_only_the_latest_reports(spark):
    """Texts of other filings are left alone, so reading one of them here fails the query."""
    rows = [line("ABS-EE", "Example Trust A", 21, "2020-03-01", 901), line("ABS-EE", "Example Trust A", 21, "2020-04-01", 902)]
    made_up = inputs(spark, index_file("2020-QTR2.idx", rows), {path(21, 901): TEXT, path(21, 902): TEXT})
    p = Pipeline(spark, made_up)
    unread = F.when(F.col("path") == path(21, 901), F.raise_error(F.lit("an old report was searched")).cast("string"))
    found = D.classify(p.latest_abs, made_up.raw_texts.select("path", unread.otherwise(F.col("text")).alias("text"))).collect()
    assert [(r["accession_number"], r["request_ok"], r["is_cmbs"]) for r in found] == [(acc(902), True, True)]
