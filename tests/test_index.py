import datetime as dt

import pytest

from tests.builders import PREAMBLE, index_file, index_line
from trustpanel.operators import index as I
from trustpanel.sources.tables import SCHEMAS


def lines_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["index_lines"])


def test_fixed_width_fields_are_cut_trimmed_and_typed(spark):
    rows = index_file("full-index/2020Q1_form.idx", [
        index_line("ABS-EE/A", "SAMPLE MORTGAGE TRUST 7", "1000007", "2020-03-25",
                   "edgar/data/1000007/0000900000-20-000042.txt"),
        "   ",
        index_line("8-K", "NA", "90000000007", "2020-03-26", "edgar/data/90000000007/0000900000-20-000043.txt"),
    ])
    got = I.index_rows(spark, lines_df(spark, rows)).orderBy("line_no").collect()
    assert len(got) == 2
    first, second = got
    assert first["form_type"] == "ABS-EE/A" and first["company_name"] == "SAMPLE MORTGAGE TRUST 7"
    assert first["cik"] == "0001000007" and first["date_filed"] == dt.date(2020, 3, 25)
    assert first["accession_number"] == "0000900000-20-000042"
    assert second["company_name"] == "NA" and second["cik"] == "90000000007"


def test_repeated_lines_stay_and_lines_before_the_separator_are_not_data(spark):
    line = index_line("ABS-EE", "T", "1", "2020-01-02", "edgar/data/1/0000900000-20-000001.txt")
    rows = index_file("full-index/2020Q1_form.idx", [line, line])
    assert I.index_rows(spark, lines_df(spark, rows)).count() == 2


@pytest.mark.parametrize("preamble", [PREAMBLE[:2] + PREAMBLE[3:], PREAMBLE[:3], PREAMBLE[:2] + PREAMBLE[3:] + PREAMBLE[2:3]])
def test_missing_or_misplaced_header_fails(spark, preamble):
    rows = index_file("full-index/2020Q1_form.idx", [
        index_line("ABS-EE", "T", "1", "2020-01-02", "edgar/data/1/0000900000-20-000001.txt")], preamble=preamble)
    with pytest.raises(I.InvalidIndexFile):
        I.index_rows(spark, lines_df(spark, rows))
    check = I.index_file_check(lines_df(spark, rows)).first()
    assert check["valid"] is False and check["data_lines"] == 0


def test_unparseable_date_fails(spark):
    rows = index_file("full-index/2020Q1_form.idx", [
        index_line("ABS-EE", "T", "1", "2020-02-31", "edgar/data/1/0000900000-20-000001.txt")])
    with pytest.raises(Exception):
        I.index_rows(spark, lines_df(spark, rows)).collect()


def test_file_check_counts(spark):
    rows = index_file("full-index/2020Q1_form.idx", [
        index_line("ABS-EE", "T", "1", "2020-01-02", "edgar/data/1/0000900000-20-000001.txt"), "", "  "])
    c = I.index_file_check(lines_df(spark, rows)).first()
    assert (c["header_line"], c["separator_line"], c["valid"], c["data_lines"], c["blank_lines"]) == (3, 4, True, 1, 2)


def test_calendar_and_pending_quarters(spark):
    assert I.quarter_calendar(spark, "2016-11-23", "2026-04-08").count() == 38
    assert I.quarter_calendar(spark, "2016-11-23", "2016-12-01").count() == 0
    rows = index_file("full-index/2017Q1_form.idx", [])
    pending = I.pending_quarters(spark, lines_df(spark, rows), "2016-11-23", "2017-07-01").orderBy("year", "quarter")
    got = [(r["year"], r["quarter"], r["target_path"]) for r in pending.collect()]
    assert got == [(2016, 4, "full-index/2016Q4_form.idx"), (2017, 2, "full-index/2017Q2_form.idx")]


def test_anomalies(spark):
    line = index_line("ABS-EE", "T", "1", "2020-01-02", "edgar/data/1/0000900000-20-000001.txt")
    rows = index_file("full-index/2020Q1_form.idx", [
        line, line + "   ", "", index_line("ABS-EE", "", "90000000007", "2020-01-02", "x.txt")])
    got = sorted((r["line_no"], r["issue"]) for r in I.anomalies(spark, lines_df(spark, rows)).collect())
    assert got == [(5, "repeated"), (6, "repeated"), (7, "blank"), (8, "long_cik"), (8, "null_field")]
