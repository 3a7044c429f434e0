import datetime as dt

from trustpanel.functions import columns as X


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_pad_cik_pads_and_never_truncates(spark):
    assert one(spark, X.pad_cik("v"), "1000007") == "0001000007"
    assert one(spark, X.pad_cik("v"), "90000000007") == "90000000007"
    assert one(spark, X.pad_cik("v"), None) is None


def test_accession_from_path_removes_only_the_suffix(spark):
    assert one(spark, X.accession_from_path("v"), "edgar/data/1/0000900000-20-000042.txt") == "0000900000-20-000042"
    assert one(spark, X.accession_from_path("v"), "raw/0000000001/txt.txt") == "txt"


def test_token_boolean_is_exact(spark):
    values = ["True", "true", "T", "1", "False", "false", "F", "0", "TRUE", "Y", "yes", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", X.token_boolean("v").alias("b"))
    got = {r["v"]: r["b"] for r in df.collect()}
    assert [got[v] for v in values] == [True] * 4 + [False] * 4 + [None] * 4


def test_lenient_date_formats_and_impossible_dates(spark):
    cases = {"02-12-2020": dt.date(2020, 2, 12), "2020-2-1": dt.date(2020, 2, 1), "2/1/2020": dt.date(2020, 2, 1),
             "02-30-2020": None, "13-01-2020": None, "2020/02/01": None}
    for text, want in cases.items():
        assert one(spark, X.lenient_date("v"), text) == want, text


def test_amount_bucket_rounds_half_to_even(spark):
    for amount, want in [(1000049.0, 1000000), (1000050.0, 1000000), (1000051.0, 1000100),
                         (1000150.0, 1000200), (250.0, 200)]:
        assert one(spark, X.amount_bucket("v"), amount, "v double") == want


def test_join_codes_skips_blank_and_keeps_order(spark):
    assert one(spark, X.join_codes("v"), ["1", "13"], "v array<string>") == "1,13"
    assert one(spark, X.join_codes("v"), ["13"], "v array<string>") == "13"
    assert one(spark, X.join_codes("v"), ["", " "], "v array<string>") is None
    assert one(spark, X.join_codes("v"), None, "v array<string>") is None


def test_first_keyword_matches_inside_words_in_list_order(spark):
    assert one(spark, X.first_keyword("v"), "Hartford Plaza Trust") == "FORD"
    assert one(spark, X.first_keyword("v"), "Toyota Auto Receivables") == "AUTO"
    assert one(spark, X.first_keyword("v"), "Sample Mortgage Trust") is None
    assert one(spark, X.first_keyword("v"), None) is None


def test_strict_date_fails_on_bad_text(spark):
    import pytest
    assert one(spark, X.strict_date("v"), "2020-03-25") == dt.date(2020, 3, 25)
    with pytest.raises(Exception):
        one(spark, X.strict_date("v"), "2020-13-45")


def test_number_patterns(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "+3", "-4", "1.5", "1e5", ".5", "1,000", "x", "1.0"]], "v string")
    rows = {r["v"]: (r["i"], r["f"]) for r in df.select(
        "v", X.is_int_text("v").alias("i"), X.is_float_text("v").alias("f")).collect()}
    assert rows["12"] == (True, True) and rows["+3"] == (True, True)
    assert rows["1.5"] == (False, True) and rows["1e5"] == (False, True) and rows[".5"] == (False, True)
    assert rows["1,000"] == (False, False) and rows["x"] == (False, False) and rows["1.0"] == (False, True)
