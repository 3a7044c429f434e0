"""Small made-up inputs for tests: index files, filing texts, listings and a dictionary.

All names, ids and values here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from trustpanel.sources.tables import SCHEMAS, Inputs

PREAMBLE = [
    "Description:           Quarterly list of filings, made up for tests",
    "",
    "Form Type   Company Name                                                  CIK         Date Filed  File Name",
    "-" * 120,
]

DICTIONARY = [
    ("loan", ["CIK:string", "trustName:string", "prospectusDate:datetime", "formType:string", "dateFiled:datetime",
              "accessionNumber:string", "loanID:string", "assetNumber:string",
              "reportingPeriodBeginningDate:datetime", "reportingPeriodEndDate:datetime",
              "originalLoanAmount:float", "NumberProperties:int", "NumberPropertiesSecuritization:int",
              "testIndicator:boolean", "reportPeriodEndActualBalanceAmount:float", "paymentStatusLoanCode:string",
              "workoutStrategyCode:string", "modificationCode:string", "servicerWatchlistCode:category"]),
    ("property", ["CIK:string", "trustName:string", "prospectusDate:datetime", "formType:string",
                  "dateFiled:datetime", "accessionNumber:string", "loanID:string", "propertyID:string",
                  "assetNumber:string", "propertyName:string", "propertyTypeCode:string", "yearBuiltNumber:int"]),
]


def index_line(form: str, name: str, cik: str, date: str, file_name: str) -> str:
    return f"{form:<16}{name:<62}{cik:<12}{date:<12}{file_name}"


def index_file(source: str, rows: list[str], start: int = 1, preamble=PREAMBLE) -> list[tuple]:
    lines = list(preamble) + rows
    return [(source, start + i, line) for i, line in enumerate(lines)]


def asset(number: str | None = "1", begin="01-01-2020", end="01-31-2020", amount="1000000.00",
          props: list[dict] | None = None, extra: str = "", **fields) -> str:
    parts = []
    if number is not None:
        parts.append(f"<assetNumber>{number}</assetNumber>")
    parts.append(f"<reportingPeriodBeginningDate>{begin}</reportingPeriodBeginningDate>")
    parts.append(f"<reportingPeriodEndDate>{end}</reportingPeriodEndDate>")
    if amount is not None:
        parts.append(f"<originalLoanAmount>{amount}</originalLoanAmount>")
    for k, v in fields.items():
        for one in (v if isinstance(v, list) else [v]):
            parts.append(f"<{k}>{one}</{k}>")
    for p in (props if props is not None else [{"propertyName": "Example Plaza"}]):
        inner = "".join(f"<{k}>{v}</{k}>" for k, v in p.items())
        parts.append(f"<property>{inner}</property>")
    return "<assets>" + "".join(parts) + extra + "</assets>"


def filing_text(assets: list[str], block: str | None = None) -> str:
    body = block if block is not None else (
        '<assetData xmlns="urn:example:assets">' + "".join(assets) + "</assetData>")
    return "<SUBMISSION>\n<TYPE>ABS-EE\n<XML>\n" + body + "\n</XML>\n<TYPE>EX-103\nmade-up exhibit\n"


def inputs(spark: SparkSession, lines: list[tuple], texts: dict[str, str],
           landed_at: dt.datetime = dt.datetime(2021, 1, 1)) -> Inputs:
    dict_rows = []
    for entity, specs in DICTIONARY:
        for i, spec in enumerate(specs, 1):
            v, t = spec.split(":")
            dict_rows.append((entity, i, v, t, v))
    listing = [(p, len(t.encode()), landed_at) for p, t in texts.items()]
    return Inputs(
        index_lines=spark.createDataFrame(lines, SCHEMAS["index_lines"]),
        raw_listing=spark.createDataFrame(listing, SCHEMAS["raw_listing"]),
        raw_texts=spark.createDataFrame(list(texts.items()), SCHEMAS["raw_texts"]),
        data_dictionary=spark.createDataFrame(dict_rows, SCHEMAS["data_dictionary"]),
    )
