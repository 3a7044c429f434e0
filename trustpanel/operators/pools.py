"""Panels of a trust's whole pool: loans secured by several properties included.

Some deals list a loan as entries '3-001', '3-002', each with the loan's data and one
property. Entries with the same base number are one loan; the loan's own entry ('3') beats
them where both exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C
from trustpanel.operators import assets as A
from trustpanel.operators import quality as Q
from trustpanel.operators.dictionary import Dictionary, number_or_null
from trustpanel.operators.ordering import last_by

FILING = ["cik", "accession_number"]


def base_number(number: str) -> Column:
    """An asset number before its first '.' or '-', or all of it if nothing stands there."""
    head = F.regexp_extract(number, r"^[^.\-]+", 0)
    return F.when(head == "", F.col(number)).otherwise(head)


def pool_assets(parsed: A.ParsedFilings) -> DataFrame:
    """Numbered assets with a property, of filings that did not fail; assetNumber becomes the base."""
    rows = parsed.records().where(F.col("reason").isNull() & F.col("assetNumber").isNotNull() & F.col("asset")["property"].isNotNull())
    return rows.withColumnRenamed("assetNumber", "own_number").withColumn("assetNumber", base_number("own_number"))


def pool_loan_rows(parsed: A.ParsedFilings, assets: DataFrame) -> DataFrame:
    """Every loan entry as a typed loan row under its base number; values that are no numbers are null."""
    filings = parsed.eligible.select(*FILING, "form_type", "date_filed", "prospectus_date", "trust_name", "source_file", "line_no")
    base = assets.where("is_loan").join(filings, FILING).withColumn("_loan_id", X.loan_id("cik", "assetNumber"))
    whole = F.col("own_number") == F.col("assetNumber")
    return parsed.loan_rows(base.withColumn("whole", whole), keep=("whole",))


def pool_order() -> Column:
    """Order of a loan's entries: filing, then its own entry after split ones, then place."""
    return F.struct("dateFiled", "source_file", "line_no", "whole", "asset_pos")


def pool_loans(rows: DataFrame) -> DataFrame:
    """Loan rows after superseded entries and inconsistent amounts are removed."""
    winners = Q.supersede(rows, pool_order())
    return Q.consistent_rows(winners, Q.modal_amounts(winners))


def pool_properties(loans: DataFrame, assets: DataFrame, d: Dictionary) -> DataFrame:
    """Every property of each pool loan row, in document order.

    The properties are those of the filing's split entries of the loan, if it has any (the
    last entry where a number repeats), else those of the row's own asset.
    """
    key = [*FILING, "assetNumber"]
    held = assets.select(*key, "own_number", "asset_pos", F.col("asset")["property"].alias("property"))
    order = F.col("asset_pos")
    split = last_by(held.where("own_number <> assetNumber"), [*key, "own_number"], order, ["asset_pos", "property"])
    rows = loans.select("source_file", "line_no", F.col("asset_pos").alias("row_pos"), F.col("CIK").alias("cik"), F.col("_key_acc").alias("accession_number"),
                        "assetNumber", *[F.col(c).alias(f"loan_{c}") for c in (*C.LOAN_PROVENANCE, Q.BEGIN, Q.END)])
    of_splits = rows.join(split, key)
    alone = rows.join(split.select(*key).distinct(), key, "left_anti")
    of_own = alone.join(held, [*FILING, "assetNumber"]).where("asset_pos = row_pos").select(*of_splits.columns)
    each = of_splits.unionByName(of_own).select("*", F.size("property").alias("count"), F.posexplode("property").alias("pos", "element")).drop("property")
    # The properties of one loan in one filing.
    place = F.row_number().over(Window.partitionBy("source_file", "line_no", "row_pos").orderBy("asset_pos", "pos"))
    number = F.when(F.col("count") > 1, F.format_string("%s-%s-%03d", "cik", "own_number", F.col("pos") + 1)).otherwise(X.loan_id("cik", "own_number"))
    own = {**{c: F.col(f"loan_{c}") for c in C.LOAN_PROVENANCE}, "propertyID": number, "assetNumber": F.col("assetNumber")}
    columns = [(own[v] if v in own else number_or_null(A.source_text(F.col("element")[v]), t)).alias(v) for v, t in d.property]
    return each.select(*columns, F.col(f"loan_{Q.BEGIN}").alias(Q.BEGIN), F.col(f"loan_{Q.END}").alias(Q.END), place.alias("place"))
