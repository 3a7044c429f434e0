"""Column expressions shared by the jobs. All are native Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trustpanel.functions import constants as C

INT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Strip surrounding spaces and tabs."""
    return F.regexp_replace(col(c), r"^[ \t]+|[ \t]+$", "")


def is_blank(c: str | Column) -> Column:
    """True for null or white-space-only text."""
    c = col(c)
    return c.isNull() | (F.regexp_replace(c, r"\s+", "") == "")


def pad_cik(c: str | Column) -> Column:
    """Left-pad a filer id with zeros to ten characters, never truncating."""
    c = col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(C.CIK_WIDTH)), "0")


def accession_from_path(c: str | Column) -> Column:
    """Last '/'-separated segment of a path without a final '.txt'."""
    return F.regexp_replace(F.substring_index(col(c), "/", -1), r"\.txt$", "")


def raw_path(cik: str | Column, accession: str | Column) -> Column:
    """Where a filing's text lands: raw/{cik}/{accession}.txt."""
    return F.concat(F.lit("raw/"), col(cik), F.lit("/"), col(accession), F.lit(".txt"))


def cik_from_raw_path(c: str | Column) -> Column:
    """The path segment after 'raw/'."""
    return F.regexp_extract(col(c), r"(^|/)raw/([^/]*)/", 2)


def strict_date(c: str | Column, what: str = "date") -> Column:
    """yyyy-MM-dd date; a non-null value that does not parse fails the query."""
    c = col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)).cast("date"),
    ).otherwise(parsed)


def lenient_date(c: str | Column, formats: Iterable[str] = C.DATE_FORMATS) -> Column:
    """First format that parses the value, else null (impossible dates too)."""
    c = col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def token_boolean(c: str | Column) -> Column:
    """Exact boolean tokens; anything else is null."""
    c = col(c)
    return F.when(c.isin(*C.TRUE_TOKENS), F.lit(True)).when(
        c.isin(*C.FALSE_TOKENS), F.lit(False)
    )


def amount_bucket(c: str | Column) -> Column:
    """Round to the nearest 100, halves to even; null for an amount beyond 64 bits."""
    return F.bround(col(c), -2).try_cast("bigint")


def loan_id(cik: str | Column, asset_number: str | Column) -> Column:
    return F.concat(col(cik), F.lit("-"), col(asset_number))


def join_codes(c: str | Column) -> Column:
    """Comma-join the non-blank elements of an array of codes; null if none."""
    joined = F.array_join(F.filter(col(c), lambda x: ~is_blank(x)), ",")
    return F.when(joined != "", joined)


def filer_label(name: str | Column, cik: str | Column) -> Column:
    return F.concat(col(name), F.lit(" (CIK "), col(cik), F.lit(")"))


def is_int_text(c: str | Column) -> Column:
    return col(c).rlike(INT_PATTERN)


def is_float_text(c: str | Column) -> Column:
    return col(c).rlike(FLOAT_PATTERN)


def first_keyword(name: str | Column, keywords: Iterable[str] = C.AUTO_KEYWORDS) -> Column:
    """First keyword contained in the upper-cased name, else null."""
    up = F.upper(col(name))
    out = None
    for kw in keywords:
        out = (F.when(up.contains(kw), F.lit(kw)) if out is None
               else out.when(up.contains(kw), F.lit(kw)))
    return out


def filing_order(date: str = "date_filed", source: str = "source_file", line: str = "line_no") -> Column:
    """Order of a filing: date filed, then index file and line."""
    return F.struct(F.col(date).alias("d"), F.col(source).alias("f"), F.col(line).alias("l"))

