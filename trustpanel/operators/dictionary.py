"""The data dictionary: ordered, typed output columns of the loan and property panels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C


@dataclass(frozen=True)
class Dictionary:
    """(variable, data_type) pairs per entity, in ordinal order."""

    loan: tuple[tuple[str, str], ...]
    property: tuple[tuple[str, str], ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Dictionary":
        # The dictionary is a fixed, small table: it is the one input brought to the driver.
        rows = (table.select("entity", "ordinal", "variable", "data_type").distinct()
                .orderBy("entity", "ordinal").collect())
        loan = tuple((r["variable"], r["data_type"]) for r in rows if r["entity"] == "loan")
        prop = tuple((r["variable"], r["data_type"]) for r in rows if r["entity"] == "property")
        return cls(loan, prop)

    def names(self, entity: str) -> list[str]:
        return [v for v, _ in getattr(self, entity)]


def spark_type(data_type: str) -> str:
    return C.DICTIONARY_TYPES.get(data_type, "string")


_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(),
                "boolean": T.BooleanType(), "date": T.DateType()}


def panel_schema(d: Dictionary, entity: str) -> T.StructType:
    """Output schema of the loan or property panel: dictionary order, provenance as text and dates."""
    provenance = {**dict.fromkeys((*C.PROPERTY_PROVENANCE, "assetNumber"), "string"),
                  "prospectusDate": "date", "dateFiled": "date"}
    return T.StructType([
        T.StructField(v, _SPARK_TYPES[provenance.get(v) or ("string" if v in C.CODE_FIELDS else spark_type(t))])
        for v, t in getattr(d, entity)])


def cast_value(c: Column, data_type: str) -> Column:
    """Type a trimmed text value by its dictionary type; unknown types stay text."""
    if data_type == "float":
        return c.try_cast("double")
    if data_type == "int":
        return c.try_cast("bigint")
    if data_type == "boolean":
        return X.token_boolean(c)
    if data_type == "datetime":
        return X.lenient_date(c)
    return c


def number_or_null(c: Column, data_type: str) -> Column:
    """`cast_value`, but only text in a number's usual form counts as one ('1d' does not)."""
    test = {"float": X.is_float_text, "int": X.is_int_text}.get(data_type)
    value = cast_value(c, data_type)
    return F.when(test(c), value) if test else value


def dictionary_schema(table: DataFrame) -> DataFrame:
    known = F.col("data_type").isin(*C.DICTIONARY_TYPES)
    mapping = F.create_map(*[x for k, v in C.DICTIONARY_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return table.select(
        "entity", F.col("ordinal").alias("position"), "variable", "data_type",
        F.when(known, mapping[F.col("data_type")]).otherwise(F.lit("string")).alias("spark_type"),
        known.alias("cast"))
