"""Readers of the pipeline's input tables.

A table folder holds one Parquet data set per input: ``index_lines`` (lines of
the quarterly form indexes), ``raw_listing`` (the landed-file listing),
``raw_texts`` (the landed files' contents), ``data_dictionary`` and
``fetch_log``. Each is read with an explicit schema so that ids keep their
text form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "index_lines": "source_file string, line_no bigint, line string",
    "raw_listing": "path string, length bigint, modification_time timestamp_ntz",
    "raw_texts": "path string, text string",
    "data_dictionary": "entity string, ordinal int, variable string, data_type string, description string",
    "fetch_log": (
        "attempt_id bigint, requested_at timestamp_ntz, url string, target_path string, "
        "purpose string, status_code int, bytes_received bigint, elapsed_ms int, "
        "logged_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class Inputs:
    """The input tables of one run."""

    index_lines: DataFrame
    raw_listing: DataFrame
    raw_texts: DataFrame
    data_dictionary: DataFrame
    fetch_log: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, with_fetch_log: bool = False) -> "Inputs":
        return cls(
            index_lines=read_table(spark, folder, "index_lines"),
            raw_listing=read_table(spark, folder, "raw_listing"),
            raw_texts=read_table(spark, folder, "raw_texts"),
            data_dictionary=read_table(spark, folder, "data_dictionary"),
            fetch_log=read_table(spark, folder, "fetch_log") if with_fetch_log else None,
        )

    def as_of(self, cutoff) -> "Inputs":
        """The inputs as they stood at `cutoff`: files landed by then, and index
        lines of filings made by then (layout and preamble lines always kept)."""
        at = F.lit(cutoff).cast("timestamp_ntz")
        listing = self.raw_listing.where(F.col("modification_time") <= at)
        texts = self.raw_texts.join(listing.select("path"), "path", "left_semi")
        filed = F.try_to_date(F.substring("line", 91, 10), "yyyy-MM-dd")
        lines = self.index_lines.where(filed.isNull() | (filed <= F.to_date(at)))
        return Inputs(lines, listing, texts, self.data_dictionary, self.fetch_log)

    def released_before(self, cutoff) -> "Inputs":
        """The inputs of a release built at `cutoff` (UTC): files landed before it, their texts,
        and the index files of quarters that had ended."""
        at = F.lit(str(cutoff)).cast("timestamp_ntz")
        listing = self.raw_listing.where(F.col("modification_time") < at)
        texts = self.raw_texts.join(listing.select("path"), "path", "left_semi")
        quarter = lambda part: F.regexp_extract("source_file", r"([0-9]{4})Q([1-4])_form\.idx$", part).try_cast("int")
        ended = F.add_months(F.make_date(quarter(1), quarter(2) * 3, F.lit(1)), 1)
        return Inputs(self.index_lines.where(ended <= at), listing, texts, self.data_dictionary, self.fetch_log)
