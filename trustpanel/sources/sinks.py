"""Writers of the pipeline's outputs.

Every write goes through Spark's file commit protocol, so a dataset appears
complete (with its _SUCCESS marker) or not at all; readers always pass an
explicit schema so that zero-padded filer ids stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustpanel.operators.index import INDEX_COLUMNS, PUBLISHED_HEADERS

FAILED_HEADERS = {
    **PUBLISHED_HEADERS, "accession_number": "Accession Number", "file_path": "File Path",
    "downloaded": "Downloaded", "prospectus_date": "prospectusDate", "reason": "Reason Failed",
}

FAILED_SCHEMA = (
    "form_type string, company_name string, cik string, date_filed date, file_name string, accession_number string, "
    "file_path string, downloaded boolean, prospectus_date date, reason string, source_file string, line_no bigint")


def output_root(spark: SparkSession) -> str:
    """Default output folder: the shared checkpoint folder, else the warehouse folder."""
    from trustpanel.session import checkpoint_root
    root = checkpoint_root(spark)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def write_index(df: DataFrame, folder: str, name: str) -> None:
    """An index as Parquet (all columns) and as CSV with the published headers."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    csv = df.select(*[F.col(c).alias(h) for c, h in PUBLISHED_HEADERS.items()])
    csv.write.mode("overwrite").option("header", True).csv(f"{folder}/{name}.csv")


def read_index(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def read_saved_index(spark: SparkSession, path: str) -> DataFrame:
    """A saved index, possibly edited, in the form that the gates read.

    The saved position takes the place of the index file and line that a row came from.
    """
    rows = spark.read.schema("form_type string, company_name string, cik string, date_filed date, file_name string, "
                             "accession_number string, position bigint").parquet(path)
    return rows.select(*[F.lit("").alias(c) if c == "source_file" else F.col("position").alias(c) if c == "line_no" else F.col(c)
                         for c in INDEX_COLUMNS])


def write_manifest(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(f"{folder}/{name}.csv")


def published_failed(failed: DataFrame) -> DataFrame:
    """Failed filings with the published headers and the filer id as partition key."""
    cols = [F.col(c).alias(h) for c, h in FAILED_HEADERS.items() if c != "cik"]
    return failed.select(F.col("cik").alias("CIK"), *cols, "source_file", "line_no")


def published_failed_schema() -> T.StructType:
    types = {f.name: f.dataType for f in T.StructType.fromDDL(FAILED_SCHEMA)}
    published = [T.StructField(h, types[c]) for c, h in FAILED_HEADERS.items() if c != "cik"]
    return T.StructType([T.StructField("CIK", T.StringType()), *published,
                         T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())])
