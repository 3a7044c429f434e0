"""Readers of the on-disk layout: quarterly index files, landed filing texts, a CSV dictionary.

They produce the same tables as `trustpanel.sources.tables`, so every job
runs on either. Index files are read whole (one row per file, a quarterly
index is tens of MB) and split into numbered lines; filing texts are read
one file per row with their path; the file listing comes from Spark's binary
file source without reading contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustpanel.sources.snapshots import exists
from trustpanel.sources.tables import SCHEMAS, Inputs

INDEX_GLOB = "*_form.idx"


def _relative(path_col, root_name: str):
    """The path from the folder named `root_name` on ('raw/...', 'full-index/...')."""
    return F.regexp_extract(path_col, rf"(^|/)({root_name}/.*)$", 2)


def read_index_files(spark: SparkSession, folder: str, glob: str = INDEX_GLOB) -> DataFrame:
    """Lines of every quarterly index file under `folder`: (source_file, line_no, line).

    `source_file` is the path from the folder's own name on, e.g.
    'full-index/2020Q1_form.idx'; `line_no` counts from 1; a final newline
    does not make an extra line and carriage returns are dropped.
    """
    name = folder.rstrip("/").split("/")[-1]
    whole = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .text(folder, wholetext=True)
             .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("path")))
    lines = whole.select(_relative(F.col("path"), name).alias("source_file"),
                         F.posexplode(F.split(F.regexp_replace("text", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_raw_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files under a `raw` folder: (path, length, modification_time), contents not read.

    A missing folder is an empty listing. Spark's binary file source skips
    empty files, so an empty file counts as not landed.
    """
    if not exists(spark, folder):
        return spark.createDataFrame([], SCHEMAS["raw_listing"])
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.txt").load(folder))
    return files.select(_relative(F.col("path"), "raw").alias("path"), F.col("length").cast("bigint"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"))


def read_raw_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every landed file under a `raw` folder: (path, text), one file per row."""
    if not exists(spark, folder):
        return spark.createDataFrame([], SCHEMAS["raw_texts"])
    texts = (spark.read.option("pathGlobFilter", "*.txt").option("recursiveFileLookup", True)
             .text(folder, wholetext=True))
    return texts.select(_relative(F.col("_metadata.file_path"), "raw").alias("path"), F.col("value").alias("text"))


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """A data dictionary kept as CSV with a header: entity, ordinal, variable, data_type, description."""
    return spark.read.schema(SCHEMAS["data_dictionary"]).option("header", True).csv(path)


def inputs_from_files(spark: SparkSession, index_folder: str, raw_folder: str, dictionary_csv: str) -> Inputs:
    return Inputs(read_index_files(spark, index_folder), read_raw_listing(spark, raw_folder),
                  read_raw_texts(spark, raw_folder), read_dictionary_csv(spark, dictionary_csv))
