"""Streaming jobs: the inputs read as unbounded streams of files.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point. A micro-batch
takes all files that have landed since the last one, up to `BATCH_BYTES`. The
(spark, tables) functions run the stream over what is available now, wait for
it to finish and return the job's current result.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C
from trustpanel.operators import assets as A
from trustpanel.operators import deals as D
from trustpanel.operators import fetchlog as FL
from trustpanel.operators import index as I
from trustpanel.operators.dictionary import Dictionary, panel_schema
from trustpanel.plans import build as B
from trustpanel.plans.pipeline import Pipeline
from trustpanel.session import materialize
from trustpanel.sources import sinks as S
from trustpanel.sources.tables import SCHEMAS, Inputs, read_table
from trustpanel.streaming.state import BatchLog

ROW_SCHEMA = T.StructType([
    T.StructField("form_type", T.StringType()), T.StructField("company_name", T.StringType()),
    T.StructField("cik", T.StringType()), T.StructField("date_filed", T.DateType()),
    T.StructField("file_name", T.StringType()), T.StructField("accession_number", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())])
LINE_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])
LAYOUT_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                              T.StructField("header_line", T.LongType()),
                              T.StructField("separator_line", T.LongType())])
FLAG_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("nonempty", T.BooleanType()),
                            T.StructField("has_marker", T.BooleanType())])
CIK_SCHEMA = T.StructType([T.StructField("cik", T.StringType())])


# A micro-batch has a fixed cost, whatever it holds, so many small files are taken together.
# A backlog beyond this size is worked off in several batches, each kept once it is done.
BATCH_BYTES = 16 << 30


def stream_of(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table read as a stream of its Parquet files: files named after the table in the
    folder, or the part files of folders named after it."""
    return (spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
            .option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{tables}/{name}*.parquet"))


def _folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    return f"{S.output_root(spark)}/trustpanel/{job}-{uuid.uuid4().hex[:12]}"


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------- aggregations with native state


def landing_monitor(listing: DataFrame) -> DataFrame:
    return listing.groupBy(F.to_date("modification_time").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("length") == 0).alias("empty_files"),
        F.sum("length").alias("bytes"))


def stream_landing_monitor(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Landed files per day: files, empty files and bytes, over the listing read as a stream."""
    out = _folder(spark, output_dir, "landing-monitor")
    log = BatchLog(spark, f"{out}/result")
    agg = landing_monitor(stream_of(spark, tables, "raw_listing"))
    _run(agg.writeStream.outputMode("complete").foreachBatch(lambda df, bid: log.write("days", df, bid)),
         f"{out}/checkpoint")
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("files", T.LongType()),
                           T.StructField("empty_files", T.LongType()), T.StructField("bytes", T.LongType())])
    return log.read_last("days", schema)


def stream_fetch_health(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Hourly requests and bytes by purpose and outcome, each attempt counted once.

    Duplicates are dropped with the attempt ids kept in the stream's state, and
    no watermark is set, so rows logged hours late still count.
    """
    out = _folder(spark, output_dir, "fetch-health")
    log = BatchLog(spark, f"{out}/result")
    agg = FL.hourly_health(stream_of(spark, tables, "fetch_log").dropDuplicates(["attempt_id"]))
    _run(agg.writeStream.outputMode("complete").foreachBatch(lambda df, bid: log.write("hours", df, bid)),
         f"{out}/checkpoint")
    schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                           T.StructField("purpose", T.StringType()), T.StructField("outcome", T.StringType()),
                           T.StructField("requests", T.LongType()), T.StructField("bytes", T.LongType())])
    return log.read_last("hours", schema)


# ---------------------------------------------------------------- index lines


def ingest_index_lines(log: BatchLog, lines: DataFrame, batch_id: int) -> DataFrame:
    """Typed index rows recognised in this batch; lines of files whose layout is not known yet wait.

    A file's data lines are those after its first separator once a header line
    before it has arrived. Layout lines, waiting lines and recognised rows are
    recorded per batch.
    """
    is_layout = (F.col("line").startswith(C.INDEX_HEADER_PREFIX)
                 | F.col("line").startswith(C.INDEX_SEPARATOR_PREFIX))
    log.write("layout", lines.where(is_layout).groupBy("source_file").agg(
        F.min(F.when(F.col("line").startswith(C.INDEX_HEADER_PREFIX), F.col("line_no"))).alias("header_line"),
        F.min(F.when(F.col("line").startswith(C.INDEX_SEPARATOR_PREFIX), F.col("line_no"))).alias(
            "separator_line")), batch_id)
    layout = (log.read("layout", LAYOUT_SCHEMA, batch_id).groupBy("source_file")
              .agg(F.min("header_line").alias("h"), F.min("separator_line").alias("s"))
              .where(F.col("h") < F.col("s")).select("source_file", "s"))
    # Each batch writes all lines that still wait, so only the last one's count. None of them
    # is among the rows yet: a file's lines stop waiting together.
    waiting = log.read("waiting", LINE_SCHEMA, batch_id - 1).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
    candidates = materialize(lines.unionByName(waiting).join(F.broadcast(layout), "source_file", "left"))
    data = candidates.where(F.col("s").isNotNull() & (F.col("line_no") > F.col("s"))
                            & (F.trim(F.regexp_replace("line", r"\s", " ")) != ""))
    rows = I.split_fields(data.select("source_file", "line_no", "line"))
    log.write("rows", rows, batch_id)
    log.write("waiting", candidates.where(F.col("s").isNull()).select("source_file", "line_no", "line"), batch_id)
    return log.read("rows", ROW_SCHEMA, batch_id).where(F.col("batch_id") == batch_id).drop("batch_id")


def stream_index_rows(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """The asset-report index, maintained as index lines arrive in any order and batching."""
    out = _folder(spark, output_dir, "index-stream")
    log = BatchLog(spark, f"{out}/state")
    lines = stream_of(spark, tables, "index_lines")
    _run(lines.writeStream.foreachBatch(lambda df, bid: ingest_index_lines(log, df, bid)), f"{out}/checkpoint")
    return I.abs_rows(log.read("rows", ROW_SCHEMA).drop("batch_id"))


# ---------------------------------------------------------------- classification


def _classify_batch(log: BatchLog, batch: DataFrame, batch_id: int, keywords=C.AUTO_KEYWORDS,
                    markers=C.CMBS_MARKERS) -> None:
    # One scan of the batch; afterwards only its lines and the texts' flags are read.
    batch = materialize(D.marker_flags(batch, markers, keep=["source_file", "line_no", "line"]))
    lines = batch.where(F.col("line").isNotNull()).select("source_file", "line_no", "line")
    texts = batch.where(F.col("path").isNotNull()).select("path", "nonempty", "has_marker")
    new_rows = ingest_index_lines(log, lines, batch_id)
    log.write("flags", texts, batch_id)
    touched = (D.without_auto_names(I.abs_rows(new_rows), keywords).select("cik")
               .unionByName(texts.select(X.cik_from_raw_path("path").alias("cik"))).distinct())
    touched = materialize(touched.where(F.col("cik").isNotNull()))
    log.write("touched", touched, batch_id)
    rows = D.without_auto_names(I.abs_rows(log.read("rows", ROW_SCHEMA, batch_id).drop("batch_id")), keywords)
    latest = D.latest_filing(rows.join(touched, "cik", "left_semi"))
    flags = log.read("flags", FLAG_SCHEMA, batch_id).drop("batch_id")
    log.write("classes", D.classify(latest, None, markers, flags), batch_id)


CLASS_SCHEMA = T.StructType([T.StructField("cik", T.StringType()), T.StructField("company_name", T.StringType()),
                             T.StructField("accession_number", T.StringType()),
                             T.StructField("request_ok", T.BooleanType()), T.StructField("is_cmbs", T.BooleanType())])


def stream_classification(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Each filer's CMBS flag, recomputed whenever a later filing or its text arrives."""
    out = _folder(spark, output_dir, "classification-stream")
    log = BatchLog(spark, f"{out}/state")
    lines = stream_of(spark, tables, "index_lines").select(
        "source_file", "line_no", "line", F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("text"))
    texts = stream_of(spark, tables, "raw_texts").select(
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("line"), "path", "text")
    both = lines.unionByName(texts)
    _run(both.writeStream.foreachBatch(lambda df, bid: _classify_batch(log, df, bid)), f"{out}/checkpoint")
    return log.latest("classes", CLASS_SCHEMA, "cik", "touched")


# ---------------------------------------------------------------- parsed filings and panels


def _panel_batch(log: BatchLog, texts: DataFrame, batch_id: int, index: Pipeline) -> None:
    """Parse the texts that landed in this batch, then rebuild the trusts whose inputs changed."""
    spark = texts.sparkSession
    log.write("parsed", A.parse_texts(texts, index.dictionary), batch_id)
    # The texts themselves are not kept: one more scan gives all else that is needed of them.
    seen = materialize(D.marker_flags(texts, keep=[F.octet_length("text").cast("bigint").alias("length")]))
    log.write("flags", seen.drop("length"), batch_id)
    log.write("landed", seen.select("path", "length", F.lit(None).cast("timestamp_ntz").alias("modification_time")), batch_id)
    parsed_schema = spark.read.parquet(f"{log.folder}/parsed/batch_id={batch_id}").schema
    landed = log.read("landed", T.StructType.fromDDL(SCHEMAS["raw_listing"]), batch_id).drop("batch_id")
    inputs = dataclasses.replace(index.inputs, raw_listing=landed)
    p = Pipeline(spark, inputs, index_rows=index.index_rows,
                 text_flags=log.read("flags", FLAG_SCHEMA, batch_id).drop("batch_id"),
                 parsed_paths=log.read("parsed", parsed_schema, batch_id).drop("batch_id"))
    fp = materialize(B.fingerprints(p))
    fp_schema = T.StructType([T.StructField("cik", T.StringType()), T.StructField("n", T.LongType()),
                              T.StructField("digest", T.StringType())])
    previous = log.latest("fingerprints", fp_schema, "cik", "touched", batch_id - 1)
    changed = (fp.alias("n").join(previous.alias("o"), "cik", "full")
               .where(~F.col("n.digest").eqNullSafe(F.col("o.digest"))).select("cik"))
    touched = materialize(changed)
    log.write("fingerprints", fp.join(touched, "cik", "left_semi"), batch_id)
    scoped = B.for_trusts(p, touched)
    log.write("loan", scoped.loan_panel, batch_id)
    log.write("failed", scoped.failed.select("cik", "accession_number", "source_file", "line_no", "reason"),
              batch_id)
    log.write("touched", touched, batch_id)


def _panel_stream(spark: SparkSession, tables: str, output_dir: str | None, job: str) -> tuple[BatchLog, Dictionary]:
    out = _folder(spark, output_dir, job)
    log = BatchLog(spark, f"{out}/state")
    # The index rows are parsed once, by the first batch, and serve all of them.
    index = Pipeline(spark, Inputs(read_table(spark, tables, "index_lines"), None, None,
                                   read_table(spark, tables, "data_dictionary")))
    texts = stream_of(spark, tables, "raw_texts")
    _run(texts.writeStream.foreachBatch(lambda df, bid: _panel_batch(log, df, bid, index)), f"{out}/checkpoint")
    return log, index.dictionary


def _current(log: BatchLog, name: str, schema: T.StructType) -> DataFrame:
    """Rows of each trust from the last batch that rebuilt it."""
    ver = log.read("touched", CIK_SCHEMA)
    last = ver.groupBy("cik").agg(F.max("batch_id").alias("batch_id"))
    key = "CIK" if "CIK" in schema.fieldNames() else "cik"
    rows = log.read(name, schema)
    return rows.join(last.withColumnRenamed("cik", key), [key, "batch_id"], "left_semi").drop("batch_id")


FAILED_STREAM_SCHEMA = T.StructType([
    T.StructField("cik", T.StringType()), T.StructField("accession_number", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType())])


def stream_failed_filings(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Failed filings as texts land; each trust's failures are replaced when its inputs change."""
    log, _ = _panel_stream(spark, tables, output_dir, "failed-stream")
    return _current(log, "failed", FAILED_STREAM_SCHEMA)


def stream_loan_panel(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """The loan panel maintained as texts land; failed filings are emitted by the same batches."""
    log, dictionary = _panel_stream(spark, tables, output_dir, "panel-stream")
    return _current(log, "loan", panel_schema(dictionary, "loan"))
