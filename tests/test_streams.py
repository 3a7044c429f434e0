"""Streaming jobs over inputs split into several files, with a restart in between."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of_spark
from trustpanel.plans import jobs
from trustpanel.streaming import jobs as streams

TABLES = ("index_lines", "raw_listing", "raw_texts", "data_dictionary", "fetch_log")


def copy_tables(src: str, dst: str, skip=()) -> None:
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        if t not in skip:
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))


def write_parts(table, dst: str, name: str, parts: int, first: int = 0) -> None:
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(first, parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(dst, f"{name}-{i}.parquet"))


@pytest.fixture(autouse=True)
def one_file_batches(monkeypatch):
    """Each file is a micro-batch of its own, so that results build up over several."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_loan_panel_stream_in_landing_order_with_restart(spark, source, scratch):
    tables = os.path.join(scratch, "tables")
    copy_tables(source, tables, skip=("raw_texts",))
    texts = pq.read_table(os.path.join(source, "raw_texts.parquet"))
    listing = pq.read_table(os.path.join(source, "raw_listing.parquet")).to_pandas()
    order = listing.sort_values("modification_time")["path"].tolist()
    frame = texts.to_pandas().set_index("path").loc[order].reset_index()
    import pyarrow as pa
    ordered = pa.Table.from_pandas(frame, preserve_index=False)
    out = os.path.join(scratch, "out")
    n = ordered.num_rows
    pq.write_table(ordered.slice(0, n // 3), os.path.join(tables, "raw_texts-0.parquet"))
    first = streams.stream_loan_panel(spark, tables, out)
    assert first.count() <= n * 50
    pq.write_table(ordered.slice(n // 3, n // 3), os.path.join(tables, "raw_texts-1.parquet"))
    pq.write_table(ordered.slice(2 * (n // 3), n - 2 * (n // 3)), os.path.join(tables, "raw_texts-2.parquet"))
    final = streams.stream_loan_panel(spark, tables, out)
    pq.write_table(ordered, os.path.join(scratch, "whole.parquet"))
    whole = os.path.join(scratch, "whole")
    copy_tables(source, whole)
    batch = jobs.build_loan_panel(spark, whole)
    assert rows_of_spark(final, batch.columns) == rows_of_spark(batch, batch.columns)
    failed = streams.stream_failed_filings(spark, tables, os.path.join(scratch, "failed"))
    want = jobs.failed_filings(spark, whole).select(*failed.columns)
    assert rows_of_spark(failed, failed.columns) == rows_of_spark(want, failed.columns)


def test_index_stream_in_any_order(spark, source, scratch):
    tables = os.path.join(scratch, "tables")
    copy_tables(source, tables, skip=("index_lines",))
    lines = pq.read_table(os.path.join(source, "index_lines.parquet")).to_pandas()
    shuffled = lines.sample(frac=1.0, random_state=7)
    is_preamble = shuffled["line"].str.startswith("Form Type") | shuffled["line"].str.startswith("---")
    # Layout lines go first; data lines follow in a shuffled order over three files.
    import pyarrow as pa
    import pandas as pd
    ordered = pa.Table.from_pandas(pd.concat([shuffled[is_preamble], shuffled[~is_preamble]]), preserve_index=False)
    write_parts(ordered, tables, "index_lines", 3)
    got = streams.stream_index_rows(spark, tables, os.path.join(scratch, "out"))
    want = jobs.build_abs_index(spark, source).drop("position")
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_classification_stream_with_texts_first(spark, source, scratch):
    tables = os.path.join(scratch, "tables")
    copy_tables(source, tables, skip=("index_lines", "raw_texts"))
    write_parts(pq.read_table(os.path.join(source, "raw_texts.parquet")), tables, "raw_texts", 2)
    write_parts(pq.read_table(os.path.join(source, "index_lines.parquet")), tables, "index_lines", 1)
    got = streams.stream_classification(spark, tables, os.path.join(scratch, "out"))
    want = jobs.cmbs_classification(spark, source)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_monitors_count_every_row_once(spark, source, scratch):
    from trustpanel.operators import fetchlog as FL
    from trustpanel.sources.tables import read_table
    tables = os.path.join(scratch, "tables")
    copy_tables(source, tables, skip=("fetch_log", "raw_listing"))
    log = pq.read_table(os.path.join(source, "fetch_log.parquet"))
    write_parts(log, tables, "fetch_log", 3)
    pq.write_table(log.slice(0, 20), os.path.join(tables, "fetch_log-copy.parquet"))
    write_parts(pq.read_table(os.path.join(source, "raw_listing.parquet")), tables, "raw_listing", 2)
    health = streams.stream_fetch_health(spark, tables, os.path.join(scratch, "health"))
    want = FL.hourly_health(FL.attempts(read_table(spark, source, "fetch_log")))
    assert rows_of_spark(health, want.columns) == rows_of_spark(want, want.columns)
    days = streams.stream_landing_monitor(spark, tables, os.path.join(scratch, "days"))
    want = streams.landing_monitor(read_table(spark, source, "raw_listing"))
    assert rows_of_spark(days, want.columns) == rows_of_spark(want, want.columns)
