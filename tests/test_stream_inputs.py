"""Streams over folders of part files, and index lines that wait for their header."""

import os
import shutil

import pytest

from trustpanel.functions import constants as C
from trustpanel.streaming import jobs as streams
from trustpanel.streaming.state import BatchLog


def test_a_folder_of_part_files_is_read(spark, data_dir, scratch):
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_listing.parquet"))
    source.repartition(3).write.parquet(f"{scratch}/raw_listing.parquet")
    got = streams.stream_landing_monitor(spark, scratch, f"{scratch}/out")
    want = streams.stream_landing_monitor(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/single")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []


def test_lines_before_their_header_count_once(spark, scratch):
    # Made-up index lines in the published column layout.
    line = f"{'ABS-EE':<16}{'A TRUST':<62}{'123':<12}{'2020-01-02':<12}edgar/data/123/0000000001-20-000001.txt"
    batches = [[("f", 10 + 2 * i, line), ("f", 11 + 2 * i, line)] for i in range(3)]
    batches.append([("f", 1, C.INDEX_HEADER_PREFIX), ("f", 2, C.INDEX_SEPARATOR_PREFIX)])
    log = BatchLog(spark, f"{scratch}/state")
    for i, rows in enumerate(batches):
        streams.ingest_index_lines(log, spark.createDataFrame(rows, streams.LINE_SCHEMA), i)
    assert log.read("rows", streams.ROW_SCHEMA).count() == 6


@pytest.mark.parametrize("job, table", [
    (streams.stream_landing_monitor, "raw_listing"), (streams.stream_fetch_health, "fetch_log"),
    (streams.stream_index_rows, "index_lines"), (streams.stream_classification, "index_lines"),
    (streams.stream_failed_filings, "raw_texts"), (streams.stream_loan_panel, "raw_texts")])
def test_files_that_landed_together_share_a_batch(spark, data_dir, scratch, job, table):
    for name in ("index_lines", "raw_listing", "raw_texts", "data_dictionary", "fetch_log"):
        source = os.path.join(data_dir, "sf0.001", f"{name}.parquet")
        if name == table:
            spark.read.parquet(source).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        else:
            shutil.copy(source, scratch)
    assert job(spark, scratch, f"{scratch}/out").count() > 0
    assert [n for n in os.listdir(f"{scratch}/out/checkpoint/commits") if n.isdigit()] == ["0"]


def test_only_a_finished_last_batch_is_read(spark, scratch):
    log = BatchLog(spark, scratch)
    assert log.read_last("n", streams.CIK_SCHEMA).count() == 0
    for i, cik in enumerate(["1", "2", "3"]):
        log.write("n", spark.createDataFrame([(cik,)], streams.CIK_SCHEMA), i)
    os.remove(f"{scratch}/n/batch_id=2/_SUCCESS")
    assert [r["cik"] for r in log.read_last("n", streams.CIK_SCHEMA).collect()] == ["2"]
