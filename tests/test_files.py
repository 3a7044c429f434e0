"""Round trips from the tables to the on-disk layout and back through the file readers."""

import os

import pyarrow.parquet as pq

from tests.compare import rows_of_spark
from trustpanel.plans.pipeline import Pipeline
from trustpanel.sources import files
from trustpanel.sources.tables import Inputs


def write_layout(source: str, root: str) -> None:
    lines = pq.read_table(os.path.join(source, "index_lines.parquet")).to_pandas()
    for name, group in lines.sort_values(["source_file", "line_no"]).groupby("source_file"):
        path = os.path.join(root, "full-index", name.split("/")[-1])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(group["line"]) + "\n")
    texts = pq.read_table(os.path.join(source, "raw_texts.parquet")).to_pandas()
    for path, text in zip(texts["path"], texts["text"]):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    dictionary = pq.read_table(os.path.join(source, "data_dictionary.parquet")).to_pandas()
    dictionary.to_csv(os.path.join(root, "dictionary.csv"), index=False)


def test_files_give_the_same_index_and_panel(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    write_layout(source, scratch)
    read = files.inputs_from_files(spark, os.path.join(scratch, "full-index"), os.path.join(scratch, "raw"),
                                   os.path.join(scratch, "dictionary.csv"))
    base = Inputs.from_folder(spark, source)
    # The index lines keep their numbers only up to renumbering from 1 per file.
    got_rows = Pipeline(spark, read).index_rows.drop("line_no")
    want_rows = Pipeline(spark, base).index_rows.drop("line_no")
    assert rows_of_spark(got_rows, want_rows.columns) == rows_of_spark(want_rows, want_rows.columns)
    assert rows_of_spark(read.raw_texts.where("length(text) > 0"), ["path", "text"]) == rows_of_spark(
        base.raw_texts.where("length(text) > 0"), ["path", "text"])
    assert rows_of_spark(read.raw_listing.where("length > 0"), ["path", "length"]) == rows_of_spark(
        base.raw_listing.where("length > 0"), ["path", "length"])
    got = Pipeline(spark, read).loan_panel
    want = Pipeline(spark, base).loan_panel
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_missing_raw_folder_is_an_empty_listing(spark, scratch):
    assert files.read_raw_listing(spark, os.path.join(scratch, "nothing")).count() == 0
