"""The text store by filer: whole content, work only for what changed, panels read from it."""

import datetime as dt
import os

import pytest

from tests.compare import rows_of_spark
from trustpanel.plans.pipeline import Pipeline
from trustpanel.sources.tables import SCHEMAS, Inputs
from trustpanel.sources.text_store import TextStore

DAY = dt.datetime(2021, 1, 1)


def tables(spark, files):
    """Made-up landed files: {path: (text, landed)}; without a time there is no listing row."""
    texts = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], SCHEMAS["raw_texts"])
    return texts, spark.createDataFrame([(p, len(t.encode()), at) for p, (t, at) in files.items() if at], SCHEMAS["raw_listing"])


def content(store, filers=None):
    return {r["path"]: (r["text"], r["modification_time"]) for r in store.read(filers).collect()}


def written(store):
    """Folders of texts that the last commit names, by filer."""
    return {(r["cik"], r["version"]) for r in store.manifest.read().collect()}


def test_updates_write_only_what_changed(spark, scratch):
    store = TextStore(spark, scratch)
    files = {"raw/0000000012/a.txt": ("one é\n\r\n", DAY), "raw/0000000012/b.txt": ("", DAY), "raw/7/c.txt": ("three", DAY), "raw/x-1/d.txt": ("four", None)}
    store.update(*tables(spark, files))
    assert content(store) == files
    first, commits = written(store), store.manifest.last()
    store.update(*tables(spark, files))
    assert written(store) == first and store.manifest.last() == commits
    # A new file of one filer goes beside its earlier ones.
    files["raw/7/e.txt"] = ("five", DAY)
    store.update(*tables(spark, files))
    second = written(store)
    assert content(store) == files and first < second and {c for c, _ in second - first} == {"7"}
    # Files that land again replace the earlier text, with and without a listing row.
    files["raw/0000000012/a.txt"], files["raw/x-1/d.txt"] = ("one again", DAY + dt.timedelta(1)), ("4", None)
    store.update(*tables(spark, {p: f for p, f in files.items() if p != "raw/0000000012/b.txt"}))
    assert content(store) == files
    assert {c for c, _ in second - written(store)} == {"0000000012", "x-1"}


def test_one_filer_is_read_alone(spark, scratch):
    store = TextStore(spark, scratch)
    store.update(*tables(spark, {f"raw/{c}/a.txt": (c, DAY) for c in ("x-1", "x_1", "0000000012", "12")}))
    only = spark.createDataFrame([("x-1",)], "cik string")
    assert content(store, only) == {"raw/x-1/a.txt": ("x-1", DAY)}
    filer = spark.createDataFrame([("12",)], "cik string")
    assert [os.path.basename(os.path.dirname(f)) for f in store.read(filer).inputFiles()] == ["filer=f12"]
    assert content(store, spark.createDataFrame([("none",)], "cik string")) == {}


def test_repeated_paths_are_stored_once(spark, scratch):
    texts, listing = tables(spark, {"raw/1/a.txt": ("a", DAY)})
    store = TextStore(spark, scratch)
    store.update(texts.union(texts).union(spark.createDataFrame([("raw/1/a.txt", "b"), (None, "x")], texts.schema)), listing.union(listing))
    assert [tuple(r) for r in store.read().collect()] == [("raw/1/a.txt", "1", "a", DAY, "b")]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_panels_can_be_read_from_the_store(spark, folder, scratch):
    now = Inputs.from_folder(spark, folder)
    store = TextStore(spark, scratch)
    store.update(now.raw_texts, now.raw_listing)
    assert rows_of_spark(store.read().select("path", "text"), ["path", "text"]) == rows_of_spark(now.raw_texts, ["path", "text"])
    stored = Pipeline(spark, Inputs(now.index_lines, now.raw_listing, None, now.data_dictionary), text_store=store)
    want = Pipeline(spark, now).loan_panel
    assert rows_of_spark(stored.loan_panel, want.columns) == rows_of_spark(want, want.columns)
