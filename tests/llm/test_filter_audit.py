"""The filter audit against a report that runs every order, document by document."""

import math
import os
import random
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, prose
from trustpanel.llm import words
from trustpanel.llm.filter_audit import COUNTS, EVERY_ORDER_SQL, audit_filters, failed_filters, failed_filters_of_long, shapley_values


def check(spark, docs_path, labels_path):
    got = sorted(map(tuple, audit_filters(spark.read.parquet(docs_path), spark.read.parquet(labels_path)).collect()))
    db = duckdb.connect()
    for name, path in (("documents", docs_path), ("labels", labels_path)):
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        db.sql(f"create view {name} as select * from read_parquet('{files}')")
    assert got == sorted(db.sql(EVERY_ORDER_SQL).fetchall())
    return got


def test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = check(spark, f"{folder}/documents.parquet", f"{folder}/labels.parquet")
    assert any(r[-1] for r in got)


def test_odd_rows(spark, scratch):
    rng = random.Random(3)
    rows = [(i, t, None if i % 5 == 0 else "" if i % 7 == 0 else "web", 1, "x") for i, t, *_ in documents()]
    rows += [(10_000 + i, " ".join(prose(rng, 250)) + tail, "web", 1, "x") for i, tail in enumerate(["", " #", " A" * 60, " 日本", " |A" * 99])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, failed int, digest string").write.parquet(f"{scratch}/docs")
    marks = [(i, None if i % 4 == 0 else i % 2, i % 3) for i, *_ in rows[::2]]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels")
    got = check(spark, f"{scratch}/docs", f"{scratch}/labels")
    assert {r[0] for r in got} == {"", "web"} and len(got) == 2 * 600


def test_shapley_values_are_the_mean_over_all_orders():
    rng = random.Random(1)
    worth = [0] + [rng.randrange(1000) for _ in range(31)]
    for player, value in enumerate(shapley_values(worth)):
        total = 0
        for order in permutations(range(5)):
            before = sum(1 << p for p in order[:order.index(player)])
            total += worth[before | 1 << player] - worth[before]
        assert value * math.factorial(5) == total


def test_long_texts_are_judged_alike(monkeypatch):
    monkeypatch.setattr(words.pieces, "__defaults__", (50,))
    for _, text, *_ in documents():
        if text:
            assert failed_filters(pa.array([text])) == failed_filters_of_long(text)


@pytest.mark.parametrize("labels", [0, 1])
def test_no_rows(spark, labels):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([(1, 1, 1)] * labels, "doc_id long, quality int, toxic int")
    assert audit_filters(docs, marks).count() == 0
    one = spark.createDataFrame([(1, None, None)], docs.schema)
    assert audit_filters(one, marks).where("filter_order = 'ABCDE' and step = 1").select(COUNTS).first() == (0, 1, 0, 1, labels, labels, 120)
