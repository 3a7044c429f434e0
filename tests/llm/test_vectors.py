"""Vector search against comparing every pair in DuckDB."""

import os

import duckdb

from trustpanel.llm.vector_search import EVERY_PAIR_SQL, nearest_vectors, whole_vectors


def check(spark, path):
    vectors = whole_vectors(spark.read.parquet(path))
    got = sorted(map(tuple, nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()))
    db = duckdb.connect()
    db.sql(f"create view embeddings as select * from read_parquet('{path}')")
    assert got == sorted(db.sql(EVERY_PAIR_SQL).fetchall())
    return got


def test_table(spark, data_dir):
    assert check(spark, os.path.join(data_dir, "sf0.01", "embeddings.parquet"))


def test_odd_vectors(spark, scratch):
    rows = [(0, [0.5, -0.5]), (50, [1.0, 1.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (5, [1.0]), (6, [0.5, -0.5]), (7, [0.5, -0.5]), (8, []), (100, [0.1, 0.2, 0.3])]
    path = f"{scratch}/vectors"
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1).write.parquet(path)
    file = next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    got = check(spark, file)
    assert [r[2] for r in got if r[0] == 0] == [6, 7, 50] and not [r for r in got if r[0] == 100]
