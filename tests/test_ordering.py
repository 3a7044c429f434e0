"""Global numbering and first-following lookups against plain Python, with small chunks."""

import random

from pyspark.sql import functions as F

from trustpanel.operators.ordering import first_following, last_by, with_position


def rows(seed=3, n=60):
    rnd = random.Random(seed)
    # One hot key holds most rows, as a skewed trust would.
    return [(rnd.choice(["a", "a", "a", "b", "c"]), i, rnd.random() < 0.3, f"v{i}") for i in range(n)]


def test_with_position_numbers_in_order(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, o int, t boolean, v string").repartition(5)
    got = sorted((r["position"], r["k"], r["o"]) for r in with_position(df, [F.col("k"), F.col("o")]).collect())
    want = [(i + 1, k, o) for i, (k, o) in enumerate(sorted((k, o) for k, o, _, _ in data))]
    assert got == want


def test_first_following_matches_a_scan(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, o int, t boolean, v string").repartition(4)
    got = {(r["k"], r["o"]): r["next_v"] for r in first_following(df, "k", ["o"], F.col("t"), ["v"],
                                                                    chunk_rows=3).collect()}
    want = {}
    for k, o, _, _ in data:
        later = sorted((o2, v2) for k2, o2, t2, v2 in data if k2 == k and o2 > o and t2)
        want[(k, o)] = later[0][1] if later else None
    assert got == want


def test_last_by_skips_nulls_when_asked(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", 1, None)], "k string, o int, v string")
    plain = {r["k"]: r["v"] for r in last_by(df, ["k"], F.col("o"), ["v"]).collect()}
    skipping = {r["k"]: r["v"] for r in last_by(df, ["k"], F.col("o"), ["v"], skip_nulls=True).collect()}
    assert plain == {"a": None, "b": None} and skipping == {"a": "x", "b": None}
