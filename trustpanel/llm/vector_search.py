"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors lie in blocks. Each block also holds an approximation: for every component,
the number of the cell its value falls in. Scanning the cells bounds every candidate's
product with a query from both sides; whole vectors are then read in the order of their
bounds, best first, until the kth product found is above every bound left. Blocks give
their own best, and the best of those are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 64
# Vectors in a block of candidates, and queries that are compared with it at once.
BLOCK, QUERY_BLOCK = 2048, 8192

# The same search by comparing every pair, as DuckDB runs it on the table `embeddings`.
EVERY_PAIR_SQL = """
with v as (
  select vec_id, list_transform(embedding, lambda x: cast(floor(256 * cast(x as double)) as bigint)) as q
  from embeddings
  where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
scored as (
  select a.vec_id as query_id, b.vec_id,
         cast(list_sum(list_transform(list_zip(a.q, b.q), lambda p: p[1] * p[2])) as bigint) as score
  from v a join v b on a.vec_id % 50 = 0 and a.vec_id <> b.vec_id and len(a.q) = len(b.q)),
ranked as (
  select query_id, cast(row_number() over (partition by query_id order by score desc, vec_id) as int) as rank, vec_id, score
  from scored)
select * from ranked where rank <= 5
"""


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the components as floor(scale * x); vectors that are null or hold a
    null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")) \
        .where(F.col("v").isNotNull() & F.forall("v", finite)) \
        .select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def approximate(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell numbers of all components, and each component's cell borders."""
    low, high = x.min(axis=0), x.max(axis=0)
    width = np.maximum(-(-(high - low + 1) // CELLS), 1)
    return ((x - low) // width).astype(np.uint8), low + width * np.arange(CELLS + 1)[:, None]


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Each query's best k of a block, as (query, candidate, score)."""
    cells, borders = approximate(x)
    columns = np.arange(x.shape[1])
    low, high = borders[cells, columns].astype(float), (borders[cells + 1, columns] - 1).astype(float)
    out = []
    for at in range(0, len(queries), 512):
        q = queries[at:at + 512].astype(float)
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        # Room for rounding in sums too large for a double.
        slack = 1e-9 * (np.abs(q) @ np.maximum(np.abs(low), np.abs(high)).T)
        most, least = most + slack, least - slack
        own = query_ids[at:at + 512, None] == ids
        most[own] = least[own] = -np.inf
        sure = np.partition(least, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(q), -np.inf)
        for row, query in enumerate(queries[at:at + 512]):
            near = np.flatnonzero((most[row] >= sure[row]) & ~own[row])
            near = near[np.argsort(-most[row][near], kind="stable")]
            found, read = [], 0
            while read < len(near) and not (len(found) == k and found[-1][0] < -most[row][near[read]]):
                part = near[read:read + 4 * k]
                read += len(part)
                found = sorted([*found, *zip((-(x[part] @ query)).tolist(), ids[part].tolist())])[:k]
            out += [(int(query_ids[at + row]), i, -score) for score, i in found]
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank (from
    1), vec_id, score.

    Both tables have vec_id and vector, an array of whole numbers. A query is not its own
    neighbour; equal scores go by the smaller vec_id; only vectors of the query's length
    count. Queries with no other vector have no row. Every block of vectors meets every
    block of queries in a task of its own.
    """
    def in_blocks(table: DataFrame, own: str, rows: int, other: str, others: int) -> DataFrame:
        return table.where(F.size("vector") > 0).select(
            F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(rows)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other), "vec_id", "vector")

    n_blocks, n_parts = max(1, -(-vectors.count() // BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))
    key = ["dims", "block", "part"]
    left = in_blocks(vectors, "block", n_blocks, "part", n_parts).groupBy(*key)
    right = in_blocks(queries, "part", n_parts, "block", n_blocks).groupBy(*key)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        whole = lambda t: (t["vec_id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
        found = search_block(*whole(block), *whole(asked), k) if block.num_rows and asked.num_rows else []
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))], ["query_id", "vec_id", "score"])

    best = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
