"""Hard negatives for contrastive training, found by exact integer inner products.

Anchors and candidates are dealt into blocks, and every pair of blocks is a tile of its
own task, so no task grows with the tables. A tile's scores are a matrix product, taken
by Strassen's recursion: seven products of half the size instead of eight, exact on whole
numbers. Two passes use the tiles:

1. Each tile gives its best candidates of every anchor's own label. The best of those are
   the anchor's positives. Only vectors of one label are multiplied with each other.
2. A positive's score opens a window of scores. Each tile gives the best candidates of
   other labels inside every window, and the best of those are the hard negatives.

A tile's short list is a bounded heap in order: lists of several tiles merge by taking
the first of them all, so their order and number do not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Products whose shortest side is no longer than this are taken directly.
LEAF = 32
# Candidates and anchors of a tile, and anchors that are scored at once.
BLOCK, ANCHOR_BLOCK, STEP = 4096, 8192, 256
LOWEST = np.iinfo(np.int64).min


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two int64 matrices, by Strassen's recursion.

    Sides of odd length are padded with zeros. Sums wrap beyond 64 bits.
    """
    if min(len(a), len(b), a.shape[1]) <= LEAF:
        return a @ b.T
    rows, columns = len(a), len(b)
    a, b = (np.pad(x, [(0, n % 2) for n in x.shape]) if any(n % 2 for n in x.shape) else x for x in (a, b))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    # The second factor is the transpose of b, so its upper right quarter is b's lower left.
    (b11, b21), (b12, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = products(a11 + a22, b11 + b22)
    m2 = products(a21 + a22, b11)
    m3 = products(a11, b12 - b22)
    m4 = products(a22, b21 - b11)
    m5 = products(a11 + a12, b22)
    m6 = products(a21 - a11, b11 + b12)
    m7 = products(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest allowed scores, equal ones by column."""
    scores = np.where(allowed, scores, LOWEST)
    if k < scores.shape[1]:
        allowed = allowed & (scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


class _Side:
    """One side of a tile, in the order of its ids."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vec_id").combine_chunks()
        self.table, self.ids, self.labels = table, table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


Found = Iterator[tuple[np.ndarray, ...]]


def positives_in_tile(anchors: _Side, block: _Side, k: int) -> Found:
    """anchor_id, positive_id and score of each anchor's best matches of its own label."""
    for label in np.intersect1d(anchors.labels, block.labels):
        mine, other = np.flatnonzero(anchors.labels == label), np.flatnonzero(block.labels == label)
        for at in range(0, len(mine), STEP):
            part = mine[at:at + STEP]
            scores = products(anchors.vectors[part], block.vectors[other])
            row, column = best(scores, anchors.ids[part, None] != block.ids[other], k)
            yield anchors.ids[part[row]], block.ids[other[column]], scores[row, column]


def negatives_in_tile(anchors: _Side, block: _Side, k: int, percent: int) -> Found:
    """anchor_id, positive_id, positive_score, negative_id and score of the best matches of
    other labels inside the window below each positive's score."""
    positives = anchors.table["positives"].combine_chunks()
    counts = np.diff(positives.offsets.to_numpy())
    owner, place = np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ids, tops = (positives.flatten().field(name).to_numpy() for name in ("positive_id", "positive_score"))
    for at in range(0, len(counts), STEP):
        scores = products(anchors.vectors[at:at + STEP], block.vectors)
        other = anchors.labels[at:at + STEP, None] != block.labels
        for n in range(int(counts[at:at + STEP].max(initial=0))):
            nth = np.flatnonzero((place == n) & (owner >= at) & (owner < at + STEP))
            rows, top = owner[nth] - at, tops[nth]
            mine = scores[rows]
            inside = other[rows] & (mine <= top[:, None]) & (100 * mine >= percent * top[:, None])
            row, column = best(mine, inside, k)
            yield anchors.ids[at + rows[row]], ids[nth[row]], top[row], block.ids[column], mine[row, column]


def _tiles(anchors: DataFrame, candidates: DataFrame, blocks: int, parts: int, work: Callable[[_Side, _Side], Found], names: list[str]) -> DataFrame:
    """What `work` finds in every pair of an anchor and a candidate block."""
    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # New names tell the two sides apart where both come from one table.
        return table.select(*[F.col(c).alias(c) for c in table.columns], F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def run(mine: pa.Table, block: pa.Table) -> pa.Table:
        found = [*work(_Side(mine), _Side(block))] if mine.num_rows and block.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    key = ["dims", "block", "part"]
    return dealt(anchors, "part", parts, "block", blocks).groupBy(*key).cogroup(
        dealt(candidates, "block", blocks, "part", parts).groupBy(*key)).applyInArrow(run, ", ".join(f"{n} long" for n in names))


def _first(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    """Merge the tiles' lists: the k highest scores of each key, equal ones by the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def labelled_vectors(table: DataFrame, vector: str, label: str | Column, scale: int = 256) -> DataFrame:
    """vec_id, label and the vector's components as floor(scale * x). Rows go whose label or
    vector is null, or whose vector is empty or has a null or non-finite component."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    label = F.col(label) if isinstance(label, str) else label
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v")) \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", sound)) \
        .select("vec_id", "label", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    Both tables are as from `labelled_vectors`. An anchor's positives are its
    `n_positives` best matches of its own label. A positive's hard negatives are the
    `n_negatives` best matches of other labels that score no higher than the positive and
    at least `percent` percent of it. Equal scores go by the smaller vec_id. An anchor is
    not its own match, and only vectors of one length are compared. Anchors without
    positives and positives without negatives have no rows, nor has an empty table.
    Anchors that repeat a vec_id count once; repeated candidates count each. Scores have
    to fit into 64 bits with room for a factor of 100.
    """
    # Of rows that repeat an anchor's id, the smallest is the anchor.
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    blocks, parts = (max(1, -(-table.count() // size)) for table, size in ((vectors, BLOCK), (anchors, ANCHOR_BLOCK)))
    found = _tiles(anchors, vectors, blocks, parts, lambda a, b: positives_in_tile(a, b, n_positives), ["anchor_id", "positive_id", "positive_score"])
    positives = _first(found, ["anchor_id"], "positive_score", "positive_id", n_positives) \
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _tiles(anchors.join(positives, "vec_id"), vectors, blocks, parts, lambda a, b: negatives_in_tile(a, b, n_negatives, percent),
                   ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
