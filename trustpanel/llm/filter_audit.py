"""How filters of a corpus interact: what each one removes, in every order they can run.

1. Each text is measured once, where it is read, and gets one bit for each filter it
   fails. Copies of an earlier text are found by digest: of all rows with one digest, the
   one with the smallest doc_id passes, so counts of all rows and of those first rows are
   enough, and no group of copies is ever gathered.
2. What remains for a part of the corpus is at most 32 counts, one for each set of failed
   filters. They give the number of documents that each coalition of filters removes.
3. A filter's Shapley value, its fair share of all removals, is the solution of a least
   squares problem over the coalitions, with the kernel weights of their sizes and under
   the condition that the shares add up to all removals. Its normal equations are solved in
   rational numbers, so the values are exact. What a filter removes at a step of an order
   is the difference of two coalitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.session import materialize

from .words import CHUNK_BYTES, Words, chunks, pieces, running

# The filters, in the order of their bits. A: too few words; B: too few different words;
# C: too many capitals; D: markup characters; E: a copy of a text with a smaller doc_id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2

CAPITAL, MARKUP = np.zeros(256, bool), np.zeros(256, bool)
CAPITAL[65:91] = True
MARKUP[list(b"#$%&*|")] = True

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)

# The same report, document by document and order by order, as DuckDB runs it on the
# tables `documents` and `labels`.
EVERY_ORDER_SQL = r"""
with texts as (
  select doc_id, coalesce(source, '') as part, coalesce(text, '') as text from documents),
worded as (
  select *, list_filter(string_split_regex(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') as words from texts),
judged as (
  select part, quality is not distinct from 1 as good, toxic is not distinct from 1 as toxic,
         [len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
          100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), regexp_matches(text, '[#$%&*|]'),
          doc_id > min(doc_id) over (partition by text)] as failed
  from worded left join labels using (doc_id)),
counted as (
  select part, failed, count(*) as n, count(*) filter (good) as n_good, count(*) filter (toxic) as n_toxic
  from judged group by part, failed),
f as (select unnest(range(1, 6)) as i),
orders as (
  select [a.i, b.i, c.i, d.i, e.i] as filters
  from f a, f b, f c, f d, f e
  where len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
steps as (
  select filters, array_to_string(list_transform(filters, lambda i: substr('ABCDE', i, 1)), '') as filter_order,
         s.i as step, filters[s.i] as own, filters[:s.i - 1] as earlier
  from orders, f s),
placed as (
  select part, filter_order, step, own, n, n_good, n_toxic, failed[own] as fails,
         len(list_filter(earlier, lambda i: failed[i])) > 0 as gone, len(list_filter(failed, lambda x: x)) = 1 as once
  from steps, counted),
summed as (
  select part, filter_order, step, own,
         coalesce(sum(n) filter (not gone and not fails), 0)::bigint as kept,
         coalesce(sum(n) filter (not gone and fails), 0)::bigint as removed,
         coalesce(sum(n) filter (gone and fails), 0)::bigint as redundant,
         coalesce(sum(n) filter (once and fails), 0)::bigint as unique_fails,
         coalesce(sum(n_good) filter (not gone and fails), 0)::bigint as good_lost,
         coalesce(sum(n_toxic) filter (not gone and fails), 0)::bigint as toxic_lost
  from placed group by all)
select part, filter_order, step::int as step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) over (partition by part, own))::bigint as shapley
from summed
"""


def failed_filters(texts: pa.Array) -> np.ndarray:
    """The bits of the filters A to D that each text fails. A null text is empty."""
    w = Words(texts)
    per_text = lambda mask: np.diff(running(mask)[w.at])
    value = np.unique(np.stack([w.text.astype(np.uint64), w.hash]), axis=1)[0] if len(w.hash) else np.zeros(0, np.uint64)
    return _bits(np.diff(w.first), np.bincount(value.astype(np.int64), minlength=len(w.at) - 1), per_text(CAPITAL[w.data]),
                 per_text((w.data & 0xC0) != 0x80), per_text(MARKUP[w.data]))


def failed_filters_of_long(text: str) -> np.ndarray:
    """The same for one text, with the memory of a piece and of its different words."""
    sums, seen = np.zeros(4, np.int64), np.zeros(0, np.uint64)
    for piece in pieces(text.encode()):
        w = Words(pa.array([piece]).cast(pa.string()))
        seen = np.union1d(seen, w.hash)
        sums += [len(w.hash), CAPITAL[w.data].sum(), ((w.data & 0xC0) != 0x80).sum(), MARKUP[w.data].sum()]
    return _bits(*(np.array([n]) for n in (sums[0], len(seen), *sums[1:])))


def _bits(words: np.ndarray, distinct: np.ndarray, capitals: np.ndarray, chars: np.ndarray, markup: np.ndarray) -> np.ndarray:
    failed = (words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words, 100 * capitals > MAX_CAPITAL_PERCENT * chars, markup > 0)
    return sum(f.astype(np.int64) << bit for bit, f in enumerate(failed))


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest of the text and the bits of the filters A to D it fails."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                long = part.num_rows == 1 and part["text"].nbytes > 4 * CHUNK_BYTES and part["text"][0].is_valid
                failed = failed_filters_of_long(part["text"][0].as_py()) if long else failed_filters(part["text"])
                yield pa.RecordBatch.from_pydict({**{c: part[c] for c in ("doc_id", "part", "digest")}, "failed": pa.array(failed)})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.md5(text)).alias("digest"), text.alias("text")) \
        .mapInArrow(run, "doc_id long, part string, digest binary, failed long")


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each player's Shapley value from the worth of every coalition.

    removed[s] is the worth of the coalition whose bits are set in s; none is worth 0.
    """
    n = len(removed).bit_length() - 1
    everyone = (1 << n) - 1
    # Normal equations of the weighted squares, and the condition on the sum with its multiplier.
    rows = [[Fraction(0)] * (n + 2) for _ in range(n)] + [[Fraction(1)] * n + [Fraction(0), Fraction(removed[everyone])]]
    for i in range(n):
        rows[i][n] = Fraction(1)
    for coalition in range(1, everyone):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, math.comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            rows[i][-1] += weight * removed[coalition]
            for j in members:
                rows[i][j] += weight
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows[:n]]


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = len(FILTERS)
    orders = [*permutations(range(n))]
    own = np.array(orders).ravel()
    before = np.array([[sum(1 << f for f in order[:i]) for i in range(n)] for order in orders]).ravel()
    names, steps = np.repeat(["".join(FILTERS[f] for f in order) for order in orders], n), np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    alone, coalitions = 1 << own, np.arange(1 << n)
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            table = np.zeros((3, 1 << n), np.int64)
            for c in counts:
                table[:, c["failed"]] = c["docs"], c["good"], c["toxic"]
            # What a coalition removes: all documents that fail one of its filters.
            removed = table @ ((coalitions[:, None] & coalitions) != 0)
            gone = removed[:, before | alone] - removed[:, before]
            everyone = removed[0, -1]
            shares = np.array([int(v * math.factorial(n)) for v in shapley_values(removed[0].tolist())])
            columns = [table[0].sum() - removed[0, before | alone], gone[0], removed[0, alone] - gone[0],
                       everyone - removed[0, coalitions[-1] ^ alone], gone[1], gone[2], shares[own]]
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(own), pa.string()), pa.array(names), pa.array(steps), *map(pa.array, columns)],
                                             ["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, by source: columns as in AUDIT.

    Each row is a step of one order within a part, the documents of one source (null: an
    empty name). `kept` documents are left after the step, `removed` ones go at it;
    `redundant` ones fail its filter but went earlier; `unique_fails` fail no other
    filter. `good_lost` and `toxic_lost` count removed documents that `labels` marks with
    quality 1 and toxic 1. `shapley` is the filter's Shapley value times the number of
    orders: what it removes, summed over all orders.

    A null text is an empty one. Of equal texts the one with the smallest doc_id (null
    first) is no copy; a row that repeats the id and text of another is a copy too. A doc_id
    labelled twice is good or toxic if one of its labels says so. No documents, no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    key = ["part", "failed", "good", "toxic"]
    judged = materialize(judge(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    first = materialize(judged.groupBy("digest").agg(F.min(F.struct("doc_id", *key)).alias("row")).groupBy(*[F.col(f"row.{c}").alias(c) for c in key])
                        .agg(F.count("*").alias("n")))
    copies = judged.groupBy(*key).agg(F.count("*").alias("n"))
    # All rows count as copies; then the first ones are moved to where they belong.
    as_copies = lambda counts, sign: counts.withColumn("failed", F.col("failed").bitwiseOR(F.lit(COPY))).withColumn("n", sign * F.col("n"))
    counts = as_copies(copies, 1).unionByName(as_copies(first, -1)).unionByName(first).groupBy("part", "failed") \
        .agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    # At most 32 rows a part.
    return counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("counts")).mapInArrow(_audit, AUDIT)
