"""Near-duplicate texts by SimHash: groups of texts whose fingerprints differ in few bits.

1. A text's 64-bit fingerprint is the bitwise majority over the hashes of its 3-word
   shingles. Texts with equal fingerprints form a class, and only the classes go on.
2. Fingerprints that differ in 2 bits share at least 6 of their 8 bytes by position. The
   inverted index therefore lists fingerprints by six positional bytes at a time, 28 terms
   each: a list then has at most 65,536 fingerprints, while lists of one byte would hold a
   256th of all.
3. Within each list the shared positional bytes of every two fingerprints are tallied,
   pairs below the minimum are dropped, and the rest are verified on their bits. A list
   gives fewer links than it has members: those that connect what its pairs connect.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trustpanel.operators.components import components
from trustpanel.session import materialize

from .words import pieces, whole_groups

SHINGLE = 3
SEED = 42
MAX_BITS = 2
BYTES = 8
# Each differing bit spoils one positional byte at most.
MIN_SHARED = BYTES - MAX_BITS
# Pairs that are held before they are reduced to links.
HELD_PAIRS = 1 << 20


def fingerprint(text: str | None) -> int:
    """Majority of each bit over the hashes of all shingles, repeats included; 0 without words."""
    count, ones, tail = 0, np.zeros(64, np.int64), []
    for piece in pieces((text or "").encode().lower()):
        # Without an argument, bytes are split at 0x20 and 0x09 to 0x0D, and only A to Z have a lower case.
        words = tail + piece.split()
        shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        count += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        tail = words[-(SHINGLE - 1):]
    if not count:
        return xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint, as a signed number, of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py()) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "print": pa.array(found.view(np.int64))})

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, print long")


def postings(prints: DataFrame) -> DataFrame:
    """The inverted index: every term of every fingerprint, with its other columns.

    Terms are hashed; two that meet only bring pairs that the tally drops.
    """
    terms = []
    for chosen in combinations(range(BYTES), MIN_SHARED):
        mask = sum(0xFF << 8 * byte for byte in chosen)
        terms.append(F.xxhash64(F.lit(mask - (mask >> 63 << 64)), F.col("print").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))))
    return prints.select(F.explode(F.array(*terms)).alias("term"), "*")


def connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all places that pairs connect, and what their labels connect, the smallest label."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_pairs = label[a] != label[b]
        a, b = a[open_pairs], b[open_pairs]
    return label


def links_in_lists(term: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of fingerprints, sorted by term, that link up as all near pairs of each list would."""
    label = np.arange(len(term))
    at, step, held, found = label, 0, 0, []
    while len(at):
        # Neighbours first, then fingerprints further apart, in all lists at once.
        step += 1
        at = at[:np.searchsorted(at, len(term) - step)]
        at = at[term[at] == term[at + step]]
        differ = prints[at] ^ prints[at + step]
        shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        likely = np.flatnonzero(shared >= MIN_SHARED)
        near = at[likely[np.bitwise_count(differ[likely]) <= MAX_BITS]]
        found.append((near, near + step))
        held += len(near)
        if held > HELD_PAIRS or not len(at):
            label, held, found = connect(label, *map(np.concatenate, zip(*found))), 0, []
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def similar_fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Every text's fingerprint and group: doc_id, fingerprint (16 hex digits), component_id.

    Texts belong together if a chain of texts connects them whose fingerprints differ in at
    most 2 bits each; component_id is the group's smallest doc_id. A text of one or two
    words has one shingle, all its words; null texts and those without words have the
    fingerprint 0 and are linked like any other. Rows without a doc_id get the group of
    their fingerprint, if another row has an id for it, and connect nothing. An empty table
    gives no rows. Only doc_id and text are read.
    """
    prints = materialize(fingerprints(docs))
    classes = materialize(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "term"):
            first = table["first"].to_numpy()
            a, b = links_in_lists(table["term"].to_numpy(), table["print"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_pydict({"a": pa.array(first[a]), "b": pa.array(first[b])})

    links = postings(classes).repartition("term").sortWithinPartitions("term").mapInArrow(run, "a long, b long")
    groups = components(links, "a", "b").select(F.col("node").alias("first"), "component")
    # A written table on either side of the join lets Spark split a fingerprint with very many texts.
    groups = materialize(classes.join(groups, "first", "left").select("print", F.coalesce("component", "first").alias("component_id")))
    return prints.join(groups, "print", "left").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
