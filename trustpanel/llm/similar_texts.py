"""Similarity join of texts on the Jaccard similarity of their word 5-grams.

1. Each text becomes the set of its distinct 5-word shingles; texts with equal sets
   form a class, and only the class's smallest id goes on.
2. Texts that agree in one band of min-hashes meet. 40 bands of 5 miss a pair at the
   threshold with a probability of 2 in 10 million, and a closer pair less often still.
   Everything that meets, directly or through others, forms a family.
3. Families are cut into tiles by set size: a text only meets texts of its own or the
   next size band, as sets whose sizes differ by more cannot reach the threshold, and
   bands too large for a task are sliced. In a tile, hashed bitmaps bound each pair's
   overlap from above, and the pairs left are decided exactly on sorted arrays. Pairs
   that earlier links connect already are skipped, so a tile gives fewer links than texts.
4. The links' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.operators.components import components
from trustpanel.session import materialize

from .id_filter import likely_rows
from .words import LOWER, Words, chunks, lean, mix

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 40, 5
BITS = 1024
# Most shingles and texts of one side of a tile.
TILE_SHINGLES, TILE_TEXTS = 1 << 21, 4096

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct shingles as 48-bit hashes, sorted within each text, and the
    borders between texts. A text of one to four words has one shingle: all its words."""
    w = Words(texts, LOWER)
    first, value = w.grams(SHINGLE)
    text = w.text[first]
    counts = np.diff(w.first)
    for n in range(1, SHINGLE):
        first, short = w.grams(n)
        whole = counts[w.text[first]] == n
        text, value = np.append(text, w.text[first][whole]), np.append(value, short[whole])
    # The text's number above the hash's 48 bits sorts both at once; chunks hold fewer texts.
    keys = np.unique((text.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    borders = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), borders


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            for at in range(0, part.num_rows, 1 << 15):
                yield part.slice(at, 1 << 15)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Size, digest and band keys of every text's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            values, borders = shingle_sets(part["text"])
            sizes = np.diff(borders)
            full = np.flatnonzero(sizes)
            starts = borders[:-1][full]
            digest = np.zeros((2, len(sizes)), np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                mixed = mix(values + np.uint64(1))
                digest[0, full] = np.add.reduceat(mixed, starts)
                digest[1, full] = np.add.reduceat(mix(mixed), starts)
                for band in range(BANDS):
                    key = np.full(len(full), band, np.uint64)
                    for factor in _FACTORS[band * ROWS:(band + 1) * ROWS]:
                        key = mix(key + np.minimum.reduceat(mixed * factor, starts))
                    keys[:, band] = key
            ends = np.zeros(len(sizes) + 1, np.int32)
            ends[1:] = np.cumsum(np.where(sizes > 0, BANDS, 0))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_shingles": pa.array(sizes.astype(np.int64)),
                "digest_a": pa.array(digest[0].view(np.int64)), "digest_b": pa.array(digest[1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))})

    return docs.mapInArrow(lean(run), "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>")


def links_in_tile(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join the texts of a tile as all their links would.

    With two sides, only texts of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sides, sizes, sets = ids[order], sides[order], sizes[order], [sets[i] for i in order]
    bits = np.zeros((len(ids), BITS), bool)
    bits[np.repeat(np.arange(len(ids)), sizes), np.concatenate(sets) & np.uint64(BITS - 1)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    two = bool(sides.min() != sides.max())
    group, found = np.arange(len(ids)), []
    for x in range(1, len(ids)):
        low = int(np.searchsorted(sizes, -(-percent * sizes[x] // 100)))
        y = np.arange(low, x)
        y = y[(group[y] != group[x]) & ((sides[y] != sides[x]) | (not two))]
        if not len(y):
            continue
        # Every bit that only one set has stands for a shingle outside the overlap.
        most = np.minimum(sizes[y] - np.bitwise_count(maps[y] & ~maps[x]).sum(axis=1, dtype=np.int64),
                          sizes[x] - np.bitwise_count(maps[x] & ~maps[y]).sum(axis=1, dtype=np.int64))
        fits = 100 * most >= percent * (sizes[x] + sizes[y] - most)
        y, most = y[fits], most[fits]
        y = y[np.argsort(-most, kind="stable")]
        while len(y):
            other = int(y[0])
            common = len(np.intersect1d(sets[x], sets[other], assume_unique=True))
            if 100 * common >= percent * (sizes[x] + sizes[other] - common):
                found.append((int(ids[x]), int(ids[other])))
                group[group == group[other]] = group[x]
                y = y[group[y] != group[x]]
            else:
                y = y[1:]
    return found


def _tile_links(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    pairs = links_in_tile(table["doc_id"].to_numpy(), table["side"].to_numpy(), sets)
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _family_sets(docs: DataFrame, families: DataFrame) -> DataFrame:
    """The shingle sets of the texts that belong to a family."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            values, borders = shingle_sets(part["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "family": part["family"], "size": pa.array(np.diff(borders)),
                "shingles": pa.array([values[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])], pa.binary())})

    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    return likely_rows(docs, families).join(families, "doc_id") \
        .select("doc_id", "family", "text").mapInArrow(lean(run), "doc_id long, family long, size long, shingles binary")


def _tiles(sets: DataFrame) -> DataFrame:
    """A row for each text and each tile it takes part in: family, low, high, side."""
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / PERCENT))).cast("long")
    sets = sets.withColumn("band", band)
    slices = F.ceil(F.greatest(F.sum("size") / TILE_SHINGLES, F.count("*") / TILE_TEXTS)).cast("long")
    bands = sets.groupBy("family", "band").agg(slices.alias("slices"))
    near = bands.select("family", F.explode(F.array(*[F.struct((F.col("band") + d).alias("band"), F.lit(d).alias("step"), "slices")
                                                     for d in (-1, 0, 1)])).alias("n")).groupBy("family", "n.band") \
        .agg(*[F.coalesce(F.max(F.when(F.col("n.step") == d, F.col("n.slices"))), F.lit(0)).alias(name)
               for d, name in ((1, "below"), (0, "own"), (-1, "above"))]).where("own > 0")
    # A block is a slice of a band: 2**20 slices a band at most.
    block = lambda band, part: F.shiftleft(band, 20) + part
    here = block(F.col("band"), F.pmod(F.xxhash64("doc_id"), F.col("own")))
    blocks = lambda band, count: F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), lambda k: block(band, k))) \
        .otherwise(F.array().cast("array<long>"))
    others = F.concat(*[blocks(F.col("band") + d, name) for d, name in ((-1, "below"), (0, "own"), (1, "above"))])
    return sets.join(near, ["family", "band"]).withColumn("here", here).withColumn("there", F.explode(others)) \
        .select("family", F.least("here", "there").alias("low"), F.greatest("here", "there").alias("high"),
                (F.col("here") > F.col("there")).cast("long").alias("side"), "doc_id", "shingles")


def similar_text_groups(docs: DataFrame) -> DataFrame:
    """Every text's shingle count and group: doc_id, n_shingles, component_id.

    Texts belong together if a chain of pairs connects them whose Jaccard similarity is
    0.8 or more each; component_id is the group's smallest doc_id. A null text or one
    without words has no shingles and stays alone. Only doc_id and text are read.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    prints = materialize(fingerprints(docs))
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = prints.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first"))
    members = materialize(prints.select("doc_id", *digest).join(classes, digest, "left").select("doc_id", "n_shingles", "first"))
    keys = prints.join(members.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    families = materialize(components(keys.join(shared.select("key", "low"), "key").select("doc_id", "low"), "doc_id", "low"))
    links = _tiles(materialize(_family_sets(docs, families))).groupBy("family", "low", "high").applyInArrow(_tile_links, "a long, b long")
    groups = components(links, "a", "b").select(F.col("node").alias("first"), "component")
    return members.join(groups, "first", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
