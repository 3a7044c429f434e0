"""Pack tokenized documents into training sequences of a fixed length.

Hierarchical residual packing: every task packs the pieces it tokenized, longest first,
each into the sequence with the least room that still takes it. Nearly full sequences
are done. The few others go on as items themselves: groups of tasks put theirs
together and pack them again by the same rule, round by round, until one group is left.
What moves between machines is a bounded number of open sequences for each task.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.session import materialize

from .bpe_automaton import CACHE_PIECES, LowerCaseCodec, codec_for, forget_codecs
from .words import chunks, lean

LENGTH = 2048
END = struct.pack("<I", 0)
# Sequences at least this full are done at once.
NEARLY_FULL = 0.99
# Open sequences that a group hands on, the emptiest; two that fit together never both
# remain, so more would find no partner.
HANDED_ON = 256
# Tasks or groups that come together in each round.
FAN_IN = 16
# Pieces that one task packs at once.
PIECES_AT_ONCE = 500_000


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and its offset there, and each bin's fill."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(length + 1)]
    fill: list[int] = []
    some = 0  # bit r is set if a bin has room for exactly r
    for item, size in zip(order := np.argsort(-sizes, kind="stable"), sizes[order].tolist()):
        fits = some >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, chosen = length, len(fill)
            fill.append(0)
        bins[item], offsets[item] = chosen, fill[chosen]
        fill[chosen] += size
        if left > size:
            room[left - size].append(chosen)
            some |= 1 << left - size
    return bins, offsets, np.array(fill, np.int64)


def still_open(fill: np.ndarray, length: int) -> np.ndarray:
    """The bins to hand on."""
    order = np.argsort(fill, kind="stable")[:HANDED_ON]
    return order[fill[order] < NEARLY_FULL * length]


def _merge(table: pa.Table, length: int) -> pa.Table:
    rows = table.select(["fill", "members"]).to_pylist()
    rows.sort(key=lambda r: (-r["fill"], r["members"][0]["sequence"]))
    bins, offsets, fill = best_fit(np.array([r["fill"] for r in rows]), length)
    members: list[list[dict]] = [[] for _ in fill]
    for r, into, by in zip(rows, bins.tolist(), offsets.tolist()):
        members[into] += [{"sequence": m["sequence"], "shift": m["shift"] + by} for m in r["members"]]
    go_on = np.zeros(len(fill), bool)
    go_on[still_open(fill, length)] = True
    kind = pa.list_(pa.struct([("sequence", pa.int64()), ("shift", pa.int64())]))
    return pa.table({"team": pa.array([table["team"][0].as_py() // FAN_IN] * len(fill), pa.int64()),
                     "fill": pa.array(fill), "members": pa.array(members, kind), "open": pa.array(go_on)})


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, tokens: bool = True,
                   remembered: int = CACHE_PIECES, keep_tables: bool = True) -> DataFrame:
    """Tokenize documents and place them in as few sequences as possible.

    A document is its tokens and a closing token 0. Only documents longer than a sequence
    are cut, into pieces of that length and a rest. One row per piece: doc_id, piece
    (from 0), start (the document's tokens before it), length, ids_crc32 (of the tokens as
    little-endian unsigned 32-bit integers), sequence_id and offset (its place; places
    leave no gap), and ids, the tokens themselves, if `tokens` is set. A null or empty
    text is the closing token alone. Only doc_id and text are read. `tokenizer_file`
    is a BPE tokenizer for lower-case words in JSON form, read where this is called.
    `remembered` is the number of words whose tokens a worker keeps: 300,000 take about
    100 MB, and more save time where memory allows. Workers keep them for their next task
    unless `keep_tables` is off, which leaves the memory to other jobs.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    fields = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "fill", "open", *(["ids"] if tokens else [])]
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long, open boolean"
              + ", ids array<int>" * tokens)

    def flush(rows: list[tuple], ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        columns = [np.array(c, np.int64) for c in zip(*rows)]
        bins, offsets, fill = best_fit(columns[3], length)
        go_on = np.zeros(len(fill), bool)
        go_on[still_open(fill, length)] = True
        columns[1] = columns[1].astype(np.int32)
        arrays = [pa.array(c) for c in (*columns, bins + first, offsets, fill[bins], go_on[bins])]
        if tokens:
            ends = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
        return pa.RecordBatch.from_arrays(arrays, fields), first + len(fill)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(definition, LowerCaseCodec, remembered)
        rows, ids, following = [], [], TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in chunks(batch):
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    data = codec.encode(text or "") + END
                    for piece, at in enumerate(range(0, len(data), 4 * length)):
                        cut = data[at:at + 4 * length]
                        rows.append((doc, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
                        if tokens:
                            ids.append(cut)
                if len(rows) >= (PIECES_AT_ONCE if not tokens else PIECES_AT_ONCE // 100):
                    out, following = flush(rows, ids, following)
                    rows, ids = [], []
                    yield out
        if not keep_tables:
            codec = None
            forget_codecs()
        if rows:
            yield flush(rows, ids, following)[0]

    placed = materialize(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(lean(run), schema))
    moving = placed.where("open and offset = 0").select(
        F.shiftright("sequence_id", 32).alias("team"), "fill",
        F.array(F.struct(F.col("sequence_id").alias("sequence"), F.lit(0).cast("long").alias("shift"))).alias("members"))
    teams = (moving.agg(F.max("team")).first()[0] or 0) + 1
    moving, done = moving.withColumn("team", F.expr(f"team div {FAN_IN}")), []
    while True:
        packed = materialize(moving.groupBy("team").applyInArrow(
            lambda table: _merge(table, length), "team long, fill long, members array<struct<sequence:long,shift:long>>, open boolean"))
        teams = -(-teams // FAN_IN)
        done.append(packed if teams <= 1 else packed.where("not open"))
        if teams <= 1:
            break
        moving = packed.where("open").drop("open")
    moves = None
    for part in done:
        part = part.select(F.col("members")[0]["sequence"].alias("into"), F.explode("members").alias("m")) \
            .select(F.col("m.sequence").alias("sequence_id"), "into", F.col("m.shift").alias("shift"))
        moves = part if moves is None else moves.union(part)
    columns = [c for c in fields if c not in ("fill", "open")]
    moved = placed.where("open").join(moves, "sequence_id") \
        .withColumns({"sequence_id": F.col("into"), "offset": F.col("offset") + F.col("shift")}).select(columns)
    return placed.where("not open").select(columns).union(moved)
