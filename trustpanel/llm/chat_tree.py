"""Format conversations as prefix trees, so that shared beginnings appear once.

Conversations that begin with the same turns are brought next to each other by sorting.
Each task then walks its sorted turns and writes a tree's nodes, one per turn, depth
first into training sequences; a turn that the conversation before has at the same place
is not written again. Every node tells which positions its text takes, counted along its
own conversation, and which stretches of the sequence it attends to besides itself.
Offsets and positions count characters of the formatted text. Each node begins with a
control string, so a tokenizer can encode it by itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.operators.ordering import with_position

# A turn is written as "[INST] role [/INST] text </s>". Where these strings stand in a
# role or text, a backslash goes before them, after any that they have already; a control
# string of the template never follows a backslash.
TURN = "[INST] {} [/INST] {} </s>"
CONTROL = r"(?:</s>|\[/?INST\])"
_ESCAPE, _UNESCAPE = re.compile(rf"(\\*{CONTROL})"), re.compile(rf"\\(\\*{CONTROL})")
_PARSE = re.compile(rf"\[INST\] (.*?) (?<!\\)\[/INST\] (.*?) (?<!\\)</s>", re.S)

LEARNED_ROLE = "assistant"
# A sequence that is this long ends with the conversation.
SEQUENCE_CHARS = 1_000_000

FORMATTED = ("sequence_id long, row long, depth int, start long, length long, position long, "
             "attends array<struct<start:long,end:long>>, text string, conv_id long")
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_INTERVALS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def write_turn(role: str, text: str) -> str:
    return TURN.format(_ESCAPE.sub(r"\\\1", role), _ESCAPE.sub(r"\\\1", text))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that were written."""
    return [tuple(_UNESCAPE.sub(r"\1", part) for part in m.groups()) for m in _PARSE.finditer(formatted)]


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write conversations (conv_id, turn, role, text) as trees; columns as in FORMATTED.

    Rows with text are nodes in the order of `row`. After its last turn each conversation
    has a row with its conv_id and no text, whose depth is its number of turns; those turns
    are the latest nodes above that row at each depth. Turns go by number, then by role and
    text; a null number comes first, repeated turns stay, null texts and roles are empty.
    Rows without conv_id are left out.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("conv_id is not null")
    # Conversations are put in order by all their turns, in one row each; the turns then follow by place.
    said = F.sort_array(F.collect_set(F.struct("turn", F.xxhash64("role", "text").alias("said")))).getField("said")
    places = with_position(turns.groupBy("conv_id").agg(said.alias("path")), ["path", "conv_id"], "place").select("conv_id", "place")
    ordered = turns.join(places, "conv_id").repartitionByRange("place") \
        .sortWithinPartitions("place", "turn", "role", "text").select("conv_id", "role", "text")
    names = [f.split()[0] for f in FORMATTED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), _INTERVALS, pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, row, cursor = TaskContext.get().partitionId() << 32, 0, 0
        # The path to the last node: digest, position after it, and what its children attend to.
        path: list[tuple[bytes, int, tuple[tuple[int, int], ...]]] = []
        conv, depth, shared = None, 0, True
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conv:
                    if conv is not None:
                        out.append((sequence, row, depth, cursor, 0, 0, None, None, conv))
                        row += 1
                    conv, depth, shared = conv_id, 0, True
                    if cursor >= SEQUENCE_CHARS:
                        sequence, row, cursor, path = sequence + 1, 0, 0, []
                written = write_turn(role, text)
                digest = hashlib.blake2b(written.encode(), digest_size=16).digest()
                shared = shared and depth < len(path) and path[depth][0] == digest
                if not shared:
                    del path[depth:]
                    _, position, attends = path[-1] if path else (b"", 0, ())
                    out.append((sequence, row, depth, cursor, len(written), position, [{"start": a, "end": b} for a, b in attends], written, None))
                    end = cursor + len(written)
                    joined = attends and attends[-1][1] == cursor
                    path.append((digest, position + len(written), (*attends[:-1], (attends[-1][0], end)) if joined else (*attends, (cursor, end))))
                    row, cursor = row + 1, end
                depth += 1
            if out:
                yield _batch(out, names, types)
        if conv is not None:
            yield _batch([(sequence, row, depth, cursor, 0, 0, None, None, conv)], names, types)

    return ordered.mapInArrow(run, FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and describe each one; columns as in DIGESTS.

    turns_sha256 covers role, line feed, text, line feed of every turn; loss_chars and
    loss_sha256 cover the texts that a model learns from, the assistant's.
    """
    names = [f.split()[0] for f in DIGESTS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each depth: digests so far, characters learned from, characters in all.
        path: list[tuple] = []
        nothing = (hashlib.sha256(), hashlib.sha256(), 0, 0)
        for batch in batches:
            out = []
            for depth, text, conv_id in zip(*(batch[c].to_pylist() for c in ("depth", "text", "conv_id"))):
                if text is None:
                    turns, learned, chars, total = path[depth - 1] if depth else nothing
                    out.append((conv_id, depth, turns.hexdigest(), chars, learned.hexdigest(), total))
                    continue
                del path[depth:]
                turns, learned, chars, total = path[-1] if path else nothing
                turns, learned = turns.copy(), learned.copy()
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    if role == LEARNED_ROLE:
                        learned.update(said.encode())
                        chars += len(said)
                path.append((turns, learned, chars, total + len(text)))
            if out:
                yield _batch(out, names, types)

    return formatted.select("sequence_id", "row", "depth", "text", "conv_id") \
        .repartition("sequence_id").sortWithinPartitions("sequence_id", "row").mapInArrow(run, DIGESTS)
