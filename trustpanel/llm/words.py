"""Words, lines and word n-grams of many texts at once, as flat numpy arrays.

Tasks hand whole Arrow batches to these helpers. A word is a run of characters
other than the space and the control characters 0x09 to 0x0D, so it can be found
on the UTF-8 bytes. Hashes have 64 bits and only compare texts; two different
words or n-grams meet with a probability of about 2**-64.
"""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Texts handled at once by one task; a longer single text is handled alone.
CHUNK_BYTES = 1 << 18

_GAP = re.compile(rb"[\x20\x09-\x0D]")
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        step = np.full(max(n, CHUNK_BYTES + 1), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = 1
        _powers[kind] = np.multiply.accumulate(step)
    return _powers[kind][:n]


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold at most `limit` bytes of text, or one row."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    row, before = 0, 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(row, stop - row)
        row, before = stop, int(ends[stop - 1])


def pieces(text: bytes, limit: int = CHUNK_BYTES) -> Iterator[bytes]:
    """A long text in pieces of about `limit` bytes that part no word; a longer word stays whole."""
    at = 0
    while len(text) - at > limit:
        cut = _GAP.search(text, at + limit)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another and each text's borders; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def running(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sums of the values before each place, and of all."""
    out = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=out[1:], dtype=dtype)
    return out


class Words:
    """The words of several texts.

    text: the number of the word's text; start, end: its bytes; hash: 64 bits;
    first: the number of each text's first word, and of all words.
    """

    def __init__(self, texts: pa.Array, letters: np.ndarray = SAME):
        raw, self.at = utf8(texts)
        self.data = raw if letters is SAME else letters[raw]
        n = len(raw)
        inside = ~SPACE[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = self.at[:-1][self.at[:-1] < self.at[1:]]
        begins[filled] = inside[filled]
        last = self.at[1:][self.at[:-1] < self.at[1:]] - 1
        ends[last] = inside[last]
        self.inside = inside
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.at)
        self.text = np.repeat(np.arange(len(self.at) - 1), np.diff(self.first))
        self._sums = running(_BYTE[self.data] * _power("up", n), np.uint64)
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from start to end."""
        raw = (self._sums[end] - self._sums[start]) * _power("down", len(self.data) + 1)[start]
        return mix(raw + (end - start).astype(np.uint64))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of n words within one text."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        value = np.full(count, n, np.uint64)
        for k in range(n):
            value *= np.uint64(0xD6E8FEB86659FD93)
            value += self.hash[k:k + count]
        whole = np.flatnonzero(self.text[:count] == self.text[n - 1:])
        return whole, mix(value[whole])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    out = np.zeros(len(keys), bool)
    if len(twice):
        # A small table of key remainders leaves few keys for the search.
        seen = np.zeros(1 << 16, bool)
        seen[twice & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(seen[keys & np.uint64(0xFFFF)])
        near = np.searchsorted(twice, keys[maybe])
        out[maybe] = twice[np.minimum(near, len(twice) - 1)] == keys[maybe]
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables that never part rows of equal, neighbouring values in a column.

    For partitions sorted by that column: memory stays near one batch plus the
    largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch[column][-1]
        if batch[column][0] == last and (not held or held[-1][column][-1] == last):
            held.append(batch)
            continue
        value = batch[column].to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(value[1:] != value[:-1])[-1]) + 1 if value[0] != value[-1] else 0
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def release_memory() -> None:
    """Give the system back what this process has freed, as Arrow and the C library keep it."""
    pa.default_memory_pool().release_unused()
    # Not every C library has this function; the others decide for themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def lean(run: Callable) -> Callable:
    """The task function, after which the Python worker gives up memory that nothing uses.

    Workers wait for their next task beside the executor's other work, and what a task has
    freed would stay with them: about as much as the worker's own code takes.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return task


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text a function over several texts wants kept, with all columns.

    Each row is judged where it is read, so no text moves between machines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield part.filter(pa.array(keep(part["text"]), pa.bool_()))

    return docs.mapInArrow(lean(run), docs.schema)
