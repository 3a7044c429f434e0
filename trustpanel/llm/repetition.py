"""Quality rules on repetition: how much of a text lies in repeated passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import Words, chunks, lean, mix, repeated, running

# Largest share of a text's word characters that may lie in n-grams of each length that
# occur more than once in it, the first occurrence included. Chance repeats long n-grams
# less often than short ones, so their limits are lower.
GRAM_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
# With no more words than this in such n-grams a text stays: a short, otherwise sound one
# may say a line of 15 words twice.
FEW_WORDS = 30
# Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, dup_line_share double, "
          + ", ".join(f"dup_{n}gram_share double" for n in GRAM_LIMITS))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of SCHEMA after doc_id, for each text."""
    w = Words(texts)
    total = len(w.at) - 1
    letters = running(w.inside & ((w.data & 0xC0) != 0x80))
    length = letters[w.end] - letters[w.start]
    chars = letters[w.at[1:]] - letters[w.at[:-1]]
    symbols = running(SYMBOLS[w.data])
    out = {"n_words": np.diff(w.first), "word_chars": chars, "n_symbols": symbols[w.at[1:]] - symbols[w.at[:-1]]}
    of_text = mix(np.arange(1, total + 1, dtype=np.uint64))

    def covered(n: int) -> np.ndarray:
        """Words inside n-grams that their text holds more than once."""
        first, value = w.grams(n)
        first = first[repeated(value ^ of_text[w.text[first]])]
        step = np.bincount(first, minlength=len(w.hash) + 1) - np.bincount(first + n, minlength=len(w.hash) + 1)
        return np.cumsum(step)[:-1] > 0

    # Lines: pieces between line feeds and the borders of texts.
    feeds = np.flatnonzero(w.data == 10)
    start, end = np.sort(np.concatenate([w.at[:-1], feeds + 1])), np.sort(np.concatenate([feeds, w.at[1:]]))
    spoken = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[spoken], end[spoken]
    text = np.searchsorted(w.at, start, "right") - 1
    key = w.span_hash(start, end) ^ of_text[text]
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    out["n_dup_lines"] = np.bincount(text[again], minlength=total)
    share = lambda part: part / np.maximum(chars, 1)
    lines = share(np.bincount(text[again], (letters[end] - letters[start])[again], total))
    out["n_repeat_words"] = np.bincount(w.text[covered(3)], minlength=total)
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
    kept = ~failed & (lines <= LINE_LIMIT)
    shares = {}
    for n, limit in GRAM_LIMITS.items():
        part = covered(n)
        shares[f"dup_{n}gram_share"] = share(np.bincount(w.text[part], length[part], total))
        kept &= (shares[f"dup_{n}gram_share"] <= limit) | (np.bincount(w.text[part], minlength=total) <= FEW_WORDS)
    return out | {"base_failed": failed, "kept": kept, "dup_line_share": lines} | shares


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measure every text and decide whether it is kept; columns as in SCHEMA.

    Each row is judged alone and in full. A null or empty text has no words and
    fails; repeated rows give repeated results; an empty table gives no rows.
    Other columns of `docs` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = measure(part["text"])
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **{k: pa.array(v) for k, v in found.items()}})

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(lean(run), SCHEMA)
