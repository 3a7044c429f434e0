"""Token counts of whole texts without encoding every word again.

Most words of a corpus are a few frequent ones. A compact table of those words' token
counts, made from a sample of texts, goes to every task; what it lacks is encoded once
and kept in the worker's own table. Nothing but the counts leaves a task. The tables
only save work: each count is the one the tokenizer gives.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe_automaton import PieceTable
from .words import chunks

LIMIT = 4096
# Texts read for the table of frequent words, none longer than the characters given,
# and the table's size.
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 20_000
FREQUENT_WORDS = 20_000

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
# The vocabulary's sign for a space.
SPACE = "▁"


class PieceCounter:
    """Counts a sentencepiece BPE model's tokens word by word.

    No token of the model runs over a space that follows a letter, or over a line feed
    if no token but its byte has one; the constructor checks both.
    """

    def __init__(self, model: bytes, frequent: tuple[str, bytes] = ("", b"")):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.by_word = not any(SPACE in t.lstrip(SPACE) or "\n" in t for t in tokens) and len(self.library.encode("a")) == 1
        self.frequent = dict(zip(frequent[0].split("\0"), frequent[1]))
        self.words = PieceTable(self._count)

    def _count(self, word: str) -> int:
        known = self.frequent.get(word)
        if known is not None:
            return known
        if word[:1] == "\n":
            # The model puts a space before a text, which is not there after a line feed.
            return len(self.library.encode(word)) - 1
        return len(self.library.encode(word[1:])) if len(word) > 1 else len(word)

    @staticmethod
    def cut(text: str) -> list[str]:
        """The text's words, each with the space or line feed before it."""
        return (" " + text).replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.by_word or "\0" in text or SPACE in text or "  " in text or text[0] == " ":
            return len(self.library.encode(text))
        return sum(map(self.words.__getitem__, self.cut(text)))


_counters: dict[str, PieceCounter] = {}


def frequent_words(docs: DataFrame, model: bytes) -> tuple[str, bytes]:
    """The most frequent words of a sample of texts, and their token counts as bytes."""
    share = max(1, docs.count() // SAMPLE_TEXTS)
    texts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).where(F.length("text") <= SAMPLE_CHARS) \
        .select("text").limit(2 * SAMPLE_TEXTS).toArrow()["text"].to_pylist()
    seen = Counter(word for text in texts for word in PieceCounter.cut(text) if "\0" not in text)
    counter = PieceCounter(model)
    table = [(word, n) for word, _ in seen.most_common(FREQUENT_WORDS) if (n := counter.words[word]) < 256]
    return "\0".join(w for w, _ in table), bytes(n for _, n in table)


def count_tokens(docs: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed a limit.

    `model_file` is a sentencepiece BPE model, read where this is called; no begin or end
    tokens are counted. A null text is empty: no bytes, no tokens. Only doc_id and text
    are read.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    with open(model_file, "rb") as f:
        model = f.read()
    frequent = frequent_words(docs, model)
    key = hashlib.sha256(model + repr(frequent).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(model, frequent)
        count = _counters[key].count
        for batch in batches:
            for part in chunks(batch):
                texts = [t or "" for t in part["text"].to_pylist()]
                tokens = [count(t) for t in texts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    return docs.mapInArrow(run, SCHEMA)
