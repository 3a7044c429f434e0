"""Byte-pair encoding and decoding by an automaton over tokens.

The automaton reads tokens. It starts with one state and an arc for every single
symbol. Each merge (left, right) then adds a gadget: left's arcs lead to a copy of
their target that lacks the arc `right`, and an arc for the merged token takes the
place of the two steps. A path that spells a word is then the word's encoding, and the
only one. Copies are not written out, as states times arcs would be billions: a state
keeps what its gadget took away, and whether it has an arc follows from the gadgets'
order.

Words are read byte by byte through a transition table, whose entries are worked out when
first needed. A state of the table tells which tokens may end where the reading stands.
Each beginning of a word has one encoding, so just one of them has an arc from the last
token before it. The last tokens, followed back from the word's end, are its encoding.
Decoding emits the arcs' labels.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .words import chunks

# How the byte-level tokenizer family cuts a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space that stands before more white space, or doubled at the end: one word. Unlike
# here, the separators U+001C to U+001F are white space to Python's own expressions.
EXTRA_SPACE = re.compile(r"([^\S\x1c-\x1f]+(?=[^\S\x1c-\x1f][\S\x1c-\x1f])|[^\S\x1c-\x1f]{2,}\Z)")
# A comma or point next to another sign, or after white space.
SIGNS = re.compile(r"[,.](?:[^\w\s]|[_\x1c-\x1f])|(?:\W|_)[,.]")
# Beyond this letter, Unicode versions differ on what is a letter, so the library cuts.
LATIN = "\u024f"
_library_cut = ByteLevel(add_prefix_space=False, use_regex=True)
# Pieces of text whose encodings a worker remembers at once.
CACHE_PIECES = 300_000
# Ends a word's last symbol in vocabularies that mark it; no UTF-8 text has this byte.
WORD_END = b"\xff"

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies:
    printable Latin-1 stands for itself, the other bytes follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class PieceTable(dict):
    """What a function gives for pieces of text or other keys, for as many as fit."""

    def __init__(self, make: Callable, limit: int = CACHE_PIECES):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, piece: str):
        if len(self) >= self.limit:
            self.clear()
        value = self[piece] = self.make(piece)
        return value


class State(dict):
    """A state of the transition table: the next state for each byte met here so far.

    read is the longest end of the bytes so far that some token begins with or equals;
    tokens are those that end here, with their lengths, longest first.
    """

    __slots__ = ("automaton", "read", "tokens")

    def __init__(self, automaton: Automaton, read: bytes):
        super().__init__()
        self.automaton, self.read = automaton, read
        self.tokens = [(automaton.numbers[read[k:]], len(read) - k) for k in range(len(read)) if read[k:] in automaton.numbers]

    def __missing__(self, byte: int) -> State:
        state = self[byte] = self.automaton.state_after(self.read + bytes((byte,)))
        return state


class Automaton:
    """labels: the bytes of each token; encode() follows the transition table over a word's bytes."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str = ""):
        letters = byte_letters()

        def spell(token: str) -> bytes:
            mark = WORD_END if word_end and token.endswith(word_end) else b""
            return bytes(letters[c] for c in (token[:-len(word_end)] if mark else token)) + mark

        self.labels: dict[int, bytes] = {}
        for token, number in vocabulary.items():
            try:
                self.labels[number] = spell(token)
            except KeyError:
                self.labels[number] = token.encode()
        # The gadget that made each token, as (its rank, left, right), and each pair's rank.
        self.made: dict[int, tuple[int, int, int]] = {}
        self.taken: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            # Without the arc there is no path to shorten, and the merge never applies.
            if whole not in self.made and self.follows(a, b):
                self.made[whole] = (rank, a, b)
            self.taken[a, b] = rank
        single = {n: s for n, s in self.labels.items() if len(s.removesuffix(WORD_END)) == 1}
        self.numbers = {s: n for n, s in self.labels.items() if n in self.made or n in single}
        # What tokens begin with; the table has at most one state for each.
        self.begun = {spelled[:n] for spelled in self.numbers for n in range(1, len(spelled) + 1)}
        self.states: dict[bytes, State] = {}
        self.start = self.state_after(b"")
        # Whether there is an arc, by the state's token and the next one as one number.
        self.arcs = PieceTable(lambda pair: self.follows(pair >> 32, pair & 0xFFFFFFFF))

    def state_after(self, read: bytes) -> State:
        while read and read not in self.begun:
            read = read[1:]
        if read not in self.states:
            self.states[read] = State(self, read)
        return self.states[read]

    def follows(self, a: int, b: int) -> bool:
        """Whether the state after token a has an arc for token b."""
        limit = float("inf")
        while True:
            rank = self.taken.get((a, b))
            if rank is not None and rank < limit:
                return False
            older, newer = self.made.get(a), self.made.get(b)
            if newer and (not older or newer[0] >= older[0]):
                # b's arc was added where its left part had one, after that gadget's removal.
                limit, b = newer[0] + 1, newer[1]
            elif older:
                # a's state is the one its right part led to before the gadget.
                limit, a = older[0], older[2]
            else:
                return True

    def encode(self, word: bytes) -> list[int]:
        """Token numbers of a word that was split off before merging."""
        token = self.numbers.get(word)
        if token is not None:
            return [token]
        # The last token of each beginning of the word, -1 for the empty one.
        state, last, arcs = self.start, [-1], self.arcs
        for end, byte in enumerate(word, 1):
            state = state[byte]
            for token, size in state.tokens:
                before = last[end - size]
                if before < 0 or arcs[before << 32 | token]:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no encoding for {word!r}")
        at, path = len(word), []
        while at:
            path.append(last[at])
            at -= len(self.labels[last[at]])
        return path[::-1]


def _signs_apart(text: str, mark: str) -> str:
    """The text with a mark before commas and points that are words of their own, which
    leaves fewer different pieces; beside other signs they belong to those."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if SIGNS.search(text) else text.replace(",", mark + ",").replace(".", mark + ".")


class ByteLevelCodec:
    """Encoding and decoding as a byte-level tokenizer's definition (its JSON text) says."""

    split = SPLIT
    word_end = b""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.automaton = Automaton(spec["model"]["vocab"], spec["model"]["merges"], spec["model"]["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.labels = self.automaton.labels | {n: s.encode() for s, n in self.special.items()}
        self.pieces = PieceTable(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        if piece and max(piece) > LATIN:
            return self._encode_rare(piece)
        words = self.split.findall(piece)
        if len(words) != 1:
            return b"".join(map(self.pieces.__getitem__, words))
        return self._encode_word(words[0])

    def _encode_word(self, word: str) -> bytes:
        ids = self.automaton.encode(word.encode() + self.word_end)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_rare(self, piece: str) -> bytes:
        return b"".join(self._encode_word(piece[a:b]) for _, (a, b) in _library_cut.pre_tokenize_str(piece))

    def encode(self, text: str) -> bytes:
        """Token numbers as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return b"".join(struct.pack("<I", self.special[t]) if t in self.special else self._encode_plain(t)
                            for t in self.cut.split(text) if t)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if "\0" in text:
            return self._encode_piece(text)
        # Single white space starts a new word, so what lies between is encoded alone.
        parts = EXTRA_SPACE.split(_signs_apart(text, "\0"))
        for k in range(0, len(parts), 2):
            parts[k] = parts[k].replace(" ", "\0 ").replace("\n", "\0\n\0")
        return b"".join(map(self.pieces.__getitem__, "\0".join(parts).split("\0")))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I").tolist())).decode("utf-8", "replace")


class LowerCaseCodec(ByteLevelCodec):
    """Encoding for vocabularies of lower-case words with marked ends, without white space."""

    split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    word_end = WORD_END

    def __init__(self, definition: str):
        super().__init__(definition)
        self.definition, self.library = definition, None

    def _encode_rare(self, piece: str) -> bytes:
        if self.library is None:
            self.library = Tokenizer.from_str(self.definition)
            self.library.encode_special_tokens = True
        ids = self.library.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, text: str) -> bytes:
        # Letter by letter: a capital sigma does not depend on its place here.
        text = text.replace("\u03a3", "\u03c3").lower()
        text = _signs_apart(text, " ").replace("\n", " ")
        return b"".join(map(self.pieces.__getitem__, text.split(" ")))


_codecs: dict[tuple[type, str], ByteLevelCodec] = {}


def codec_for(definition: str, kind: type = ByteLevelCodec, remembered: int = CACHE_PIECES) -> ByteLevelCodec:
    """One codec for each definition and Python worker, which remembers so many pieces."""
    key = kind, hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = kind(definition)
    _codecs[key].pieces.limit = remembered
    return _codecs[key]


def forget_codecs() -> None:
    """Free the memory of this Python worker's codecs, once no variable holds one."""
    _codecs.clear()
    # A codec's parts refer to each other, so only a collection frees them.
    gc.collect()


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text, decode it again, and give the digests of both.

    `tokenizer_file` is a byte-level BPE tokenizer in JSON form, read where this is
    called. Special tokens written in a text count as those tokens. A null text is
    empty: no tokens. Only doc_id and text are read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(definition)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for part in chunks(batch):
                ids = [codec.encode(t or "") for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_sha256": pa.array(map(digest, ids), pa.string()),
                    "decoded_sha256": pa.array([digest(codec.decode(x).encode()) for x in ids], pa.string())})

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, SCHEMA)
