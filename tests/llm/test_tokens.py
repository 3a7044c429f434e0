"""Encoding, counting and packing against the tokenizer libraries."""

import hashlib
import os
import random
import struct
import weakref
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpus import docs, documents, nothing
from trustpanel.llm.bpe_automaton import ByteLevelCodec, LowerCaseCodec, codec_for, encode_and_decode, forget_codecs
from trustpanel.llm.packing import best_fit, pack_documents
from trustpanel.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", "a", " a", "  a", "a  ", "a\n\n b", "a \n b\t\tc", "<|endoftext|>x <|endoftext|><|ENDOFTEXT|>", "it's I'LL 've", " 12 ³ ½ x²", "日本語 𐐀 e\u0301",
       "a\0b", "\xa0x \u3000 y", "aaaaaaaaaaaaaaaaaaaa", "\x1c\x1d x\x85y", "ΑΣ ΌΣΟΣ İI", "ﬁ Å", "a,.b ,c. d_, e!!, 1,5.", "\r\n", "\n\n\x1ca", "a,\x1f.", "x" * 5000 + "ing" * 3000]


def texts():
    rng = random.Random(1)
    signs = ["".join(rng.choice("ab ,.\n\t\r\x0b\x1c\x1d\x1e\x1f\x85\xa0\x00") for _ in range(rng.randrange(1, 12))) for _ in range(20000)]
    return ODD + signs + ["".join(rng.choice("abcdeéth in  \n.,'s=-0123ß日<EÉ_") for _ in range(rng.randrange(1, 60))) for _ in range(2000)]


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", ByteLevelCodec), ("word_bpe_49k.json", LowerCaseCodec)])
def test_ids_equal_the_library(name, kind):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as f:
        codec, library = kind(f.read()), Tokenizer.from_file(os.path.join(FOLDER, name))
    for text in texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), np.uint32).tolist() == want
        if kind is ByteLevelCodec:
            assert codec.decode(codec.encode(text)) == library.decode(want, skip_special_tokens=False)


def test_round_trip_digests(docs, nothing):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    got = {r["doc_id"]: r for r in encode_and_decode(docs, path).collect()}
    for d, text, *_ in documents():
        assert got[d]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_and_decode(nothing, path).count() == 0


def test_counts_equal_the_library(spark, nothing):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*enumerate(texts()), (-1, None)]
    for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, limit=9).collect():
        text = rows[r["doc_id"]][1] or ""
        want = len(library.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), want, want > 9)
    assert count_tokens(nothing, path).count() == 0


@pytest.mark.parametrize("partitions", [1, 40])
def test_packing_places_every_token_once(docs, partitions):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, by_doc, sequences = Tokenizer.from_file(path), {}, {}
    for r in pack_documents(docs.repartition(partitions), path).orderBy("piece").collect():
        assert zlib.crc32(struct.pack(f"<{r['length']}I", *r["ids"])) == r["ids_crc32"]
        assert r["start"] == len(by_doc.setdefault(r["doc_id"], []))
        by_doc[r["doc_id"]] += r["ids"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {d: library.encode(t or "", add_special_tokens=False).ids + [0] for d, t, *_ in documents()}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= 1.1 * sum(map(len, by_doc.values())) / 2048 + 2


def test_packing_no_rows(nothing):
    assert pack_documents(nothing, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_room():
    bins, offsets, fill = best_fit(np.array([7, 5, 3, 5]), 10)
    assert fill.tolist() == [10, 10] and bins[0] == bins[2] and bins[1] == bins[3] and offsets.tolist() == [0, 0, 7, 5]


def test_forgotten_codecs_leave_memory():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as f:
        codec = codec_for(f.read(), LowerCaseCodec)
    codec.encode("some words")
    tables = weakref.ref(codec)
    del codec
    forget_codecs()
    assert tables() is None
