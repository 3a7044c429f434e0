"""SimHash groups against comparing all pairs in plain Python."""

import random
import re

import numpy as np
import xxhash

from tests.llm.corpus import docs, documents, nothing
from trustpanel.llm import simhash, words
from trustpanel.llm.simhash import fingerprint, links_in_lists, postings, similar_fingerprint_groups


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def all_pairs(prints):
    """Smallest doc_id in reach, by comparing every two fingerprints."""
    label = {d: d for d in prints}
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_groups_equal_all_pairs(docs):
    prints = {d: plain_fingerprint(t) for d, t, *_ in documents()}
    label = all_pairs(prints)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in similar_fingerprint_groups(docs).collect()}
    assert got == {d: (f"{p:016x}", label[d]) for d, p in prints.items()}
    assert len(set(label.values())) < len(set(prints.values()))


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(words.pieces, "__defaults__", (64,))
    for text in [" ".join(["x" * 300, "y", "z"] * 3), *(t for _, t, *_ in documents()[:60])]:
        assert fingerprint(text) == plain_fingerprint(text)


def near_prints(rng, count):
    """Made-up fingerprints in dense clouds, edge bits included."""
    found = {0, (1 << 64) - 1, 1 << 63, 1}
    while len(found) < count:
        base = rng.choice([0x0123456789ABCDEF, 0xF000000000000001, rng.getrandbits(64)])
        for _ in range(rng.randrange(6)):
            base ^= 1 << rng.randrange(64)
        found.add(base)
    return {i: p for i, p in enumerate(sorted(found, key=lambda p: rng.random()))}


def test_the_index_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HELD_PAIRS", 10)
    prints = near_prints(random.Random(6), 700)
    rows = [(i, p - (p >> 63 << 64)) for i, p in prints.items()]
    listed = postings(spark.createDataFrame(rows, "first long, print long")).orderBy("term").toPandas()
    assert len(listed) == 28 * len(rows)
    first = listed["first"].to_numpy()
    a, b = links_in_lists(listed["term"].to_numpy(), listed["print"].to_numpy().view(np.uint64))
    label = {i: i for i in prints}
    for x, y in zip(first[a].tolist(), first[b].tolist()):
        low, high = sorted((label[x], label[y]))
        label = {k: low if v == high else v for k, v in label.items()}
    assert label == all_pairs(prints)


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "one two three"), (5, "one two three"), (5, "one two three"), (None, "nothing like it"), (3, None), (4, "")]
    got = similar_fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 5), (5, 5), (5, 5), (None, None), (3, 3), (4, 3)], key=str)


def test_no_rows(nothing):
    assert similar_fingerprint_groups(nothing).count() == 0
