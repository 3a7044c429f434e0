"""The similarity join against comparing all pairs, and its tiles on made-up sets."""

import random
import re

import numpy as np

from tests.llm.corpus import docs, documents, nothing
from trustpanel.llm import similar_texts
from trustpanel.llm.similar_texts import links_in_tile, similar_text_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups(sets):
    """Smallest reachable key by comparing every pair."""
    label = {k: k for k in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_groups_equal_all_pairs(docs):
    sets = {d: shingles(t) for d, t, *_ in documents()}
    label = groups(sets)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_text_groups(docs).collect()}
    assert got == {d: (len(s), label[d]) for d, s in sets.items()}


def test_a_large_group_of_near_copies_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "TILE_TEXTS", 16)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(120):
        own = words.copy()
        own[rng.randrange(150)] = f"own{i}"
        rows.append((i, " ".join(own)))
    got = {r["doc_id"]: r["component_id"] for r in similar_text_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == groups({i: shingles(t) for i, t in rows})


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 48, 300, dtype=np.uint64))
    sets = [np.unique(np.concatenate([rng.choice(base, 250, replace=False), rng.integers(0, 1 << 48, k, dtype=np.uint64)])) for k in range(0, 60, 2)]
    label = groups({i: set(s.tolist()) for i, s in enumerate(sets)})
    linked = links_in_tile(np.arange(len(sets)), np.zeros(len(sets), np.int64), sets)
    assert all(label[a] == label[b] for a, b in linked)
    assert len(linked) == len(sets) - len(set(label.values()))


def test_no_rows(nothing):
    assert similar_text_groups(nothing).count() == 0
