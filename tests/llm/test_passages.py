"""Shared passages against all exact runs of 50 words."""

import re

import numpy as np

from tests.llm.corpus import docs, documents, nothing
from trustpanel.llm.passages import chain, shared_passages, without_passages


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_every_exact_run_is_covered(docs):
    first, runs = {}, {}
    for d, text, *_ in documents():
        words = words_of(text)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), d) < d:
                runs.setdefault(d, set()).update(range(i, i + 50))
    found, covered = shared_passages(docs).collect(), {}
    for r in found:
        assert r["source_doc_id"] < r["doc_id"] and r["end_word"] - r["start_word"] >= 50
        covered.setdefault(r["doc_id"], set()).update(range(r["start_word"], r["end_word"]))
    assert runs and all(places <= covered.get(d, set()) for d, places in runs.items())


def test_edited_passage_is_found_and_short_one_is_not(spark):
    passage = [f"p{i}" for i in range(80)]
    edited = passage[:30] + ["new"] + passage[31:55] + passage[57:]
    rows = [(1, " ".join([f"a{i}" for i in range(60)] + passage)), (2, " ".join(edited + [f"b{i}" for i in range(60)])),
            (3, " ".join([f"c{i}" for i in range(60)] + passage[:40]))]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["start_word"], r["end_word"], r["source_doc_id"], r["n_equal"]) for r in got] == [(2, 0, 78, 1, 77)]


def test_passage_with_a_long_insertion_is_one(spark):
    passage = [f"p{i}" for i in range(98)]
    longer = passage[:49] + [f"new{i}" for i in range(6)] + passage[49:]
    rows = [(1, " ".join([f"a{i}" for i in range(60)] + passage)), (2, " ".join(longer + [f"b{i}" for i in range(60)]))]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(2, 0, 104, 1, 60, 158, 98)]


def test_evenly_spread_edits_are_found(spark):
    rows = []
    for k in range(72):
        passage, edited, gap = [f"p{k}.{i}" for i in range(80)], [], 5 + k % 8
        for i, word in enumerate(passage):
            if i % gap < gap - 1:
                edited.append(word)
            else:
                edited += [[f"new{k}.{i}"], [], [word, f"new{k}.{i}"]][k // 8 % 3]
        rows += [(k, " ".join(passage + [f"a{k}.{i}" for i in range(60)])), (1000 + k, " ".join([f"b{k}.{i}" for i in range(60)] + edited))]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["source_doc_id"]) for r in got) == [(1000 + k, k) for k in range(72)]


def test_nearly_all_short_passages_with_many_edits_are_found(spark):
    """Every fifth word changed, the most that may count; the 44 words between the outer edits are left."""
    rows = []
    for k in range(200):
        passage = [f"p{k}.{i}" for i in range(50)]
        edited = [f"new{k}.{i}" if i % 5 == 2 else w for i, w in enumerate(passage)]
        rows += [(k, " ".join(passage + [f"a{k}.{i}" for i in range(60)])), (1000 + k, " ".join([f"b{k}.{i}" for i in range(60)] + edited))]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=44)
    assert len({r["doc_id"] for r in got.collect()}) >= 0.9 * 200


def test_copy_is_found_although_an_earlier_text_holds_its_parts(spark):
    passage = [f"p{i}" for i in range(50)]
    parts = passage[:30] + [f"a{i}" for i in range(60)] + passage[20:]
    rows = [(1, " ".join(parts)), (2, " ".join([f"b{i}" for i in range(60)] + passage)), (3, " ".join(passage + [f"c{i}" for i in range(60)]))]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(3, 0, 50, 2, 60, 110, 50)]


def test_cutting_keeps_columns_and_other_words(docs):
    found = shared_passages(docs)
    spans = {}
    for r in found.collect():
        spans.setdefault(r["doc_id"], set()).update(range(r["start_word"], r["end_word"]))
    left = without_passages(docs, found)
    assert left.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    for d, text, *_ in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [w for i, w in enumerate(words) if i not in spans.get(d, ())]
        if d in spans and not want:
            assert d not in texts
        else:
            assert re.findall(r"[^\x20\x09-\x0D]+", texts[d] or "") == want


def test_cutting_leaves_columns_of_any_name(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, 7, 8), (2, text + " rest", 7, 8)], "doc_id long, text string, _cuts int, _cut_id int")
    got = sorted(map(tuple, without_passages(docs, shared_passages(docs)).collect()))
    assert got == [(1, text, 7, 8), (2, "rest", 7, 8)]


def test_chain_follows_order_and_leaves_strays():
    assert sorted(map(len, chain(np.array([0, 10, 20, 30]), np.array([5, 15, 900, 35])))) == [1, 3]


def test_no_rows(nothing):
    assert shared_passages(nothing).count() == 0
