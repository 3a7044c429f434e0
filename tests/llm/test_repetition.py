"""Repetition rules against the same counts in plain Python."""

import re
from collections import Counter

from tests.llm.corpus import docs, documents, nothing
from trustpanel.llm.repetition import repetition_report


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_plain_python(docs):
    got = {r["doc_id"]: r for r in repetition_report(docs).collect()}
    for doc_id, text, *_ in documents():
        r, want = got[doc_id], counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_sound_texts_stay_and_repetitive_ones_go(spark):
    sound = " ".join(f"word{i}" for i in range(80))
    rows = [(1, sound), (2, sound + "\nthe same line\nthe same line"), (3, "again and again " * 40), (3, "again and again " * 40)]
    got = [(r["doc_id"], r["kept"]) for r in repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got) == [(1, True), (2, True), (3, False), (3, False)]


def test_each_ngram_length_has_its_own_limit(spark):
    def text(size, passage, times):
        """`size` words within one line, a passage of some words several times among them."""
        said = [" ".join([f"said{i:03}" for i in range(passage)] + [f"then{k:03}"]) for k in range(times)]
        return " ".join(said + [f"word{i:03}" for i in range(size - times * (passage + 1))])

    # 45, 12, 12 and 9 percent of the words are repeated; the last text is short and says one line twice.
    cases = [(text(200, 10, 9), False), (text(500, 10, 6), False), (text(500, 6, 10), True), (text(500, 9, 5), True), (text(60, 14, 2), True)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: (r["kept"], r["base_failed"]) for r in repetition_report(docs).collect()}
    assert got == {i: (kept, False) for i, (_, kept) in enumerate(cases)}


def test_no_rows(nothing):
    assert repetition_report(nothing).count() == 0
