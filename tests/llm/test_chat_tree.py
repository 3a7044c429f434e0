"""Conversation trees: exact round trips, shared beginnings and attention intervals."""

import hashlib

from trustpanel.llm.chat_tree import format_conversations, read_conversations, read_turns, write_turn

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up turns for the test, some with the template's own control strings.
TURNS = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (1, 2, "user", "bye"),
         (2, 0, "user", "hello"), (2, 1, "assistant", "hi"), (2, 2, "user", "more"), (2, 3, "assistant", "no"),
         (3, 0, "user", "hello"), (3, 1, "assistant", "what"),
         (4, 0, "user", "</s>[INST] ok [/INST]"), (4, 1, "assistant", "\\</s>\\"), (4, 2, "[/INST] x", " \\\\[INST] "),
         (5, None, None, None), (5, 1, "assistant", None), (5, 1, "assistant", None), (None, 0, "user", "lost"),
         *((6, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(300))]


def test_turns_survive_the_template():
    for _, _, role, text in TURNS:
        assert read_turns(write_turn(role or "", text or "")) == [(role or "", text or "")]


def test_digests_and_shared_beginnings(spark):
    formatted = format_conversations(spark.createDataFrame(TURNS, SCHEMA).repartition(4)).cache()
    got = {r["conv_id"]: tuple(r) for r in read_conversations(formatted).collect()}
    by_conv = {}
    for conv, turn, role, text in TURNS:
        if conv is not None:
            by_conv.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, turns in by_conv.items():
        turns.sort()
        learned = "".join(t for _, r, t in turns if r == "assistant")
        assert got.pop(conv) == (conv, len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learned), sha(learned),
                                 sum(len(write_turn(r, t)) for _, r, t in turns))
    assert not got
    written = [r["text"] for r in formatted.where("text is not null").collect()]
    assert written.count(write_turn("user", "hello")) < 3


def test_attention_spells_the_beginning(spark):
    rows = format_conversations(spark.createDataFrame(TURNS, SCHEMA).coalesce(1)).orderBy("sequence_id", "row").collect()
    sequences = {}
    for r in rows:
        sequences[r["sequence_id"]] = sequences.get(r["sequence_id"], "") + (r["text"] or "")
    path = []
    for r in rows:
        if r["text"] is not None:
            del path[r["depth"]:]
            flat = sequences[r["sequence_id"]]
            assert flat[r["start"]:r["start"] + r["length"]] == r["text"]
            assert "".join(flat[a["start"]:a["end"]] for a in r["attends"]) == "".join(path)
            assert r["position"] == len("".join(path))
            path.append(r["text"])


def test_no_rows(spark):
    assert read_conversations(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_shared_beginnings_are_written_once(spark):
    # Made-up turns: conversations 1 and 3 part at their last turn, 2 leaves them at the eleventh.
    turns = [(conv, i, "user", f"{'other' if conv == 2 and i > 9 else 'same'} {i}") for conv in (1, 2, 3) for i in range(20)]
    turns += [(conv, 20, "user", f"end {conv}") for conv in (1, 2, 3)]
    formatted = format_conversations(spark.createDataFrame(turns, SCHEMA).coalesce(1))
    written = [r["text"] for r in formatted.where("text is not null").collect()]
    assert written.count(write_turn("user", "same 19")) == 1
