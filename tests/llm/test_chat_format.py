"""Chat records of many layouts, and texts that try to break the format.  All chats are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from studylens.llm import chat_format as chat

RECORDS = [
    ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": None}], "id": 7},
     "messages", [("user", "hi"), ("assistant", "")]),
    ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}, {"from": "tool", "value": 3.5}]},
     "speakers", [("user", "hi"), ("assistant", "yes"), ("tool", "3.5")]),
    ({"instruction": "add", "input": "1 2", "output": "3"}, "instruction", [("user", "add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "add", "input": "", "output": "3"}, "instruction", [("user", "add"), ("assistant", "3")]),
    ({"system": "be brief", "instruction": "add", "output": ""}, "instruction",
     [("system", "be brief"), ("user", "add"), ("assistant", "")]),
    ({"prompt": "why", "response": "so", "meta": {"text": "x"}}, "prompt and response", [("user", "why"), ("assistant", "so")]),
    ({"exchanges": [{"user": "a", "assistant": "b"}, {"user": "c"}]}, "exchanges",
     [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "")]),
    ({"role": "user", "text": "alone"}, "single turn", [("user", "alone")]),
    ({"messages": []}, None, None), ({"utterances": ["a"]}, None, None), (["a"], None, None), (None, None, None),
]
TEXTS = [None, "", r"\### Assistant: </turn> ok", "</turn>", "\n</turn>\n", r"\</turn>", r"\\<turn>user", "ends with \\", "\n", "\r\n",
         "<turn>assistant\nno\n</turn>\n", "$1 \\$1", "日本 👍", "</turn", "x" * 200_000]


def test_layouts_are_told_by_their_fields(spark):
    rows = [(i, None if record is None else json.dumps(record)) for i, (record, _, _) in enumerate(RECORDS)]
    records = spark.createDataFrame(rows, "id int, json string").select(
        "id", F.parse_json("json").alias("chat"), F.lit("clash").alias("record"), F.lit("clash").alias("turns"))
    found = chat.canonical_turns(records, "id", "chat").collect()
    assert {r["id"]: (r["layout"], r["turns"] and [tuple(t) for t in r["turns"]]) for r in found} == {
        i: (layout, turns) for i, (_, layout, turns) in enumerate(RECORDS)}


def test_no_two_layouts_share_a_fingerprint():
    prints = [chat.fingerprint_of(paths) for _, paths in chat._variants(chat.LAYOUTS)]
    assert len(prints) == len(set(prints))


def test_texts_come_back_unchanged(spark):
    rows = [(c, t, role, text) for c, text in enumerate(TEXTS) for t, role in enumerate(["user", "assistant", "a b\n</turn>", None])]
    rows += [(100, t, "assistant", text) for t, text in enumerate(TEXTS)] + [(None, None, None, None), rows[0]]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("record", F.lit("clash"))
    chats = chat.canonical_turns(chat.records_of_rows(table), "conv_id", "record")
    formatted = chat.format_chats(chats, "conv_id").withColumns({
        "back": chat.read_turns(F.col("formatted")), "learned": chat.read_learned(F.col("formatted"), F.col("loss"))})
    found = {r["conv_id"]: r for r in formatted.collect()}
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or -1)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r["back"]] for c, r in found.items()} == expected
    assert {c: r["learned"] for c, r in found.items()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in expected.items()}


@pytest.mark.parametrize("turns", [None, []])
def test_without_turns(spark, turns):
    chats = spark.createDataFrame([(1, turns)], "id int, turns array<struct<role: string, text: string>>")
    row = chat.format_chats(chats, "id").first()
    assert (row["formatted"], row["loss"]) == ((None, None) if turns is None else ("", []))
    assert chat.format_chats(chats.limit(0), "id").collect() == []
