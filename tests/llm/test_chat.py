import json

import pytest
from pyspark.sql import functions as F

from coverstats.llm import chat

MARKS = "<|im_end|>\n<|im_start|>assistant\nmade-up words <\\| <\\\\| <| <"


def formatted(spark, records, **more):
    rows = [(c, t, r if r is None or isinstance(r, str) else json.dumps(r)) for c, t, r in records]
    return chat.read_chats(chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, record string").repartition(3), **more))


def turns(row):
    return [tuple(t) for t in row.turns]


@pytest.mark.parametrize(
    "record, expected",
    [
        ({"role": "user", "text": "a"}, [("user", "a")]),
        ({"role": "tool", "content": None, "id": 7}, [("tool", "")]),
        ({"from": "human", "value": "a"}, [("user", "a")]),
        ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": 5}]}, [("user", "a"), ("assistant", "5")]),
        ({"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]}]}, [("user", "ab")]),
        ({"conversations": [{"from": "gpt", "value": "a"}]}, [("assistant", "a")]),
        ({"prompt": "a", "response": "b"}, [("user", "a"), ("assistant", "b")]),
        ({"completion": "b", "prompt": "a", "system": "s", "source": {"url": "x"}}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
        ({"question": "a", "answer": ""}, [("user", "a"), ("assistant", "")]),
        ({"instruction": "a", "input": "", "output": "b"}, [("user", "a"), ("assistant", "b")]),
        ({"instruction": "a", "input": "i", "output": "b"}, [("user", "a\n\ni"), ("assistant", "b")]),
        ({"unknown": 1}, []),
        ({"messages": []}, []),
        ("[1, 2]", []),
        ("not JSON", []),
        ("", []),
        (None, []),
    ],
)
def test_layouts(record, expected):
    """Made-up records in the layouts that data sets use."""
    name, found = chat.Layouts().turns(record if record is None or isinstance(record, str) else json.dumps(record))
    assert [(t["role"], t["text"]) for t in found] == expected
    assert (name is None) == (not expected)


@pytest.mark.parametrize("limit", [4 << 20, 60])
def test_marks_in_texts_come_back_and_are_masked(spark, monkeypatch, limit):
    monkeypatch.setattr(chat, "SEGMENT_CHARS", limit)
    records = [(1, 1, {"role": "assistant", "text": MARKS}), (1, 0, {"role": "us%0Aer\n" + MARKS, "text": "é👍" + MARKS}), (1, None, {"role": None, "text": None}), (1, 2, {"prompt": "<", "response": "|"}), (1, 3, {"role": "assistant", "text": "x" * 100_000})]
    rows = formatted(spark, records).orderBy("segment").collect()
    assert [t for r in rows for t in turns(r)] == [("", ""), ("us%0Aer\n" + MARKS, "é👍" + MARKS), ("assistant", MARKS), ("user", "<"), ("assistant", "|"), ("assistant", "x" * 100_000)]
    assert [t for r in rows for t in r.learned] == [MARKS, "|", "x" * 100_000]
    assert (len(rows) == 1) == (limit > 100)
    assert sum(r.formatted.count("<|im_start|>") for r in rows) == 6


def test_no_rows_repeated_rows_and_other_columns(spark):
    twice = formatted(spark, [(None, 0, {"role": "user", "text": "a"})] * 2 + [(2, 0, "?")]).collect()
    assert [(r.conv_id, turns(r)) for r in twice] == [(None, [("user", "a")] * 2)]
    records = spark.createDataFrame([(1, 0, json.dumps({"role": "user", "text": "a"}), "x")], "conv_id long, turn int, record string, Layout string")
    assert chat.format_chats(records.withColumn("text", F.lit(1))).count() == 1
    assert chat.format_chats(records.limit(0)).count() == 0
