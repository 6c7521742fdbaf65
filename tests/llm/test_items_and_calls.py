"""Benchmark search and tool-call linking. All texts, items and chats are made up for the tests."""

import json
import random

import numpy as np

from demandscope.llm import decontamination as leaks
from demandscope.llm import tool_calls


def test_search_scores_equal_exhaustive_scoring():
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    index = leaks.build_index([(str(i), " ".join(rnd.choices(words, k=rnd.randint(2, 30))), None) for i in range(300)])
    for _ in range(50):
        terms = rnd.sample(range(len(index.postings)), 60)
        scores = np.zeros(300)
        for t in terms:
            scores[index.postings[t].items] += index.postings[t].scores
        found = dict(leaks.retrieve(index, terms, 0.15))
        assert set(found) == set(np.flatnonzero(scores >= 0.15).tolist())
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found.items())


def test_leaks_are_found_in_long_and_odd_texts(spark):
    rnd = random.Random(2)
    noise = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=4)) for _ in range(n))
    item, other = noise(40), noise(12)
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "one")], "item_id long, text string")
    texts = [None, "", "one", noise(500), f"{noise(333)} {item.upper()}. {noise(100)}", f"{other}, {noise(3)}", item[: len(item) // 2], noise(5000) + " " + item]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()}
    assert found == {(4, "1"), (5, "2"), (7, "1")}
    assert sorted(r.doc_id for r in leaks.without_leaks(docs, items).collect()) == [0, 1, 2, 3, 6]
    assert leaks.without_leaks(docs, items.limit(0)).count() == len(texts) and leaks.find_leaks(docs.limit(0), items).count() == 0


def test_leaks_are_found_in_scripts_without_blanks(spark):
    items = ["一个农夫有十七只羊除了九只以外都死了还剩几只", "ชาวนามีแกะสิบเจ็ดตัวตายหมดยกเว้นเก้าตัว", "one\u2003farmer\u2014had\u00a0seventeen\u2026sheep\u3000and\u00a0two\u2014dogs"]
    texts = [f"前文。{items[0]}后文", f"ก่อน{items[1]}หลัง", "The one farmer had seventeen sheep and two dogs.", "今天天气很好我们去公园散步"]
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = leaks.find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, "0"), (1, "1"), (2, "2")}


def test_scores_do_not_depend_on_blocks_of_items(spark, monkeypatch):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(12)], k=rnd.randint(8, 30))) for _ in range(60)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    search = lambda: sorted(leaks.find_leaks(items.withColumnRenamed("item_id", "doc_id"), items).collect())
    whole = search()
    monkeypatch.setattr(leaks, "ITEM_BLOCK", 7)
    parted = search()
    assert len(whole) >= 60 and [r[:2] for r in parted] == [r[:2] for r in whole]
    assert np.allclose([r.score for r in parted], [r.score for r in whole])


def test_short_items_and_answers_are_found(spark):
    rnd = random.Random(4)
    noise = lambda n: ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]
    asked = [(i, " ".join(noise(n)), " ".join(noise(m)) or None) for i, (n, m) in enumerate((n, m) for n in range(1, 9) for m in range(4) if n + m > 1)]
    items = spark.createDataFrame(asked, "item_id long, text string, answer string")
    texts = [" ".join([*noise(50), question, *([answer] if answer else []), *noise(50)]) for _, question, answer in asked]
    texts += [" ".join([*noise(50), question, *noise(50)]) for _, question, answer in asked if answer]  # the answer isn't given away
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.find_leaks(docs, items, question_col="text", answer_col="answer").collect()
    assert sorted((r.doc_id, int(r.item_id)) for r in found) == [(i, i) for i, _, _ in asked]


SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}


def test_calls_are_ordered_checked_and_canonical():
    call = lambda id_, arguments, name="add": {"id": id_, "name": name, "arguments": arguments}
    rows = tool_calls.order_calls([call("x", '{"a": "${y}"}'), call("y", '{ "a" : 1}'), call("z", '{"b":1}'), call("u", "{"), call("v", "{}", "gone")], SCHEMAS)
    assert [(r["id"], r["problem"]) for r in rows] == [
        ("y", None), ("z", "arguments.a is missing"), ("u", "arguments are no JSON"), ("v", "unknown tool"), ("x", "arguments.a is no integer"),
    ]
    assert rows[0]["arguments"] == '{"a":1}'
    ring = tool_calls.order_calls([call("x", '{"a": "${y}"}'), call("y", '{"a": "${x}"}')], SCHEMAS)
    assert [r["id"] for r in ring] == ["x", "y"] and {r["problem"] for r in ring} == {"calls wait for each other"}


def test_odd_schemas_and_arguments_are_reported():
    schemas = {"f": {"type": ["string", "null"]}, "g": {"type": "thing"}, "h": {}}
    call = lambda name, arguments: {"id": None, "name": name, "arguments": arguments}
    given = [("f", "null"), ("f", "true"), ("g", "1"), ("h", '{"a":NaN}'), ("h", "1e999"), ("h", "[" * 100_000), ("h", None)]
    assert [r["problem"] for r in tool_calls.order_calls([call(*g) for g in given], schemas)] == [
        None, "arguments is no string or null", "arguments is no thing", "arguments are no JSON", "arguments are no JSON", "arguments are nested too deeply", "arguments are no JSON",
    ]


def test_results_follow_their_calls(spark):
    calls = [("c1", "add", '{"a":1}'), ("c2", "add", '{"a":2}')]
    rows = [(1, 0, "user", "sum up", None, None), (1, 1, "assistant", None, calls, None), (1, 2, "user", "and?", None, None), (1, 3, "tool", "2", None, "c2"), (1, 4, "tool", "1", None, "c1"), (1, 5, "tool", "?", None, "c9"), (None, None, None, None, None, None)]
    chat = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    out = tool_calls.link_calls(chat, SCHEMAS).where("conv_id = 1").orderBy("turn", "step", "part").collect()
    assert [(r.kind, r.call_id, r.linked) for r in out] == [
        ("message", None, None), ("message", None, None), ("call", "c1", True), ("result", "c1", True), ("call", "c2", True), ("result", "c2", True), ("message", None, None), ("result", "c9", False),
    ]
    assert json.loads(out[3].json) == {"content": "1", "role": "tool", "tool_call_id": "c1"}
    assert tool_calls.link_calls(chat, SCHEMAS).count() == 9 and tool_calls.link_calls(chat.limit(0), SCHEMAS).count() == 0
