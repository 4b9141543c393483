"""Tool-call linking on made-up conversations."""

from __future__ import annotations

import json
import random

from roomledger.llm.tool_calls import link_tool_calls

MESSAGES = "conv_id long, turn long, role string, text string, level string"
SCHEMAS = "name string, parameter string, type string, required boolean"


def _call(call_id, name, **arguments):
    return json.dumps({"tool_calls": [{"id": call_id, "name": name, "arguments": arguments}]})


def _result(call_id, content):
    return json.dumps({"tool_call_id": call_id, "content": content})


def test_linking(spark):
    rows = [
        (1, 1, "assistant", _call("a", "add", y=2, x=1)),
        (1, 2, "tool", _result("a", "3")),
        (1, 3, "assistant", _call("b", "add", x="$a", y=1.5)),
        (1, 4, "tool", _result("b", "4.5")),
        (1, 5, "assistant", _call("c", "add", x="$b", y="$a")),
        (1, 6, "assistant", _call("a", "add", x=9, y=9)),
        (2, 1, "assistant", _call("a", "add", x=1)),
        (2, 2, "assistant", _call("d", "none")),
        (2, 3, "assistant", _call("e", "add", x="one", y=1, z=None)),
        (2, 4, "assistant", _call("f", "add", x="$g", y=1)),
        (2, 5, "assistant", _call("g", "add", x="$f", y=1)),
        (2, 6, "tool", _result("lost", "?")),
        (2, 7, "assistant", None), (2, 8, "assistant", "plain text"), (2, None, None, ""), (None, 1, "tool", _result("a", "")),
    ]
    schemas = [("add", "x", "number", True), ("add", "y", "number", True), (None, "x", None, None)]
    messages = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0]]], MESSAGES)
    out = link_tool_calls(messages, spark.createDataFrame(schemas, SCHEMAS)).collect()
    got = {(r.conv_id, r.call_id): (r.level, r.status, r.problems) for r in out}
    assert len(out) == len(got)
    assert got == {
        (1, "a"): (0, "ok", []), (1, "b"): (0, "ok", []), (1, "c"): (0, "no_result", []),
        (2, "a"): (0, "invalid_arguments", ["y"]), (2, "d"): (0, "unknown_tool", []),
        (2, "e"): (0, "invalid_arguments", ["x", "z"]),
        (2, "f"): (-1, "circular", []), (2, "g"): (-1, "circular", []), (2, "lost"): (0, "no_call", []),
    }
    message = {(r.conv_id, r.call_id): r.message for r in out}
    assert message[1, "a"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def _plain_circles(uses):
    """Calls that can never run, from removing runnable ones until none is left."""
    left = dict(uses)
    while free := [c for c, needs in left.items() if not needs & set(left)]:
        for c in free:
            del left[c]
    return set(left)


def test_order_of_random_and_long_conversations(spark):
    rng = random.Random(5)
    rows, uses = [], {}
    for conv in range(40):
        # Every fourth conversation is long and uses earlier results only.
        back = conv % 4 == 0
        size = 400 if back else rng.randint(1, 12)
        ids = [f"c{i}" for i in range(size)]
        turn = 0
        while ids:
            turn += 1
            message, ids = ids[: (own := rng.randint(1, 3))], ids[own:]
            calls = []
            for call_id in message:
                n = int(call_id[1:])
                others = [m for m in (range(max(0, n - 3), n) if back else range(size)) if rng.random() < (0.6 if back else 0.12)]
                uses[conv, call_id] = {(conv, f"c{m}") for m in others}
                arguments = {f"x{m}": f"$c{m}" for m in others}
                calls.append({"id": call_id, "name": "any", "arguments": arguments | {"note": "word " * (200_000 if n == 399 else 1)}})
            rows.append((conv, turn, "assistant", json.dumps({"tool_calls": calls}), ""))
    schemas = [("any", "note", "string", True)]
    out = link_tool_calls(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(schemas, SCHEMAS)).drop("message").collect()
    at = {(r.conv_id, r.call_id): (r.level, r.turn, r.place) for r in out}
    circular = _plain_circles(uses)
    assert set(at) == set(uses) and circular == {c for c, (level, *_) in at.items() if level == -1}
    assert 0 < len(circular) < len(uses) / 2
    assert all(at[need] < at[call] for call, needs in uses.items() if call not in circular for need in needs)
    assert all(level == 0 for (conv, _), (level, *_) in at.items() if conv % 4 == 0)


def test_empty_tables(spark):
    none = spark.createDataFrame([], MESSAGES)
    assert link_tool_calls(none, spark.createDataFrame([], SCHEMAS)).count() == 0
