"""Tests for linking, ordering, validating and serialising synthetic tool calls and results."""

import json
import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from daybook.llm.json_schema import find_schema_violations
from daybook.llm.support.scratch import Scratch
from daybook.llm.tool_calls import link_tool_calls, pack_conversations
from daybook.runtime import setting

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def call(call_id: str, *needs: str, **members) -> tuple[str, str]:
    return "tool_call", json.dumps(
        {"name": "add", "id": call_id, "depends_on": needs} | members
    )


def result(call_id: str, content: object = "ok") -> tuple[str, str]:
    return "tool", json.dumps({"content": content, "call_id": call_id})


def link_chat_tool_calls(spark, *chats: list[tuple]) -> list[list]:
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    linked_df = link_tool_calls(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), TOOLS
    ).orderBy("position")
    linked_rows = linked_df.collect()
    return [
        [row for row in linked_rows if row.conv_id == conv_id]
        for conv_id in range(len(chats))
    ]


def outline(chat: list) -> list[tuple]:
    messages = [(json.loads(row.json), row.problems) for row in chat]
    return [
        (m.get("id") or m.get("call_id", "").upper() or m["role"], *problems)
        for m, problems in messages
    ]


def test_orders_calls_after_dependencies_and_reports_problems(spark):
    valid_chat = [("user", "Hi"), result("b"), call("b", "a"), call("a")]
    valid_chat += [("assistant", "So"), result("a")]
    invalid_chat = [
        call("a", "missing", arguments={"n": 1.5}),
        call("a"),
        call("b", name="subtract"),
        result("b"),
        result("z"),
        ("tool_call", '{"id": "cut'),
        ("tool", "{}"),
    ]
    cyclic_chat = [call("a", "b"), call("b", "a"), call("c", "b"), call("d", "d")]
    cyclic_chat += map(result, "abcd")
    cycle_error = "cyclic_dependency"
    assert list(
        map(outline, link_chat_tool_calls(spark, valid_chat, invalid_chat, cyclic_chat))
    ) == [
        [("user",), ("a",), ("A",), ("b",), ("B",), ("assistant",)],
        [
            ("a", "$.n: type", "unanswered", "unknown_dependency"),
            ("a", "duplicate_id"),
            ("b", "unknown_tool"),
            ("B",),
            ("Z", "orphan_result"),
            ("tool_call", "malformed"),
            ("tool", "malformed"),
        ],
        [
            message
            for call_id in "abcd"
            for message in ((call_id, cycle_error), (call_id.upper(),))
        ],
    ]


def test_topologically_sorts_long_shuffled_conversation_across_partitions(
    spark, as_if_large
):
    rng = random.Random(1)
    layers = [[f"{layer}.{i}" for i in range(60)] for layer in range(3)]
    dependencies = {
        call_id: rng.sample(layers[n - 1], n) for n in range(3) for call_id in layers[n]
    }
    chat = [call(call_id, *deps) for call_id, deps in dependencies.items()] + list(
        map(result, dependencies)
    )
    rng.shuffle(chat)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        (linked_rows,) = link_chat_tool_calls(spark, chat)
    assert [(row.position, row.problems) for row in linked_rows] == [
        (n, []) for n in range(360)
    ]
    order = [call_id for (call_id,) in outline(linked_rows)]
    assert order[::2] == order[1::2]
    assert all(
        order.index(dep) < order.index(call_id)
        for call_id in dependencies
        for dep in dependencies[call_id]
    )


def test_long_chains_and_cycles_resolve_in_few_iterations(spark):
    call_ids = [f"c{i:03}" for i in range(120)]
    chain = [call(call_ids[0]), *map(call, call_ids[1:], call_ids)]
    cycle = [call(call_ids[0], call_ids[100]), *chain[1:]]
    # Each call's latest dependency is "z", which is outside the cycle, so following only the latest misses it.
    hidden_cycle = [
        call("a", "c", "z"),
        call("b", "a", "z"),
        call("c", "b", "z"),
        call("z"),
    ]
    chats = (
        chain[::-1],
        chain[1:] + chain[:1],
        random.Random(1).sample(chain, 120),
        cycle,
        hidden_cycle,
    )
    with patch.object(
        Scratch, "table", autospec=True, side_effect=Scratch.table
    ) as table_spy:
        *chains, cycle, hidden_cycle = map(outline, link_chat_tool_calls(spark, *chats))
    assert table_spy.call_count < 30
    assert chains == [[(call_id, "unanswered") for call_id in call_ids]] * 3
    assert cycle == [
        (call_id, "cyclic_dependency", "unanswered") for call_id in call_ids
    ]
    assert [
        call_id
        for call_id, *problems in hidden_cycle
        if "cyclic_dependency" in problems
    ] == ["a", "b", "c"]


def brute_force_call_order(
    turns: dict[str, int], needs: dict[str, list[str]]
) -> list[tuple]:
    """Return ordered (call_id, is_cyclic) pairs. A call resolves once all its dependencies do."""
    sort_keys = {}
    for _ in turns:
        for call_id in turns:
            if all(dep in sort_keys for dep in needs[call_id]):
                lower_bounds = [
                    (sort_keys[dep][0], sort_keys[dep][1] + 1) for dep in needs[call_id]
                ]
                sort_keys[call_id] = max([(turns[call_id], 0), *lower_bounds])
    order = sorted(
        turns,
        key=lambda call_id: (sort_keys.get(call_id, (turns[call_id], 0)), call_id),
    )
    return [(call_id, call_id not in sort_keys) for call_id in order]


def test_random_dependencies_with_ties_and_cycles_match_brute_force(spark):
    rng, rows, expected = random.Random(2), [], []
    for conv_id in range(60):
        call_ids = rng.sample("abcdefghij", 10)
        turns = {call_id: rng.randrange(6) for call_id in call_ids}
        dependencies = {
            call_id: rng.sample(call_ids[:n], min(n, conv_id % 3))
            for n, call_id in enumerate(call_ids)
        }
        if conv_id % 2:
            dependencies[rng.choice(call_ids)].append(rng.choice(call_ids))
        rows += [
            (conv_id, turns[call_id], *call(call_id, *dependencies[call_id]))
            for call_id in call_ids
        ]
        expected += brute_force_call_order(turns, dependencies)
    linked_df = link_tool_calls(spark.createDataFrame(rows, MESSAGE_SCHEMA), TOOLS)
    actual = outline(linked_df.orderBy("conv_id", "position").collect())
    assert [
        (call_id, "cyclic_dependency" in problems) for call_id, *problems in actual
    ] == expected
    assert any(is_cyclic for _, is_cyclic in expected)


def test_packs_canonical_json_and_handles_nulls_duplicates_and_ties(spark):
    nested_payload = {"z": [{"b": 1, "a": None}], "é": '"\n'}
    long_text = "[long] " * 200_000
    rows = [(1, 0, *call("a", arguments=json.dumps(nested_payload, indent=2)))]
    rows += [(1, 1, *result("a", nested_payload))]
    rows += [(1, None, "user", long_text), (1, 2, None, None), (1, 2, None, None)]
    rows += [(None, 0, "user", "tie"), (None, 0, "user", "other tie")]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "call_id", F.lit("own")
    )
    packed_df = pack_conversations(
        link_tool_calls(messages_df, TOOLS), messages_per_part=3
    )
    parts = packed_df.orderBy("conv_id", "part").collect()

    expected = [
        {"role": "tool_call", "id": "a", "name": "add", "arguments": nested_payload},
        {"role": "tool", "call_id": "a", "name": "add", "content": nested_payload},
        {"role": "unknown", "content": ""},
        {"role": "user", "content": long_text},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert [row[:4] for row in parts] == [(None, 0, 2, 0), (1, 0, 3, 1), (1, 1, 1, 0)]
    assert [row.json for row in parts[1:]] == [
        json.dumps({"messages": messages}, **json_options)
        for messages in (expected[:3], expected[3:])
    ]


def test_empty_input_returns_no_rows(spark):
    linked_df = link_tool_calls(spark.createDataFrame([], MESSAGE_SCHEMA), {})
    assert pack_conversations(linked_df).collect() == []


def test_schema_validation_checks_nested_fields(spark):
    schema = {
        "type": "object",
        "required": ["unit"],
        "additionalProperties": False,
        "properties": {
            "unit": {"enum": ["C", 1, None]},
            "code": {"type": ["string", "null"], "pattern": "^[A-Z]+$", "maxLength": 2},
            "days": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "integer", "maximum": 7},
            },
            "tags": {
                "additionalProperties": {
                    "anyOf": [{"type": "boolean"}, {"type": "number"}]
                }
            },
        },
    }
    expected = {
        '{"unit": "C", "code": null, "days": [1, 7.0], "tags": {"a": true, "b": 0.5}}': [],
        '{"unit": null}': [],
        '{"unit": "1", "code": "abc"}': [
            "$.code: maxLength",
            "$.code: pattern",
            "$.unit: enum",
        ],
        '{"unit": 1, "days": ["1", 8, null]}': ["$.days[]: maximum", "$.days[]: type"],
        '{"unit": 1, "days": null, "tags": {"a": "x"}}': [
            "$.days: type",
            "$.tags.*: anyOf",
        ],
        '{"days": [], "x": 1}': [
            "$.days: minItems",
            "$: additionalProperties",
            "$: required unit",
        ],
        "[]": ["$: type"],
    }
    json_df = spark.createDataFrame(zip(expected), "text string")
    violations_df = json_df.select(
        "text", F.sort_array(find_schema_violations(F.parse_json("text"), schema))
    )
    assert dict(violations_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.col("value"), {"items": {"oneOf": []}})
