"""Tests for tool call linking and validation. All conversations in this file are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.json_schema import find_violations
from riskloom.llm.tool_calls import link_tool_calls
from tests.llm.support import with_colliding_columns

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>,"
    " tool_call_id string"
)
SCHEMA = {
    "type": "object",
    "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "unit": {"enum": ["m", 2]},
        "note": {"type": ["string", "null"], "maxLength": 3},
        "rows": {
            "type": "array",
            "minItems": 1,
            "items": {"properties": {"x.y": {"type": "number"}}, "required": ["x.y"]},
        },
    },
    "required": ["n"],
    "additionalProperties": False,
}


def call(call_id, *depends_on, name="tool", arguments='{"n": 1}'):
    return call_id, name, arguments, depends_on


def tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, calls, None


def tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture
def link(table):
    tools = table(
        "name string, parameters string",
        *[("tool", json.dumps(SCHEMA))] * 2,
        (None, None),
    )
    return lambda *rows, **options: link_tool_calls(
        with_colliding_columns(table(MESSAGE_SCHEMA, *rows)), tools, **options
    ).collect()


def test_reports_schema_violations(table):
    cases = {
        '{"n": 2.0, "unit": 2, "note": null, "rows": [{"x.y": 1.5, "free": 1}]}': [],
        '{"n": "2", "unit": "2"}': ["type $.n", "enum $.unit"],
        '{"n": 10, "note": "long", "other": 1}': [
            "maximum $.n",
            "maxLength $.note",
            "unexpected $.other",
        ],
        '{"n": 0.5, "rows": []}': ["type $.n", "minimum $.n", "minItems $.rows"],
        '{"rows": [{"x.y": true}, {}]}': [
            "required $.n",
            "required $.rows[1].x.y",
            "type $.rows[0].x.y",
        ],
        "[1]": ["type $"],
        "null": ["type $"],
    }
    values = table("value string", *((value,) for value in cases))
    assert (
        dict(
            values.select(
                "value",
                find_violations(F.parse_json("value"), F.lit(json.dumps(SCHEMA))),
            ).collect()
        )
        == cases
    )


def test_validates_schema_refs_composition_and_constraints(table):
    subschemas = [{"type": "integer"}, {"minimum": 2}]
    recursive_schema = {
        "properties": {"next": {"anyOf": [{"type": "null"}, {"$ref": "#"}]}},
        "required": ["next"],
    }
    ref_schema = {
        "$defs": {"a/b": {"allOf": subschemas}},
        "items": {"$ref": "#/$defs/a~1b/allOf/0"},
    }
    cases = [
        (ref_schema, [1, "x"], ["type $[1]"]),
        (recursive_schema, {"next": {"next": {"next": None}}}, []),
        (recursive_schema, {"next": {"next": {"next": {}}}}, ["anyOf $.next"]),
        ({"items": {"anyOf": subschemas}}, [1, 1.5, 3], ["anyOf $[1]"]),
        ({"items": {"oneOf": subschemas}}, [1, 1.5, 3], ["oneOf $[1]", "oneOf $[2]"]),
        ({"items": {"allOf": subschemas}}, [1, 2.5, 3], ["minimum $[0]", "type $[1]"]),
        ({"items": {"not": {"oneOf": subschemas}}}, [1, 3], ["not $[0]"]),
        ({"items": {"const": None}}, [None, "null"], ["const $[1]"]),
        ({"items": {"pattern": "^a+"}}, ["ab", "ba", 1], ["pattern $[1]"]),
        ({"items": {"exclusiveMinimum": 0}}, [0, 0.5], ["exclusiveMinimum $[0]"]),
        (
            {"items": {"maximum": 5, "exclusiveMaximum": True}},
            [4, 5],
            ["exclusiveMaximum $[1]"],
        ),
        (
            {"prefixItems": [{}], "items": False, "uniqueItems": True},
            [1, 1],
            ["unexpected $[1]", "uniqueItems $"],
        ),
        (
            {"minProperties": 2, "maxProperties": 0},
            {"a": 1},
            ["maxProperties $", "minProperties $"],
        ),
        (
            {"$id": "tool", "title": "t", "x-own": 1, "properties": {"if": {}}},
            {"if": 1},
            [],
        ),
        ({"anyOf": [{"multipleOf": 2}]}, 3, ["unchecked_keyword multipleOf $"]),
        ({"pattern": "("}, "a", ["unchecked_keyword pattern $"]),
        *(
            ({"$ref": ref}, 1, ["unchecked_keyword $ref $"])
            for ref in ("#", "#/none", "other.json")
        ),
    ]
    rows = [
        (i, json.dumps(schema), json.dumps(value))
        for i, (schema, value, _) in enumerate(cases)
    ]
    violations = F.sort_array(find_violations(F.parse_json("value"), F.col("schema")))
    actual = (
        table("at int, schema string, value string", *rows)
        .select("at", violations)
        .collect()
    )
    assert dict(actual) == {i: case[-1] for i, case in enumerate(cases)}


def test_call_with_violated_or_unchecked_constraint_is_invalid(table):
    schema = {"properties": {"n": {"multipleOf": 2}, "code": {"pattern": "^[A-Z]+$"}}}
    messages = table(
        MESSAGE_SCHEMA,
        tool_call_message(1, 0, call("a", arguments='{"n": 1, "code": "x"}')),
        tool_result_message(1, 1, "a"),
    )
    (row,) = link_tool_calls(
        messages, table("name string, parameters string", ("tool", json.dumps(schema)))
    ).collect()
    assert (row.valid, row.problems) == (
        False,
        ["a: pattern $.code", "a: unchecked_keyword multipleOf $.n"],
    )


def test_transcript_is_canonical_json(link):
    arguments = '{ "rows": [ {"x.y": 1.50, "a": "\\u00e9"} ],\n "n": 3 }'
    user_message = (1, 0, "user", 'say "é"\n', None, None)
    (row,) = link(
        tool_result_message(1, 3, "a"),
        tool_call_message(1, 1, call("b", "a"), call("a", arguments=arguments)),
        user_message,
        tool_result_message(1, 2, "b"),
    )
    calls = [
        {"id": "a", "name": "tool", "arguments": json.loads(arguments)},
        {"id": "b", "name": "tool", "arguments": {"n": 1}, "depends_on": ["a"]},
    ]
    messages = [
        {"role": "user", "content": 'say "é"\n'},
        {"role": "assistant", "tool_calls": calls},
    ]
    messages += [
        {"role": "tool", "content": "done", "tool_call_id": call_id} for call_id in "ab"
    ]
    assert row.transcript == json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (row.valid, row.n_messages, row.n_calls, row.n_linked) == (True, 4, 2, 2)


def test_calls_with_random_dependencies_are_topologically_sorted(link):
    rng, rows = random.Random(1), []
    for conv_id in range(25):
        call_ids = [f"c{number}" for number in rng.sample(range(12), 12)]
        calls = [
            call(call_id, *rng.sample(call_ids[:i], min(i, rng.randrange(3))))
            for i, call_id in enumerate(call_ids)
        ]
        rows += [
            tool_call_message(conv_id, 0, *rng.sample(calls, 12)),
            *(
                tool_result_message(conv_id, rng.randint(1, 9), call_id)
                for call_id in call_ids
            ),
        ]
    actual = link(*rows)
    assert len(actual) == 25 and all(row.valid for row in actual)
    for row in actual:
        assistant_message, *results = json.loads(row.transcript)["messages"]
        order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
        assert [result["tool_call_id"] for result in results] == order and len(
            order
        ) == 12
        assert all(
            set(tool_call.get("depends_on", [])) <= set(order[:i])
            for i, tool_call in enumerate(assistant_message["tool_calls"])
        )


def test_reports_each_problem_without_dropping_messages(link):
    cases = {
        "a: unknown_tool": [
            tool_call_message(0, 0, call("a", name="other")),
            tool_result_message(0, 1, "a"),
        ],
        "a: malformed_arguments": [
            tool_call_message(1, 0, call("a", arguments='{"n":')),
            tool_result_message(1, 1, "a"),
        ],
        "a: required $.n": [
            tool_call_message(2, 0, call("a", arguments="{}")),
            tool_result_message(2, 1, "a"),
        ],
        "a: unanswered_call": [tool_call_message(3, 0, call("a"))],
        "a: orphan_result": [tool_result_message(4, 0, "a")],
        "a: duplicate_result": [
            tool_call_message(5, 0, call("a")),
            tool_result_message(5, 1, "a"),
            tool_result_message(5, 2, "a"),
        ],
        "a: duplicate_call_id": [
            tool_call_message(6, 0, call("a")),
            tool_result_message(6, 1, "a"),
            tool_call_message(6, 2, call("a")),
        ],
        "a: result_before_call": [
            tool_result_message(7, 0, "a"),
            tool_call_message(7, 1, call("a")),
        ],
        "a: dependency_cycle": [
            tool_call_message(8, 0, call("a", "a")),
            tool_result_message(8, 1, "a"),
        ],
        "a: unknown_dependency": [
            tool_call_message(9, 0, call("a", "z")),
            tool_result_message(9, 1, "a"),
        ],
        "a: later_dependency": [
            tool_call_message(10, 0, call("a", "b")),
            tool_result_message(10, 1, "a"),
            tool_call_message(10, 2, call("b")),
            tool_result_message(10, 3, "b"),
        ],
    }
    actual = sorted(link(*(row for messages in cases.values() for row in messages)))
    assert [(row.problems, row.n_messages, row.valid) for row in actual] == [
        ([problem], len(messages), False) for problem, messages in cases.items()
    ]


def test_splits_large_conversation_without_separating_calls_and_results(link):
    rows = [
        row
        for turn in range(9, 49, 2)
        for row in (
            tool_call_message(1, turn, call(f"c{turn}")),
            tool_result_message(1, turn + 1, f"c{turn}"),
        )
    ]
    parts = link(
        *rows,
        *((2, 0, "user", f"text {number}", None, None) for number in range(100)),
        turns_per_part=10,
    )
    assert (
        sum(row.n_messages for row in parts) == 140
        and max(row.n_messages for row in parts) < 25
    )
    assert all(row.valid and row.n_calls == row.n_linked for row in parts)


def test_handles_edge_case_rows(link):
    long_message = (1, 0, "user", "x" * 2_000_000, [], None)
    rows = [
        long_message,
        long_message,
        (1, None, None, "", None, None),
        (None,) * 6,
        tool_call_message(2, 0, None, (None,) * 4),
        tool_result_message(2, 1, None),
    ]
    actual = {row.conv_id: row for row in link(*rows)}
    assert json.loads(actual[1].transcript) == {
        "messages": [{"content": long_message[3], "role": "user"}, {"content": ""}]
    }
    assert actual[1].valid and not actual[None].valid
    assert actual[2].problems == ["orphan_result", "unanswered_call", "unknown_tool"]
    assert link() == []
