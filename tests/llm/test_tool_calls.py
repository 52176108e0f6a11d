"""Tests for linking tool calls to their results. All chat turns are synthetic."""

import json

import pytest

from tallyrail.llm.tool_calls import TOOL_CALLS, link_tool_calls
from tests.llm.support import collect_sorted, table

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    f"tool_calls {TOOL_CALLS}, tool_call_id string"
)
BOOKING_JSON_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string"},
        "nights": {"type": "integer", "minimum": 1, "maximum": 30},
        "budget": {"type": ["number", "null"]},
        "board": {"enum": ["half", "full", 0]},
        "guests": {
            "type": "array",
            "items": {
                "required": ["name"],
                "properties": {"adult": {"type": "boolean"}},
            },
        },
    },
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("book", json.dumps(BOOKING_JSON_SCHEMA)),
        ("any", "{}"),
        ("any", "{}"),
        ("bad", "{"),
        (None, None),
    ]
    return table(spark, "name string, parameters string", rows)


def make_tool_call_turn(turn, *calls, conv_id=1):
    return (conv_id, turn, "assistant", None, list(calls), None)


def call(call_id, *dependency_ids, name="any", arguments=None):
    return (call_id, name, arguments, list(dependency_ids))


def result(turn, call_id, text="done", conv_id=1):
    return (conv_id, turn, "tool", text, None, call_id)


def test_merges_results_into_calls_as_canonical_json(spark, tools):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}],\n "a": true }'
    turns = [
        (1, 0, "user", 'Say "hi"\n', None, None),
        (
            1,
            1,
            "assistant",
            "Looking.",
            [call("b", "a", arguments=arguments), call("a")],
            None,
        ),
        result(2, "b", "second"),
        result(3, "a", "first"),
    ]
    linked_df = link_tool_calls(table(spark, TURNS_SCHEMA, turns), tools)
    assert [row[3:] for row in collect_sorted(linked_df, "turn")] == [
        ('{"content":"Say \\"hi\\"\\n","role":"user"}', 0, 0, []),
        (
            '{"content":"Looking.","role":"assistant","tool_calls":['
            '{"arguments":{},"id":"a","name":"any","result":"first"},'
            '{"after":["a"],"arguments":{"a":true,"z":[1.5,{"a":"é","b":null}]},'
            '"id":"b","name":"any","result":"second"}]}',
            *(2, 2, []),
        ),
    ]
    assert "Python" not in linked_df._jdf.queryExecution().executedPlan().toString()


def test_sorts_calls_topologically_with_cycles_last(spark, tools):
    calls = [
        call("x", "y"),
        call("d", "b", "c"),
        call("y", "x"),
        call("c", "a"),
        call("z", "x"),
    ]
    calls += [call("b", "a", "old"), call("a"), call("e", "later"), call("f", "never")]
    turns = [
        make_tool_call_turn(0, call("old")),
        make_tool_call_turn(1, *calls),
        make_tool_call_turn(2, call("later")),
    ]
    turns += [result(3, call_id) for call_id in ["old", "later", *"abcdefxyz"]]
    row = collect_sorted(
        link_tool_calls(table(spark, TURNS_SCHEMA, turns), tools), "turn"
    )[1]
    assert (
        "".join(tool_call["id"] for tool_call in json.loads(row.json)["tool_calls"])
        == "aefcbdxyz"
    )
    assert row.faults == [
        *(
            "e: unknown_dependency",
            "f: unknown_dependency",
            "x: cycle",
            "y: cycle",
            "z: cycle",
        )
    ]


def test_arguments_are_validated_at_any_depth(spark, tools):
    expected = {
        '{"city": "Oz", "nights": 30.0, "budget": 5, "board": 0, "guests": [{"name": 1}]}': [],
        '{"city": "7", "nights": 1, "budget": null}': [],
        "{}": ["missing $.city"],
        '{"city": null, "nights": "3"}': ["wrong_type $.city", "wrong_type $.nights"],
        '{"city": "", "nights": 0.5}': ["too_small $.nights", "wrong_type $.nights"],
        '{"city": "", "nights": 31, "pets": 1}': [
            "not_allowed $.pets",
            "too_large $.nights",
        ],
        '{"city": "", "board": "0"}': ["not_in_enum $.board"],
        '{"city": "", "guests": [{"name": ""}, {"adult": 1}]}': [
            *("missing $.guests[1].name", "wrong_type $.guests[1].adult")
        ],
        "[]": ["wrong_type $"],
        '{"city": ': ["malformed_arguments"],
    }
    turns = []
    for conv_id, arguments in enumerate(expected):
        turns += [
            make_tool_call_turn(
                0, call("c", name="book", arguments=arguments), conv_id=conv_id
            )
        ]
        turns += [result(1, "c", conv_id=conv_id)]
    rows = collect_sorted(
        link_tool_calls(table(spark, TURNS_SCHEMA, turns), tools), "conv_id"
    )
    assert [[fault[3:] for fault in row.faults] for row in rows] == list(
        expected.values()
    )
    assert json.loads(rows[-1].json)["tool_calls"][0]["arguments"] == '{"city": '


def test_retains_and_flags_unmatched_or_duplicate_calls_and_results(
    spark, tools, no_broadcast
):
    turns = [
        result(0, "early"),
        make_tool_call_turn(
            1, call("early"), call("twice"), call(None), call("odd", name="bad")
        ),
        result(2, "twice"),
        result(3, "twice", "again"),
        make_tool_call_turn(4, call("twice")),
        result(5, "odd", conv_id=2),
        result(6, None),
    ]
    rows = collect_sorted(
        link_tool_calls(table(spark, TURNS_SCHEMA, turns), tools), "turn"
    )
    assert {row.turn: row.faults for row in rows} == {
        0: ["early: before_call"],
        1: ["early: no_result", "no_id", "odd: no_result", "odd: unknown_tool"],
        3: ["twice: duplicate_result"],
        4: ["twice: duplicate_id"],
        5: ["odd: no_call"],
        6: ["no_call"],
    }
    assert (rows[1].n_calls, rows[1].n_results) == (4, 1)


def test_handles_edge_case_rows(spark, tools):
    long_text = "word " * 400_000
    turns = [
        *[
            make_tool_call_turn(None, call("a"), None, conv_id=None),
            result(7, "a", long_text, conv_id=None),
        ]
        * 2,
        *[(1, 1, None, None, [], None)] * 2,
        (1, 2, "user", "", None, None),
        (1, 2, "user", "tied", None, None),
    ]
    linked_df = link_tool_calls(
        table(spark, f"{TURNS_SCHEMA}, place int, faults int", turns), tools
    )
    empty_row, *tied_rows, tool_call_row = collect_sorted(linked_df, "turn")
    assert (empty_row.json, len(tied_rows), tool_call_row.faults) == ("{}", 2, [])
    assert json.loads(tool_call_row.json)["tool_calls"][0]["result"] == long_text
    assert (
        link_tool_calls(table(spark, TURNS_SCHEMA, []), tools.limit(0)).collect() == []
    )
