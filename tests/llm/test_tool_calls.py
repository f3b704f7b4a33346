"""Linking, ordering, validating and serialising tool calls. All chats and tools are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from changetide.llm.tool_arguments import validate_calls, require_supported_schema
from changetide.llm.tool_calls import TOOL_CALLS_TYPE, format_chats, link_tool_calls
from tests.llm.corpora import LONG_TEXT
from tests.support import row_multiset, make_df

TOOLS = {
    "any": True,
    "book": {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": "string", "minLength": 2},
            "nights": {"type": ["integer", "null"], "minimum": 1},
            "beds": {"type": "array", "maxItems": 2, "items": {"enum": [1.0, "cot"]}},
        },
    },
}
COLUMNS = f"conv_id bigint, turn bigint, role string, text string, tool_call_id string, tool_calls {TOOL_CALLS_TYPE}"


def make_tool_call(call_id, *depends_on, name="any", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


@pytest.mark.parametrize(
    "arguments, problems",
    [
        ('{"city":"Ys","nights":2.0,"beds":[1,"cot"]}', []),
        ('{"city":"Ys","nights":null}', []),
        (None, ["$.city required"]),
        (
            '{"city":"Y","nights":0,"pets":1}',
            ["$.city minLength", "$.nights minimum", "$.pets not allowed"],
        ),
        ('{"city":7,"nights":true}', ["$.city type", "$.nights type"]),
        ('{"city":"Ys","beds":[1,true,1]}', ["$.beds maxItems", "$.beds[1] enum"]),
        ("[]", ["$ type"]),
        *[
            (text, ["malformed arguments"])
            for text in ("{", '{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"')
        ],
        pytest.param("[" * 100_000, ["malformed arguments"], id="deep"),
    ],
)
def test_validates_arguments(arguments, problems):
    assert (
        validate_calls([make_tool_call("a", name="book", arguments=arguments)], TOOLS)[
            0
        ]["problems"]
        == problems
    )


def test_rejects_unsupported_schema():
    with pytest.raises(ValueError, match="prefixItems"):
        require_supported_schema({"properties": {"a": {"items": {"prefixItems": []}}}})


def test_sorts_calls_topologically_with_cycles_last():
    calls = [
        make_tool_call("loop", "loop"),
        make_tool_call("c", "a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("free"),
        make_tool_call("a"),
        make_tool_call("late", "loop"),
    ]
    validated_calls = validate_calls(calls, TOOLS)
    assert [call["id"] for call in validated_calls] == [
        "free",
        "a",
        "b",
        "c",
        "loop",
        "late",
    ]
    assert [call["problems"] for call in validated_calls] == [[]] * 4 + [
        ["dependency cycle"]
    ] * 2


def test_formats_chat_as_canonical_json_with_each_result_after_its_call(spark):
    calls = [
        make_tool_call(
            "b", "a", name="book", arguments=' {"nights": 1e1, "city": "Z\\u00fcrich"}'
        ),
        make_tool_call("a"),
    ]
    rows = [
        (1, 3, "tool", "A", "a"),
        (1, 2, "tool", "B", "b"),
        (1, 1, "assistant", "Wait.", None, calls),
    ]
    rows += [(1, 0, "user", 'Say "hi"\n'), (2, 0, "tool", "elsewhere", "a")]
    chats = {
        row.conv_id: row
        for row in format_chats(make_df(spark, COLUMNS, rows), TOOLS).collect()
    }
    booking_call = {
        "arguments": '{"city":"Zürich","nights":10}',
        "depends_on": ["a"],
        "id": "b",
        "name": "book",
    }
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "Wait."},
        {
            "role": "assistant",
            "tool_calls": [{"arguments": "{}", "id": "a", "name": "any"}],
        },
        {"role": "tool", "content": "A", "name": "any", "tool_call_id": "a"},
        {"role": "assistant", "tool_calls": [booking_call]},
        {"role": "tool", "content": "B", "name": "book", "tool_call_id": "b"},
    ]
    expected = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert chats[1][1:] == (0, 6, 2, [], expected) and chats[2].problems == [
        "result without call"
    ]


def test_preserves_invalid_messages_and_reports_all_errors(spark):
    duplicate_row = (
        None,
        1,
        "assistant",
        None,
        None,
        [make_tool_call("a"), None, make_tool_call(None, name="other")],
    )
    rows = [
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (None, 2, "tool", "1", "a"),
        (None, 3, "tool", "2", "a"),
    ]
    rows += [
        (
            None,
            4,
            "assistant",
            "",
            None,
            [make_tool_call("b", "a"), make_tool_call("c", "d")],
        ),
        (None, 5, "tool", None, None),
    ]
    rows += [(None, 6, "assistant", LONG_TEXT, None, [make_tool_call("d")])]
    messages_df = make_df(spark, COLUMNS, rows).withColumns(
        dict.fromkeys(["id", "place", "calls", "position"], F.lit(0))
    )
    linked_rows = link_tool_calls(messages_df, TOOLS).orderBy("position").collect()
    assert [(row.kind, row.problems) for row in linked_rows] == [
        ("text", []),
        ("call", []),
        ("result", []),
        ("call", ["unknown tool", "missing id"]),
        ("call", ["repeated call"]),
        ("call", ["unknown tool", "missing id"]),
        ("result", ["repeated result"]),
        ("call", ["missing result"]),
        ("call", ["unmet dependency", "missing result"]),
        ("result", ["result without call"]),
        ("text", []),
        ("call", ["missing result"]),
    ]
    assert (
        linked_rows[0].message == '{"content":""}'
        and json.loads(linked_rows[-2].message)["content"] == LONG_TEXT
    )


def test_splits_long_conversation_without_tools_and_breaks_ties_deterministically(
    spark,
):
    turns_df = spark.range(2500).selectExpr(
        "1 AS conv_id", "id div 10 AS turn", "'user' AS role", "string(id) AS text"
    )
    chats = [
        row_multiset(format_chats(turns_df.repartition(num_partitions), {}))
        for num_partitions in (1, 5)
    ]
    assert chats[0] == chats[1] and sorted(row[1:3] for row in chats[0]) == [
        (0, 1000),
        (1, 1000),
        (2, 500),
    ]
    message_ids = [
        int(message["content"])
        for row in sorted(chats[0])
        for message in json.loads(row[-1])["messages"]
    ]
    assert [message_id // 10 for message_id in message_ids] == [
        message_id // 10 for message_id in range(2500)
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, COLUMNS, []), TOOLS).collect() == []
