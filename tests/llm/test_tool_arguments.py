"""Arguments against schemas with alternatives and references. The tools and calls are made up for the tests."""

import pytest

from changetide.llm.tool_arguments import (
    validate_calls,
    parse,
    require_supported_schema,
    iter_schema_violations,
)

FILTER = {
    "$defs": {"Field": {"type": "string", "minLength": 1}},
    "type": "object",
    "properties": {
        "field": {"$ref": "#/$defs/Field", "maxLength": 5},
        "limit": {"anyOf": [{"type": "integer", "minimum": 1}, {"type": "null"}]},
        "step": {"oneOf": [{"multipleOf": 0.3}, {"multipleOf": 0.5}]},
        "version": {"const": 1},
        "tags": {"allOf": [{"uniqueItems": True}, {"items": {"not": {"const": ""}}}]},
        "inner": {"type": "array", "items": {"$ref": "#"}},
    },
    "minProperties": 1,
    "maxProperties": 3,
}


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ('{"field": "name", "limit": null, "version": 1.0}', []),
        ('{"limit": 3, "step": 0.9, "tags": [1, true, "1"]}', []),
        ("{}", ["$ minProperties"]),
        ('{"a": 1, "b": 2, "c": 3, "d": 4}', ["$ maxProperties"]),
        ('{"field": ""}', ["$.field minLength"]),
        ('{"field": "too long"}', ["$.field maxLength"]),
        ('{"limit": 0, "version": true}', ["$.limit anyOf", "$.version const"]),
        ('{"step": 1.5}', ["$.step oneOf"]),
        ('{"step": 0.7}', ["$.step oneOf"]),
        ('{"tags": [1, "", 1.0]}', ["$.tags uniqueItems", "$.tags[1] not"]),
        ('{"inner": [{"inner": [{"field": 7}]}]}', ["$.inner[0].inner[0].field type"]),
    ],
)
def test_reports_path_and_keyword_for_each_violation(arguments, expected):
    require_supported_schema(FILTER)
    assert list(iter_schema_violations(parse(arguments), FILTER)) == expected


@pytest.mark.parametrize(
    "schema",
    [
        {"$ref": "other.json#/$defs/Field"},
        {"items": {"$ref": "#/$defs/Missing"}},
        {"title": "text", "not": {"$ref": "#/title"}},
        {"anyOf": [{"patternProperties": {}}]},
        {"$defs": {"Unused": {"if": True}}},
    ],
)
def test_rejects_unsupported_schema_at_any_depth(schema):
    with pytest.raises(ValueError, match="unsupported"):
        require_supported_schema(schema)


def test_reports_excessively_nested_arguments_as_malformed():
    call = {
        "id": "a",
        "name": "filter",
        "arguments": '{"inner":[' * 2000 + "]}" * 2000,
        "depends_on": None,
    }
    assert validate_calls([call], {"filter": FILTER})[0]["problems"] == [
        "malformed arguments"
    ]
