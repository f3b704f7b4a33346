"""Validate a message's tool calls: check dependency order and validate arguments against JSON schemas."""

from __future__ import annotations

import heapq
import json
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import Any

Schema = Mapping[str, Any] | bool

# Maps each JSON Schema type to the Python types of its parsed values.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each constraint keyword to the type it applies to and its validator.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "uniqueItems": (
        "array",
        lambda value, require_unique: not require_unique
        or len(set(map(canonical, value))) == len(value),
    ),
    "minProperties": ("object", lambda value, limit: len(value) >= limit),
    "maxProperties": ("object", lambda value, limit: len(value) <= limit),
}
# Keywords whose value is a subschema, a list of subschemas, or a map of names to subschemas.
_SUBSCHEMA_KEYWORDS = {"items", "additionalProperties", "not"}
_SUBSCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "oneOf"}
_SUBSCHEMA_MAP_KEYWORDS = {"properties", "$defs", "definitions"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "required",
    "$ref",
    *_LIMITS,
    *_SUBSCHEMA_KEYWORDS,
    *_SUBSCHEMA_LIST_KEYWORDS,
    *_SUBSCHEMA_MAP_KEYWORDS,
}


def require_supported_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ValueError for keywords `iter_schema_violations` does not support, or a `$ref` that does not resolve locally."""
    if isinstance(schema, bool):
        return
    root = root or schema
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    if "$ref" in schema:
        _resolve_ref(schema["$ref"], root)
    subschemas = [schema[keyword] for keyword in schema.keys() & _SUBSCHEMA_KEYWORDS]
    subschemas += [
        subschema
        for keyword in schema.keys() & _SUBSCHEMA_LIST_KEYWORDS
        for subschema in schema[keyword]
    ]
    subschemas += [
        subschema
        for keyword in schema.keys() & _SUBSCHEMA_MAP_KEYWORDS
        for subschema in schema[keyword].values()
    ]
    for subschema in subschemas:
        require_supported_schema(subschema, root)


def iter_schema_violations(
    value: Any, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Validate `value` against `schema`, yielding the path and keyword of each violation.

    A `$ref` is resolved against `root`, which defaults to `schema`. Pass `root` when validating against a subschema.
    """
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path} not allowed"]
        return
    root = root or schema
    yield from (
        f"{path} {keyword}" for keyword in _violated_keywords(value, schema, root)
    )
    ref_schemas = [_resolve_ref(schema["$ref"], root)] if "$ref" in schema else []
    for subschema in [*ref_schemas, *schema.get("allOf", ())]:
        yield from iter_schema_violations(value, subschema, path, root)
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]", root
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(
                value[name], property_schema, f"{path}.{name}", root
            )


def _violated_keywords(
    value: Any, schema: Mapping[str, Any], root: Schema
) -> Iterator[str]:
    """Yield the keywords violated by `value` itself, rather than by its items or properties."""

    def matches_schema(subschema: Schema) -> bool:
        return not any(iter_schema_violations(value, subschema, root=root))

    def matches_enum(choices: list) -> bool:
        return canonical(value) in map(canonical, parse(json.dumps(choices)))

    validators = {
        "type": lambda names: any(
            type(value) in _TYPES[name]
            for name in ([names] if type(names) is str else names)
        ),
        "enum": matches_enum,
        "const": lambda expected: matches_enum([expected]),
        "anyOf": lambda subschemas: any(map(matches_schema, subschemas)),
        "oneOf": lambda subschemas: sum(map(matches_schema, subschemas)) == 1,
        "not": lambda subschema: not matches_schema(subschema),
    }
    yield from (
        keyword
        for keyword, validator in validators.items()
        if keyword in schema and not validator(schema[keyword])
    )
    for keyword, (type_name, validator) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not validator(value, schema[keyword])
        ):
            yield keyword


def _resolve_ref(reference: str, root: Schema) -> Schema:
    """Resolve a JSON pointer such as `#/$defs/Address` against `root`."""
    prefix, *segments = reference.split("/")
    node = root if prefix == "#" else None
    for segment in segments:
        node = (
            node.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(node, Mapping)
            else None
        )
    if not isinstance(node, (Mapping, bool)):
        raise ValueError(f"unsupported $ref: {reference} is no part of its own schema")
    return node


def parse(text: str) -> Any:
    """Parse JSON, converting integral floats such as `1.0` to int. Duplicate keys raise ValueError."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return obj

    return json.loads(
        text, parse_float=parse_number, object_pairs_hook=reject_duplicate_keys
    )


def canonical(value: Any) -> bytes:
    """Serialise to compact UTF-8 JSON with sorted keys. NaN, infinity and lone surrogates raise ValueError."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    ).encode()


def validate_calls(calls: list[dict], tools: Mapping[str, Schema]) -> list[dict]:
    """Return a message's calls in topological order, with canonical `arguments` and validation errors in `problems`.

    Independent calls keep their order. Calls that are in a cycle or depend on one come last. `outside`
    lists a call's dependency ids that are not in this message.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependency_ids = [sorted(set(call["depends_on"] or ()) - {None}) for call in calls]
    ordered = _topological_sort(
        [
            {index_by_id[id_] for id_ in ids if id_ in index_by_id}
            for ids in dependency_ids
        ]
    )
    blocked_by_cycle = set(range(len(calls))) - set(ordered)
    validated_calls = []
    for index in [*ordered, *sorted(blocked_by_cycle)]:
        arguments, errors = _validate_arguments(calls[index], tools)
        details = {
            "arguments": arguments,
            "depends_on": dependency_ids[index] or None,
            "outside": [id_ for id_ in dependency_ids[index] if id_ not in index_by_id],
            "problems": errors + ["dependency cycle"] * (index in blocked_by_cycle),
        }
        validated_calls.append(calls[index] | details)
    return validated_calls


def _topological_sort(dependencies: list[set[int]]) -> list[int]:
    """Sort nodes with Kahn's algorithm, always taking the lowest index with no remaining dependencies."""
    dependants = [[] for _ in dependencies]
    for node, predecessors in enumerate(dependencies):
        for predecessor in predecessors:
            dependants[predecessor].append(node)
    ready = [node for node, predecessors in enumerate(dependencies) if not predecessors]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for node in dependants[ordered[-1]]:
            dependencies[node].remove(ordered[-1])
            if not dependencies[node]:
                heapq.heappush(ready, node)
    return ordered


def _validate_arguments(
    call: dict, tools: Mapping[str, Schema]
) -> tuple[str | None, list[str]]:
    errors = [] if call["name"] in tools else ["unknown tool"]
    try:
        value = parse(call["arguments"] or "{}")
        return canonical(value).decode(), [
            *errors,
            *iter_schema_violations(value, tools.get(call["name"], True)),
        ]
    except (ValueError, RecursionError):
        return call["arguments"], [*errors, "malformed arguments"]
