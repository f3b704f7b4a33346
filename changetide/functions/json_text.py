"""Column expressions for strictly parsing untrusted, possibly malformed JSON.

`from_json` alone is too permissive for payloads from a public feed, in three ways.

* It stops after the first value and ignores trailing garbage. `parse_framed_json` wraps the text in an
  array with a trailing end marker, which the parser reaches only if the text is exactly one value.
* Read as a string, `"12"` and `12` are indistinguishable. `tag_strings` prefixes every JSON string with
  `STRING_TAG`, so the first character of any value read as text identifies its JSON type.
* Read as a string, `1.10` round-trips through a double and becomes `1.1`. `quote_numbers` prevents that.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

STRING_TAG = "~"
# The wrapper field names are random per process and never persisted, so no payload can contain them.
END_MARKER, _FRAME = (f"_{secrets.token_hex(8)}" for _ in range(2))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# Matches a string after its opening quote. It never backtracks, so long or truncated text is scanned once.
_STRING_TAIL = r'((?:[^"\\]++|\\.)*+"?)'

_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
_VALID_STRING = rf'("){_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_CHARS})*+"'
_BOUNDED_NUMBER = r"-?+(?:0|[1-9]\d{0,17}+)(?:(?=([.eE]))(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)?+(?=[\s,}])"
# In valid JSON, a quote between a letter and a colon can only close a field name.
_MEMBER_VALUE = rf'":(?<=\w":)\s*+(?:{_VALID_STRING}|{_BOUNDED_NUMBER})'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?=\s*+[,}\]])"
# The parser's output for a number converted to a double, or for negative zero, either top-level or nested.
_NORMALIZED_NUMBER = r'(?:-?\d++\.\d++(?:E-?\d++)?+|"-?Infinity"|0)'
_MAYBE_NORMALIZED = (
    rf"\A(?:{_NORMALIZED_NUMBER}\z|[\[{{](?:.*?[\[:,])?{_NORMALIZED_NUMBER}[,}}\]])"
)
_ADDED_TAGS_AND_QUOTES = (
    rf'\A{STRING_TAG}((?s:.*+))|("){STRING_TAG}{_STRING_TAIL}|"([^"]*+)"'
)


def payload_text() -> Column:
    """Cast a record's `value` to a string. JSON and regex functions read invalid UTF-8 bytes as U+FFFD."""
    return F.expr("string(value)")


def json_shape(text: Column) -> Column:
    """Replace string and numeric field values with a placeholder of the same type: "11", 11 or 1.1.

    Field names, nesting and syntax errors are preserved. A feed has few distinct shapes, so its structure
    can be analyzed by counting shapes first and parsing only the distinct ones.
    """
    return F.regexp_replace(text, _MEMBER_VALUE, r'":$1\1$2\1$1')


def tag_strings(text: Column) -> Column:
    """Prefix every string in the JSON text, including field names, with `STRING_TAG`."""
    return F.regexp_replace(text, f'"{_STRING_TAIL}', f'"{STRING_TAG}$1')


def untag_value(value: Column) -> Column:
    """Strip the tags from a value, returning a string's content or the JSON text of any other type."""
    return F.when(value.startswith(STRING_TAG), F.substr(value, F.lit(2))).otherwise(
        F.regexp_replace(value, f'"{STRING_TAG}{_STRING_TAIL}', '"$1')
    )


def quote_numbers(tagged_json: Column) -> Column:
    """Convert each number in tagged JSON to an untagged string. Malformed JSON remains malformed."""
    return F.regexp_replace(
        tagged_json, rf'\G((?:"{_STRING_TAIL}|[^"\d-]++)*+)({_NUMBER})', '$1"$3"'
    )


def original_text_sql(value: str) -> str:
    """Build SQL that restores a value parsed after `quote_numbers` to its string content or JSON text."""
    return f"regexp_replace({value}, r'{_ADDED_TAGS_AND_QUOTES}', '$1$2$3$4')"


def may_be_respelled_sql(value: str) -> str:
    """Build a SQL predicate for whether a value read as text may contain a number the parser reformatted."""
    return f"{value} RLIKE r'{_MAYBE_NORMALIZED}'"


def parse_framed_json(text: Column, value_type: DataType) -> Column:
    """Parse text into a struct of the framed value (see `unwrap_object`) and a `rejected` field.

    `rejected` is set both for malformed JSON and for a value that does not match `value_type`. On a
    schema mismatch, a struct still retains the fields that do match.
    """
    if isinstance(value_type, StructType):
        value_type = StructType([*value_type, StructField(END_MARKER, StringType())])
    schema = (
        StructType().add(_FRAME, ArrayType(value_type)).add("rejected", StringType())
    )
    framed = F.concat(
        F.lit(f'{{"{_FRAME}":['), text, F.lit(f',{{"{END_MARKER}":1}}]}}')
    )
    return F.from_json(framed, F.lit(schema.json()), _STRICT_JSON_OPTIONS)


def unwrap_object(parsed_col: str) -> Column:
    """Extract the struct or map from a `parse_framed_json` column, or null unless the end marker comes next."""
    items = f"{parsed_col}.{_FRAME}"
    return F.expr(
        f"if(size({items}) = 2 AND get({items}, 1).{END_MARKER} = '1', get({items}, 0), NULL)"
    )


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value of any type."""
    trailing_items = F.slice(parse_framed_json(text, StringType())[_FRAME], 2, 2)
    return trailing_items.eqNullSafe(F.array(F.lit(f'{{"{END_MARKER}":1}}')))


def json_type(column: str) -> Column:
    """Return a tagged value's JSON type: null, string, object, array, boolean, integer (64-bit) or number."""
    return F.expr(f"""CASE WHEN {column} IS NULL THEN 'null'
                 WHEN startswith({column}, '{STRING_TAG}') THEN 'string'
                 WHEN startswith({column}, '{{') THEN 'object'
                 WHEN startswith({column}, '[') THEN 'array'
                 WHEN {column} IN ('true', 'false') THEN 'boolean'
                 WHEN contains({column}, '.') OR try_cast({column} AS bigint) IS NULL THEN 'number'
                 ELSE 'integer' END""")


def deduplicate_map_entries(column: str) -> Column:
    """Return the entries of a parsed JSON map, keeping the last occurrence of each duplicate key."""
    return F.expr(
        f"""if(size(array_distinct(map_keys({column}))) = size({column}),
               map_entries({column}),
               filter(map_entries({column}), (entry, at) ->
                   NOT array_contains(slice(map_keys({column}), at + 2, size({column})), entry.key)))"""
    )
