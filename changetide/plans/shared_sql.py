"""DuckDB SQL fragments shared by the `*_SQL` constants, the independent reference queries used in tests."""

from __future__ import annotations

from changetide.schemas import CHANGE_EVENT, field_types, leaf_types

# Regexes over hex-encoded bytes, matching a valid UTF-8 character or the longest prefix of a truncated one.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_START = f"(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8_CHAR = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_START}|.."
)


def decode_utf8(column: str) -> str:
    """Return SQL that decodes a binary column as UTF-8, replacing invalid sequences with U+FFFD."""
    chunks = f"regexp_extract_all(hex({column}), '(?:{_VALID_UTF8_CHAR})+|{_INVALID_UTF8_SEQUENCE}')"
    sanitized = f"[if(regexp_full_match(piece, '(?:{_VALID_UTF8_CHAR})+'), piece, 'EFBFBD') FOR piece IN {chunks}]"
    return f"coalesce(try(decode({column})), decode(unhex(array_to_string({sanitized}, ''))))"


def kind(json_expr: str) -> str:
    """Return SQL for the normalized type name of a JSON value, or NULL if the value is missing."""
    return f"""CASE json_type({json_expr})
        WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN if(try_cast({json_expr} AS BIGINT) IS NULL, 'number', 'integer')
        ELSE lower(json_type({json_expr})) END"""


def floor_timestamp(column: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of `seconds`."""
    return f"to_timestamp(epoch_us({column}) // {seconds * 1_000_000} * {seconds})"


def explode_windows(table: str, time_col: str) -> str:
    """Return a subquery that repeats each row for every five-minute sliding window containing it."""
    return f"""(SELECT *, {floor_timestamp(time_col, 10)} - to_seconds(age) AS window_start,
                       window_start + INTERVAL 300 SECONDS AS window_end
                FROM {table}, range(0, 300, 10) AS ages(age))"""


def committed_offsets(consumer: str) -> str:
    """Return a subquery for a consumer's latest committed offset per partition."""
    return f"""(SELECT topic, "partition", next_offset FROM log_positions WHERE consumer = '{consumer}'
                QUALIFY row_number() OVER (PARTITION BY topic, "partition"
                                           ORDER BY saved_at DESC, next_offset DESC) = 1)"""


DECLARED_KINDS = {
    path: {"long": "integer", "struct": "object"}.get(
        data_type.typeName(), data_type.typeName()
    )
    for path, data_type in field_types(CHANGE_EVENT).items()
}


def _leaf_column_sql(path: str, sql_type: str) -> str:
    value = f"(doc ->> '$.{path}')"
    if sql_type != "string":
        actual_kind = kind(f"(doc -> '$.{path}')")
        value = f"if({actual_kind} = '{DECLARED_KINDS[path]}', try_cast({value} AS {sql_type}), NULL)"
    return f'{value} AS "{path.replace(".", "_")}"'


_LEAF_COLUMNS = ", ".join(
    _leaf_column_sql(path, data_type.simpleString())
    for path, data_type in leaf_types(CHANGE_EVENT).items()
)
_TYPE_MISMATCH_CONDITION = " OR ".join(
    kind(f"(doc -> '$.{path}')") + f" NOT IN ('null', '{expected}')"
    for path, expected in DECLARED_KINDS.items()
    if expected != "string"
)


def parsed_log_ctes(log: str = "change_log") -> str:
    """Return CTEs over a log: `texts` (decoded), `changes` (flattened) and `counted` (filtered for counting)."""
    return f"""
    texts AS MATERIALIZED (
        SELECT * EXCLUDE ("timestamp"), "timestamp" AS arrival_ts, {decode_utf8("value")} AS text,
               try_cast(text AS JSON) AS payload, if(json_type(payload) = 'OBJECT', payload, NULL) AS doc
        FROM {log}),
    changes AS (SELECT *, {_LEAF_COLUMNS}, coalesce({_TYPE_MISMATCH_CONDITION}, false) AS mistyped FROM texts),
    counted AS (SELECT * FROM changes WHERE NOT bot AND type <> '142')"""


DOCUMENTS_CTES = f"""{parsed_log_ctes()},
    documents AS (
        SELECT {floor_timestamp("arrival_ts", 5)} AS batch_start, arrival_ts, whole, document
        FROM (SELECT arrival_ts, doc IS NOT NULL AS whole,
                     unnest(if(doc IS NULL, json_extract(payload, '$[*]'), [doc])) AS document
              FROM texts)
        WHERE json_type(document) = 'OBJECT')"""

PAYLOADS_CTES = r"""
    pieces AS (
        SELECT *, string_split(regexp_replace(body, '\r\n?', chr(10), 'g'), chr(10) || chr(10)) AS pieces
        FROM feed_captures),
    payloads AS (
        SELECT capture_id, connection_id, received_at,
               array_to_string([regexp_replace(line, '^data: ?', '')
                                FOR line IN string_split(frame, chr(10)) IF starts_with(line, 'data:')],
                               chr(10)) AS data
        FROM (SELECT *, unnest(pieces[:len(pieces) - 1]) AS frame FROM pieces)
        WHERE data <> '')"""
