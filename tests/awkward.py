"""Small tables, made up for the tests, that are dense in ties, nulls, copies, hot keys and boundary cases."""

from __future__ import annotations

import json
from functools import cache
from random import Random

from changetide.schemas import CHANGE_EVENT
from tests.support import START, timestamp_at, make_record

# The last two names sort differently in code point order and UTF-16 order.
USERS = ["Hot"] * 8 + [
    "hot",
    "Hot ",
    "",
    "Ana",
    "Bo",
    "192.0.2.1",
    "\uff5e",
    "\U0001f642",
]
TITLES = ["Hot"] * 4 + [
    "hot",
    "",
    'A "b"\\',
    "Line\nbreak",
    "\uff5e",
    "\U0001f642",
    "é",
    "e\u0301",
]
CATEGORIES = [f"Category:{name}" for name in "ABCDEFG"]
WIKIS = ["aa"] * 4 + ["bb", "cc", "aa ", "", "unlisted"]
TYPES = ["edit"] * 9 + [
    "new",
    "new",
    "categorize",
    "categorize",
    "log",
    "log",
    "142",
    "Edit",
    "edit ",
    "",
    "(none)",
]
SUMMARIES = [
    "",
    "fix [[A_b|label]] and [[ A b#part]]",
    "[[]] [[|x]] [[_]] [[[Nested]]] [[open",
    "[[Line\nbreak]] [[\tTab ]]",
    "[[:Hot]] joined this category\n",
    "[[:]] joined this category",
    "renamed [[]] to [[Hot]]",
]
# Deliberately malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"not json",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b'"text"',
    b'{"bot":false',
    b"\xff\xfe",
]
MISTYPED_FIELDS = {
    "bot": "FALSE",
    "id": "7",
    "length": 3,
    "timestamp": 1.5,
    "type": 142,
    "revision": {"new": "x", "old": 1},
}


def _make_change(rng: Random, seconds: float) -> dict:
    change_type = rng.choice(TYPES)
    title = rng.choice(TITLES)
    comment = rng.choice(SUMMARIES)
    if change_type == "categorize" and rng.random() < 0.9:
        member = rng.choice(CATEGORIES + TITLES[-6:])
        action = rng.choice(["joined", "joined", "left"])
        title = rng.choice(CATEGORIES)
        comment = f"[[:{member}]] {action} this category"
    if change_type == "log" and rng.random() < 0.9:
        comment = f"renamed [[{rng.choice(TITLES)}]] to [[{rng.choice(TITLES)}]]: tidy"
    revision = rng.randrange(-5, 60)
    change = dict.fromkeys(CHANGE_EVENT.names) | {
        "bot": rng.random() < 0.15,
        "comment": comment,
        "id": rng.randrange(-5, 60) * 20_000,
        "length": {
            "new": rng.choice([1, 2, 1, 2, None]),
            "old": rng.choice([1, 2, 1, 2, None]),
        },
        "meta": {
            "id": rng.choice([None, "", *[f"event-{rng.randrange(900)}"] * 10]),
            "topic": rng.choice(["east", "East"]),
            "partition": rng.randrange(2),
            "offset": 65_300 + rng.randrange(500),
        },
        "minor": rng.random() < 0.3,
        "namespace": rng.choice([0, 0, 0, 1]),
        "patrolled": rng.choice([True, False, False, None]),
        "revision": {
            "new": revision * 20_000,
            "old": (revision - rng.choice([1, 1, 1, 2, 0, -1])) * 20_000,
        },
        "timestamp": int(START.timestamp() + seconds)
        - rng.choice([0, 1, 600, 601, -60, -61, -(10**15)]),
        "title": title,
        "type": change_type,
        "user": rng.choice(USERS),
        "wiki": rng.choice(WIKIS),
    }
    return {
        name: None if rng.random() < 0.03 else value for name, value in change.items()
    }


def _make_revert(index: int, user: str) -> dict:
    """Build an edit that reverts edit `index - 1` and arrives before it, out of order."""
    edit = {
        "wiki": "aa",
        "title": "Disputed",
        "type": "edit",
        "user": user,
        "arrival_ts": timestamp_at(-index),
    }
    return edit | {
        "revision": {"new": index + 1, "old": index},
        "length": {"new": index % 2, "old": 1 - index % 2},
    }


def _make_payload(rng: Random, seconds: float):
    change = _make_change(rng, seconds)
    random_value = rng.random()
    if change["type"] == "log":
        change["log_type"], change["log_action"] = rng.choice(["move", 7]), rng.choice(
            ["do", "", None]
        )
        change["log_params"] = rng.choice(
            [{}, {"a": None}, {"a": {"b": {"c": 1}}}, [], "{}", None]
        )
    change["weight"] = rng.choice([1, 0.5, None])
    if random_value < 0.06:
        return rng.choice(MALFORMED_PAYLOADS)
    if random_value < 0.09:
        return [change, 1, None, json.dumps(change), [change], change]
    if random_value < 0.11:
        return json.dumps(change).encode().replace(b"Hot", b"H\xe3\x83t\xff")
    if random_value < 0.13:
        return json.dumps(change) + rng.choice([" trailing", "{}", ",", "]}"])
    if random_value < 0.15:
        change["Bot"] = change.pop("bot")
    elif random_value < 0.25:
        change.update([rng.choice(list(MISTYPED_FIELDS.items()))])
    return json.dumps(
        change,
        ensure_ascii=random_value < 0.5,
        indent=1 if random_value > 0.9 else None,
    )


def _make_log(rng: Random) -> list[dict]:
    records, last_offsets = [], {}
    for _ in range(1500):
        topic_partition = rng.choice(
            [("changes", 0)] * 4 + [("changes", 1), ("changes", 2), ("other", 0)]
        )
        last_offsets[topic_partition] = last_offsets.get(
            topic_partition, 65_400
        ) + rng.choice([1] * 20 + [2, 5])
        burst_time = rng.choice([-300, 0, 300, 1900, 3300, 3600]) + rng.randrange(
            0, 70, 5
        )
        seconds = rng.choice([burst_time, burst_time, rng.randrange(-300, 4000, 10)])
        seconds += rng.choice([0, 0, 1e-6, -1e-6, 2.5])
        records.append(
            make_record(
                _make_payload(rng, seconds),
                seconds,
                last_offsets[topic_partition],
                topic_partition[1],
                topic_partition[0],
            )
        )
        records[-1]["key"] = rng.choice([None] * 20 + [b"stray", b"\xff"])
    return records


def _make_captures(rng: Random, log: list[dict]) -> list[dict]:
    captures = []
    for index in range(-5, 75):
        lines = []
        for record in rng.sample(log, rng.randrange(8)):
            data_lines = (record["value"] or b"").decode(errors="replace").split("\n")
            lines += rng.choice(
                [
                    [],
                    [":ok"],
                    ["event: message", "id: 1"],
                    ["", " data: indented", "data"],
                ]
            )
            lines += [
                rng.choice(["data:", "data: ", "data: "]) + line for line in data_lines
            ] + [""]
        lines += rng.choice(
            [
                [""],
                [""],
                ["", ""],
                ["data: cut"],
                ["data: cut", ""],
                ["data: a\u2028b", "", ""],
            ]
        )
        body = (
            rng.choice(["\n", "\r\n", "\r"]).join(lines)
            if rng.random() < 0.95
            else None
        )
        ids = {"capture_id": index << 33, "connection_id": index % 7}
        captures.append(
            ids
            | {"received_at": timestamp_at(rng.randrange(-120, 600, 20)), "body": body}
        )
    return captures


@cache
def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    all_records = _make_log(rng)
    log = [row for row in all_records[100:] if rng.random() < 0.9]
    arrival_times = [
        rng.randrange(20) * 86_400
        + rng.randrange(-4, 4) * 1800
        + rng.choice([0, 0, 1e-6, 290, 300])
        for _ in range(1500)
    ]
    history = [
        {"arrival_ts": timestamp_at(seconds), **_make_change(rng, seconds)}
        for seconds in arrival_times
    ]
    history += [
        _make_revert(index, user)
        for index, user in enumerate(USERS[-2:] * 3 + ["Ana", "Bo", "Ana", "Ana"])
    ]
    consumer_offsets = [
        {
            "consumer": rng.choice(["archive", "counts", "audit"]),
            "topic": "changes",
            "partition": rng.choice([0, 1, 9]),
            "next_offset": 65_380 + rng.randrange(400),
            "saved_at": timestamp_at(rng.randrange(3)),
        }
        for _ in range(40)
    ]
    return {
        "change_log": rng.sample(log, len(log)),
        "log_archive": [
            row
            for row in all_records[:900]
            for _ in range(rng.choice([1] * 8 + [0, 0, 2, 3]))
        ],
        "feed_captures": _make_captures(rng, all_records),
        "log_positions": consumer_offsets + consumer_offsets[:5],
        "change_history": history
        + rng.choices(history, k=100)
        + [history[0]] * 50
        + [{"arrival_ts": timestamp_at(0)}],
        "wiki_sites": [
            {
                "wiki": "aa",
                "server_name": "aa.example",
                "family": "encyclopedia",
                "lang": "a",
            },
            {
                "wiki": "bb",
                "server_name": "bb.example",
                "family": "encyclopedia",
                "lang": None,
            },
            {
                "wiki": "cc",
                "server_name": "cc.example",
                "family": "unknown",
                "lang": "a",
            },
            {
                "wiki": "idle",
                "server_name": "idle.example",
                "family": "travel",
                "lang": "i",
            },
        ],
    }
