"""Fuzz tests comparing Spark's JSON parsing with Python's on thousands of mutated inputs.

All inputs are synthetic test data.
"""

import json
import random
import re
from datetime import datetime

from taskloom.domain import TASK_TYPES
from taskloom.operators.audit_log import TEXT_FIELDS, TIME_FIELDS, with_row_image
from taskloom.operators.ingest import parse_create_requests
from tests.build import NOW, call, make_audit_entry, task, utc
from tests.compare import values

BODIES = [
    '{"task_type":"type_a"}',
    '{"task_type": "type_b", "not_before": "2024-02-29T00:00:00.5+01:30"}',
    '{"x":[1,-0.5e3,true,null,{"y":"\\n\\u00e9"}],"task_type":"type_c","not_before":null}',
    '{"not_before":"2023-12-31T23:59:59Z","task\\u005ftype":"type_a","task_typ":"type_a"}',
]
ROW_IMAGES = [
    '{"typ":"type_a","state":"1","created_at":"2024-01-05T10:00:00.123456+05:30"}',
    '{"state":{"a":[1]},"typ":12,"not_before":"2024-02-29T23:59:59Z","inactive_since":null}',
    '{"inactive_since":["x"],"state":"d\\u006fne","typ":true,"x":1.5e2}',
]
MUTATION_TOKENS = [
    *"{}[],:\"'\\/ \t\n\r\x0c\x00-+.eE0129TZu",
    "",
    "",
    "é",
    "🕒",
    "null",
    "NaN",
    "/**/",
]


def mutate_texts(texts: list[str], count: int) -> list[str]:
    rng, results = random.Random(0), set(texts)
    while len(results) < count:
        text = rng.choice(texts)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(MUTATION_TOKENS)
                + text[pos + rng.randrange(2) :]
            )
        results.add(text)
    return sorted(results)


def parse_json_members(text: str) -> tuple | None:
    """Return the key-value pairs of a strict JSON object, or None for any other input."""
    try:
        value = json.loads(text, object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, tuple) else None


def parse_expected_time(value: object) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
    if not (isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def expected_outcome(body: str) -> tuple[str, datetime | None]:
    pairs = parse_json_members(body)
    keys = [key for key, _ in pairs or ()]
    if pairs is None or keys.count("task_type") > 1 or keys.count("not_before") > 1:
        return "malformed", None
    if dict(pairs).get("task_type") not in TASK_TYPES:
        return "bad_type", None
    if (raw_time := dict(pairs).get("not_before")) is None:
        return "accepted", None
    if parse_expected_time(raw_time) is None:
        return "bad_time", None
    return (
        ("too_far", None)
        if parse_expected_time(raw_time) > utc("2024-02-29")
        else ("accepted", parse_expected_time(raw_time))
    )


def test_create_request_parsing_matches_python(frame):
    bodies = mutate_texts(BODIES, 8000)
    parsed = parse_create_requests(
        frame("create_requests", *(call(0, body=body) for body in bodies))
    )
    actual = values(parsed, "body", "outcome", "not_before")
    assert actual == [(body, *expected_outcome(body)) for body in bodies]
    assert len({outcome for _, outcome, _ in actual}) == 5


def test_audit_row_image_parsing_matches_python(frame):
    def expected_image(text: str) -> dict:
        fields = {
            name: value
            for name, value in parse_json_members(text) or ()
            if isinstance(value, str)
        }
        times = {name: parse_expected_time(fields.get(name)) for name in TIME_FIELDS}
        return {name: fields.get(name) for name in TEXT_FIELDS} | times

    texts = mutate_texts(ROW_IMAGES, 8000)
    audit_log = frame(
        "task_audit",
        *(make_audit_entry("U", NOW, task(0), row_data=text) for text in texts),
    )
    assert values(with_row_image(audit_log), "row_data", "image") == [
        (text, expected_image(text)) for text in texts
    ]


def test_duplicate_nested_key_does_not_affect_other_fields(frame):
    # This malformed row image is synthetic test data.
    text = '{"typ": {"a": 1, "a": 2}, "state": "done"}'
    audit_log = frame("task_audit", make_audit_entry("U", NOW, task(0), row_data=text))
    (image,) = values(with_row_image(audit_log), "image")
    assert (image["typ"], image["state"]) == (None, "done")
