"""Tests for the ID, timestamp and JSON functions. Malformed inputs are synthetic test data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from taskloom.functions import ids, times
from taskloom.functions.json_text import json_object, string_value, with_json_object
from tests.build import MICRO, utc
from tests.compare import rows

ID = "018cc251-f400-4abc-9def-0123456789ab"
UNHYPHENATED_ID = ID.replace("-", "")
VALID_SPELLINGS = [
    ID,
    ID.upper(),
    UNHYPHENATED_ID,
    UNHYPHENATED_ID.upper(),
    f"{{{ID}}}",
    f"urn:uuid:{ID.upper()}",
]
INVALID_SPELLINGS = [
    "",
    f" {ID}",
    f"{ID}\n",
    f"{{{UNHYPHENATED_ID}}}",
    f"urn:uuid:{UNHYPHENATED_ID}",
    f"URN:UUID:{ID}",
]
INVALID_SPELLINGS += [
    f"{{{ID}",
    f"urn:uuid:{{{ID}}}",
    ID[:-1],
    ID * 2,
    "g" + ID[1:],
    "０" * 32,
]


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_mapping(function, expected: dict, data_type: str = "string"):
        inputs = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        results = rows(inputs.withColumn("result", function(F.col("value"))))
        assert {row["value"]: row["result"] for row in results} == expected

    return assert_mapping


def test_valid_id_formats_normalize_to_same_value(check):
    check(
        ids.normalize_id,
        dict.fromkeys(VALID_SPELLINGS, ID) | dict.fromkeys(INVALID_SPELLINGS),
    )


def test_id_arguments_follow_same_format_rules():
    assert {ids.normalize_id_argument(raw) for raw in VALID_SPELLINGS} == {ID}
    for raw in INVALID_SPELLINGS:
        with pytest.raises(ValueError):
            ids.normalize_id_argument(raw)


def test_ids_encode_millisecond_timestamp(check):
    def round_trip(timestamp):
        return ids.id_millis(ids.sortable_id(timestamp, F.lit("acme"), F.lit("key")))

    new_year = utc("2024-01-01")
    expected = {
        new_year: 1704067200000,
        new_year + 999 * MICRO: 1704067200000,
        new_year - MICRO: 1704067199999,
        utc("1969-12-31"): 0,
    }
    check(round_trip, expected, "timestamp")


def test_parse_rfc3339_requires_timezone_and_valid_date(check):
    valid = {
        "2024-02-29T10:00:00Z": utc("2024-02-29 10:00"),
        "2024-01-01T00:00:00.5+05:30": utc("2023-12-31 18:30:00.5"),
        "2024-01-01T00:00:00-00:30": utc("2024-01-01 00:30"),
        "2024-01-01T00:00:00.999999999999Z": utc("2024-01-01 00:00:00.999999"),
        "2024-01-01T00:00:00+23:59": utc("2023-12-31 00:01"),
        "2024-01-01T00:00:00-19:30": utc("2024-01-01 19:30"),
        "1500-03-01T00:00:00Z": utc("1500-03-01"),
    }
    invalid = [
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-1-1T00:00:00Z",
    ]
    invalid += [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:00+24:00",
    ]
    invalid += [
        "2024-01-01T00:00:00+01",
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00Z\n",
        "",
    ]
    check(times.parse_rfc3339, valid | dict.fromkeys(invalid))


def test_parse_dump_time_accepts_only_dump_format(check):
    valid = {
        "2024-01-01 00:00:00+00": utc("2024-01-01"),
        "2024-01-01 00:00:00.123456-08": utc("2024-01-01 08:00:00.123456"),
        "2024-01-01 00:00:00+20": utc("2023-12-31 04:00"),
        "2024-01-01 00:00:00+05:30": utc("2023-12-31 18:30"),
    }
    invalid = ["2024-01-01 00:00:00Z", "2024-01-01T00:00:00+00"]
    invalid += ["2024-01-01 00:00:00.1234567+00"]
    check(times.parse_dump_time, valid | dict.fromkeys(invalid))


def test_plus_one_month_preserves_time_and_clamps_day(check):
    expected = {
        utc("2024-01-31 10:00"): utc("2024-02-29 10:00"),
        utc("2023-12-31 23:59:59.999999"): utc("2024-01-31 23:59:59.999999"),
    }
    check(times.plus_one_month, expected, "timestamp")


def test_storage_tiers_are_calendar_quarters(check):
    expected = {
        None: "active",
        utc("2024-01-01"): "2024Q1",
        utc("2024-01-01") - MICRO: "2023Q4",
    }
    check(times.storage_tier, expected, "timestamp")


def test_floor_div_is_exact_and_rounds_down(check):
    expected = {number: number // 7 for number in (-8, -7, -1, 0, 6, 2**62 + 1)}
    check(lambda number: times.floor_div(number, 7), expected, "long")


def test_naive_datetimes_are_treated_as_utc():
    inputs = (
        date(2024, 1, 1),
        datetime(2024, 1, 1),
        datetime.fromisoformat("2024-01-01T02:00+02"),
    )
    assert {times.as_utc(value) for value in inputs} == {utc("2024-01-01")}


@pytest.mark.parametrize(
    "moment", [utc("1500-03-01"), utc("1970-01-01"), utc("2024-03-31 01:30")]
)
def test_timestamp_literal_preserves_instant(check, moment):
    check(
        lambda value: value == times.timestamp_literal(moment),
        {moment: True},
        "timestamp",
    )


def test_parses_only_single_strict_json_objects(spark):
    valid = {
        '{"a": "x"}': "x",
        ' \n{"\\u0061": "\\u0078", "b": {"c": 1, "c": 2}}\t': "x",
        '{"a": "1"}': "1",
        '{"a": 1}': None,
        '{"a": ["x"]}': None,
        '{"b": {"a": "x"}}': None,
        '{"A": "x"}': None,
    }
    invalid = [
        None,
        "",
        "null",
        '"a"',
        '[{"a": "x"}]',
        '{"a": "x"}{}',
        '{"a": "x"},{}],"b":[{}',
    ]
    invalid += [
        "{'a': 'x'}",
        '{a: "x"}',
        '{"a": "x",}',
        '{"b": 01}',
        '{"b": NaN}',
        '{"b": "\\q"}',
    ]
    texts = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid]], "text string"
    )
    parsed = with_json_object(texts, "object", F.col("text"), "a variant").dropna(
        subset="object"
    )
    actual = rows(parsed.select("text", string_value(F.col("object.a")).alias("a")))
    assert {row["text"]: row["a"] for row in actual} == valid


def test_json_serialization_preserves_nulls_and_microseconds(check):
    expected = {
        None: '{"value":null}',
        utc("2024-01-01") + MICRO: '{"value":"2024-01-01T00:00:00.000001Z"}',
    }
    check(json_object, expected, "timestamp")
