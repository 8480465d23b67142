r"""Text dumps: one row per line, tab-delimited, `\N` for null, no quoting or escaping."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.ids import normalize_hyphenated_id
from taskloom.functions.times import parse_dump_time
from taskloom.functions.values import evaluate_once, is_true, map_value

NULL_FIELD = r"\N"


def _parse_text(field: Column) -> Column:
    return F.when(field != NULL_FIELD, field)


def _parse_boolean(field: Column) -> Column:
    return map_value(field, {"t": True, "f": False})


def _parse_integer(field: Column, kind: str) -> Column:
    return F.when(field.rlike(r"\A-?[0-9]+\z"), field.try_cast(kind))


@dataclass(frozen=True)
class DumpFormat:
    """A table's dump format: its fields in order, each with a parser that returns null on failure."""

    target: str
    fields: Mapping[str, Callable[[Column], Column]]


TASK_DUMP = DumpFormat(
    "task",
    {
        "created_at": parse_dump_time,
        "not_before": parse_dump_time,
        "inactive_since": parse_dump_time,
        "id": normalize_hyphenated_id,
        "typ": _parse_text,
        "state": _parse_text,
    },
)
QUEUE_DUMP = DumpFormat(
    "queue",
    {
        "is_running": _parse_boolean,
        "retries": partial(_parse_integer, kind="smallint"),
        "queued_at": parse_dump_time,
        "not_before": parse_dump_time,
        "task_created_at": parse_dump_time,
        "task_id": normalize_hyphenated_id,
    },
)
JOB_DUMP = DumpFormat(
    "job",
    {
        "started_at": parse_dump_time,
        "finished_at": parse_dump_time,
        "task": normalize_hyphenated_id,
        "id": partial(_parse_integer, kind="bigint"),
        "state": _parse_text,
    },
)


def decode_lines(lines: DataFrame, dump_format: DumpFormat) -> DataFrame:
    """Parse the target table's lines, adding a typed column per field and an `is_malformed` flag.

    A line is malformed if it is null, has the wrong number of fields or has a field that cannot be
    parsed. All of its parsed columns are then null.
    """
    target_lines = lines.where(F.col("target_table") == dump_format.target)
    split_lines = target_lines.withColumn("fields", F.split("line_text", "\t"))
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(dump_format.fields)
    }
    values = F.struct(
        *(
            parse(raw_fields[name]).alias(name)
            for name, parse in dump_format.fields.items()
        )
    )

    is_valid = F.size("fields") == len(dump_format.fields)
    for name, raw_field in raw_fields.items():
        is_valid &= (raw_field == NULL_FIELD) | F.col("values")[name].isNotNull()
    parsed = evaluate_once(split_lines, "values", values)
    parsed = parsed.withColumn("is_malformed", ~is_true(is_valid))
    return parsed.select(
        *lines.columns,
        "is_malformed",
        *(
            F.when(~F.col("is_malformed"), F.col("values")[name]).alias(name)
            for name in raw_fields
        ),
    )
