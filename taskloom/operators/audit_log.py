"""Build, parse and replay the task table's audit log.

An entry is an insert (I), update (U) or delete (D) with a JSON *row image*: the new row, or the old
row for D. The feed can deliver duplicate and late entries, so nothing here depends on delivery
order. *Log order* is `executed_at`, then I before U before D, then the row image's JSON text.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.domain import TASK_KEY
from taskloom.functions.json_text import json_object, string_value, with_json_object
from taskloom.functions.times import (
    RFC3339_OFFSET_FORMAT,
    timestamp_literal,
    parse_rfc3339,
)
from taskloom.functions.values import evaluate_once
from taskloom.operators.changes import diff_rows
from taskloom.schemas import AUDIT_ENTRY_SCHEMA, TASK_SCHEMA

OPERATIONS = ("I", "U", "D")
LOG_ORDER = ["executed_at", "operation_rank", "row_data"]
TEXT_FIELDS = ("typ", "state")
TIME_FIELDS = ("created_at", "not_before", "inactive_since")
IMAGE_FIELDS = TEXT_FIELDS + TIME_FIELDS


def build_audit_entries(
    changes: DataFrame, as_of: datetime, userid: str, app: str | None
) -> DataFrame:
    """Build an audit entry per changed task row, keeping `operation`, `created_at` and `state`."""
    return changes.select(
        *TASK_KEY,
        "operation",
        "state",
        timestamp_literal(as_of).alias("executed_at"),
        F.lit(userid).alias("userid"),
        F.lit(app).cast("string").alias("app"),
        json_object("id", *IMAGE_FIELDS, time_format=RFC3339_OFFSET_FORMAT).alias(
            "row_data"
        ),
    )


def audit_changes(
    before: DataFrame,
    after: DataFrame,
    as_of: datetime,
    userid: str,
    app: str | None = None,
) -> DataFrame:
    """Return audit entries for the differences between two versions of the task table."""
    return build_audit_entries(diff_rows(before, after, TASK_KEY), as_of, userid, app)


def filter_log_entries(audit: DataFrame) -> DataFrame:
    """Keep rows with a valid operation and add `operation_rank` for sorting by `LOG_ORDER`.

    Duplicates are not removed.
    """
    valid_entries = audit.where(F.col("operation").isin(*OPERATIONS))
    return valid_entries.withColumn(
        "operation_rank", F.position("operation", F.lit("".join(OPERATIONS)))
    )


def with_row_image(
    entries: DataFrame, fields: Sequence[str] = IMAGE_FIELDS
) -> DataFrame:
    """Parse `fields` of `row_data` into an `image` struct. Missing or invalid values are null."""

    def parse_field(name: str) -> Column:
        raw = F.col("image")[name]
        return (string_value(raw) if name in TEXT_FIELDS else parse_rfc3339(raw)).alias(
            name
        )

    # Only a variant distinguishes the string "1" from the number 1; timestamps are validated by
    # format alone.
    ddl = ", ".join(
        f"{name} {'variant' if name in TEXT_FIELDS else 'string'}" for name in fields
    )
    parsed = with_json_object(entries, "image", F.col("row_data"), ddl)
    return evaluate_once(parsed, "image", F.struct(*map(parse_field, fields)))


def keyed_entries(audit: DataFrame) -> DataFrame:
    """Return entries with their `image` and its `created_at`, which is part of the task key."""
    return with_row_image(filter_log_entries(audit)).withColumn(
        "created_at", F.col("image.created_at")
    )


def get_unkeyed_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct `keyed_entries` rows with a null `created_at`, in the raw schema."""
    return (
        entries.where(F.col("created_at").isNull())
        .select(AUDIT_ENTRY_SCHEMA.names)
        .distinct()
    )


def get_latest_entries(
    entries: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return the latest entry per key, using `max` to pre-aggregate hot keys before the shuffle.

    The input may contain duplicates. Also works on streaming DataFrames.
    """
    latest = F.max(F.struct(*LOG_ORDER, "operation", *columns)).alias("last")
    return entries.groupBy(*keys).agg(latest).select(*keys, "last.*")


def entries_to_changes(latest_entries: DataFrame) -> DataFrame:
    """Convert the latest entries to change records: `operation`, task columns and `executed_at`."""
    flattened = latest_entries.select(
        "tenant", "id", "operation", "executed_at", "image.*"
    )
    return flattened.select("operation", *TASK_SCHEMA.names, "executed_at")


def net_changes(entries: DataFrame) -> DataFrame:
    """Compact the output of `keyed_entries` to one net change per task row."""
    valid_entries = entries.where(F.col("created_at").isNotNull())
    return entries_to_changes(get_latest_entries(valid_entries, TASK_KEY, "image"))


def reconcile(audit: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the task keys whose latest audit entry does not match the table, with a `finding`."""
    values = F.struct("typ", "state", "not_before", "inactive_since")
    logged = net_changes(keyed_entries(audit)).select(
        *TASK_KEY,
        F.col("operation").alias("last_operation"),
        F.col("executed_at").alias("last_executed_at"),
        values.alias("logged"),
    )
    joined = logged.join(
        tasks.select(*TASK_KEY, values.alias("stored")), TASK_KEY, "full"
    )
    is_stored = F.col("stored").isNotNull()
    finding = (
        F.when(F.col("logged").isNull(), "never_logged")
        .when(F.col("last_operation") == "D", F.when(is_stored, "still_present"))
        .when(~is_stored, "removal_not_logged")
        .when(F.col("logged") != F.col("stored"), "differs")
    )
    findings = joined.select(
        *TASK_KEY, finding.alias("finding"), "last_operation", "last_executed_at"
    )
    return findings.where(F.col("finding").isNotNull())
