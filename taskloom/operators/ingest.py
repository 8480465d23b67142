"""Validate raw create calls and convert them to task rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.domain import TASK_TYPES
from taskloom.functions.ids import sortable_id
from taskloom.functions.json_text import with_json_object
from taskloom.functions.times import parse_rfc3339
from taskloom.functions.values import evaluate_once, is_true
from taskloom.operators.constraints import within_horizon
from taskloom.schemas import CREATE_CALL_SCHEMA

_BODY_FIELDS = ("task_type", "not_before")


def parse_create_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate create calls, adding `outcome` and, if accepted, `typ` and `not_before`.

    The outcome is the first of these that applies:

        malformed   the body is not a single strict JSON object, or repeats either field below
        bad_type    `task_type` is missing or unknown
        bad_time    `not_before` is given but is not an RFC 3339 timestamp with a time zone
        too_far     `not_before` is more than a calendar month after the call
        accepted

    Other body fields are ignored. No shuffle is needed, so this also works on streaming DataFrames.
    """
    # Non-string JSON values are read as their JSON text, which is never a valid type or timestamp.
    ddl = ", ".join(f"{name} string" for name in _BODY_FIELDS)
    parsed = with_json_object(requests, "fields", F.col("body"), ddl)
    parsed = parsed.withColumn("asked_for", parse_rfc3339(F.col("fields.not_before")))

    known_keys = F.filter(
        F.json_object_keys("body"), lambda name: name.isin(*_BODY_FIELDS)
    )
    parsed = evaluate_once(parsed, "named", known_keys)
    has_duplicate_keys = F.size("named") > F.size(F.array_distinct("named"))
    outcome = (
        F.when(F.col("fields").isNull() | has_duplicate_keys, "malformed")
        .when(~is_true(F.col("fields.task_type").isin(*TASK_TYPES)), "bad_type")
        .when(
            F.col("fields.not_before").isNotNull() & F.col("asked_for").isNull(),
            "bad_time",
        )
        .when(~within_horizon(F.col("received_at"), F.col("asked_for")), "too_far")
        .otherwise("accepted")
    )
    is_accepted = F.col("outcome") == "accepted"
    return parsed.withColumn("outcome", outcome).select(
        *requests.columns,
        "outcome",
        F.when(is_accepted, F.col("fields.task_type")).alias("typ"),
        F.when(is_accepted, F.col("asked_for")).alias("not_before"),
    )


def assign_ids(
    df: DataFrame, time_column: str, key_column: str, name: str = "id"
) -> DataFrame:
    """Add an id that sorts by `time_column`. `key_column` must be unique within a tenant."""
    new_id = sortable_id(F.col(time_column), F.col("tenant"), F.col(key_column))
    return df.withColumn(name, new_id)


def build_accepted_tasks(parsed: DataFrame) -> DataFrame:
    """Build an active task per accepted call, created at `received_at`, with its `request_key`."""
    accepted = parsed.where(F.col("outcome") == "accepted")
    return assign_ids(accepted, "received_at", "request_key").select(
        "request_key",
        "tenant",
        "id",
        "typ",
        F.lit(None).cast("string").alias("state"),
        F.col("received_at").alias("created_at"),
        "not_before",
        F.lit(None).cast("timestamp").alias("inactive_since"),
    )


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return rejected calls in the raw schema, with the outcome as `reason`."""
    rejected = parsed.where(F.col("outcome") != "accepted")
    return rejected.select(*CREATE_CALL_SCHEMA.names, F.col("outcome").alias("reason"))


def summarize_outcomes(parsed: DataFrame) -> DataFrame:
    """Count calls per tenant and outcome, with the earliest call as an example."""
    earliest = F.min(F.struct("received_at", "request_key", "body"))
    return parsed.groupBy("tenant", "outcome").agg(
        F.count("*").alias("n_calls"),
        earliest["request_key"].alias("example_key"),
        earliest["body"].alias("example_body"),
    )
