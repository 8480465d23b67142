"""Soft deletes: a task is marked as deleted, but its task and queue rows are retained.

An id is deletable if at least one of its rows is active and not running. All its rows then get the
earliest call's timestamp as `inactive_since`, so duplicate or out-of-order calls have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.domain import HTTP_STATUS, TASK_ID, TASK_KEY
from taskloom.functions.values import is_true, map_value
from taskloom.operators.changes import apply_changes
from taskloom.operators.joins import join_lookup
from taskloom.operators.states import aggregate_queue_flags
from taskloom.scratch import materialize


def _get_deletion_status(
    tasks: DataFrame, queue: DataFrame, protect_running: bool
) -> DataFrame:
    """Return `is_deletable`, `was_deleted` and, if deleted, `deleted_since` for each task id."""
    is_active = F.col("inactive_since").isNull()
    is_deleted = F.col("state") == "deleted"
    status = tasks.groupBy(TASK_ID).agg(
        F.bool_or(is_active).alias("has_open_row"),
        F.bool_or(is_active & F.col("state").isNotNull()).alias(
            "has_open_row_with_state"
        ),
        F.bool_or(is_deleted).alias("was_deleted"),
        F.min(F.when(is_deleted, F.col("inactive_since"))).alias("deleted_since"),
    )
    if not protect_running:
        return status.withColumn("is_deletable", F.col("has_open_row"))
    # A stored state takes precedence over the queue flag, so a row with a state is never running.
    is_deletable = F.when(F.col("is_running"), F.col("has_open_row_with_state"))
    flagged = status.join(
        aggregate_queue_flags(queue.where("is_running")), TASK_ID, "left"
    )
    return flagged.withColumn(
        "is_deletable", is_deletable.otherwise(F.col("has_open_row"))
    )


def get_deleted_rows(
    tasks: DataFrame, queue: DataFrame, calls: DataFrame, protect_running: bool = True
) -> DataFrame:
    """Return the rows soft-deleted by the calls, with their updated values.

    `is_changed` is false for a row that already had those values and is included only because it
    shares its id with an active row.
    """
    delete_times = calls.groupBy(TASK_ID).agg(F.min("received_at").alias("deleted_at"))
    # Join the task table once, then check deletability for the requested rows only.
    requested_tasks = materialize(join_lookup(tasks, delete_times, TASK_ID, "inner"))
    deletable_ids = (
        _get_deletion_status(requested_tasks, queue, protect_running)
        .where("is_deletable")
        .select(TASK_ID)
    )
    tasks_to_delete = join_lookup(requested_tasks, deletable_ids, TASK_ID, "inner")
    is_unchanged = (F.col("state") == "deleted") & (
        F.col("inactive_since") == F.col("deleted_at")
    )
    return tasks_to_delete.withColumns(
        {
            "is_changed": ~is_true(is_unchanged),
            "state": F.lit("deleted"),
            "inactive_since": F.col("deleted_at"),
        }
    ).select(*tasks.columns, "is_changed")


def soft_delete(
    tasks: DataFrame, queue: DataFrame, calls: DataFrame, protect_running: bool = True
) -> DataFrame:
    """Return the full task table with the delete calls applied."""
    deleted = get_deleted_rows(tasks, queue, calls, protect_running)
    return apply_changes(tasks, deleted.withColumn("operation", F.lit("U")), TASK_KEY)


def delete_outcomes(
    calls: DataFrame, tasks: DataFrame, queue: DataFrame, protect_running: bool = True
) -> DataFrame:
    """Add `outcome`, `http_status` and the task's `inactive_since` to deduplicated delete calls.

    Calls for the same id apply in order of `received_at`, then `request_key`. Only the first can
    delete the task, so it is found with `min` to avoid sorting a potentially very large group.
    """
    arrival_order = F.struct("received_at", "request_key")
    first_calls = calls.groupBy(TASK_ID).agg(F.min(arrival_order).alias("first_call"))
    deletion_status = first_calls.join(
        _get_deletion_status(tasks, queue, protect_running), TASK_ID
    )
    is_deletable = F.col("is_deletable")
    outcome = (
        F.when(F.col("id").isNull(), "bad_id")
        .when(is_deletable.isNull(), "not_found")
        .when(is_deletable & (arrival_order == F.col("first_call")), "deleted")
        .when(is_deletable | F.col("was_deleted"), "already_deleted")
        .otherwise("forbidden")
    )
    inactive_since = F.when(is_deletable, F.col("first_call.received_at")).otherwise(
        F.col("deleted_since")
    )
    return join_lookup(calls, deletion_status, TASK_ID).select(
        *calls.columns,
        outcome.alias("outcome"),
        map_value(outcome, HTTP_STATUS).alias("http_status"),
        inactive_since.alias("inactive_since"),
    )
