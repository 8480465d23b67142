"""Task lifecycle state derivation.

The task table stores only terminal states. An active task's state is derived from the queue:

    created    not in the queue, even if scheduled for the future
    running    at least one queue row for its id is flagged as running
    deferred   queued, and the task's own `not_before` is after `as_of`
    pending    any other queued task
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.domain import TASK_ID
from taskloom.functions.times import timestamp_literal
from taskloom.operators.joins import join_lookup


def aggregate_queue_flags(queue: DataFrame) -> DataFrame:
    """Return one row per queued id, with `is_running` true if any of its queue rows is running."""
    by_id = queue.groupBy("tenant", F.col("task_id").alias("id"))
    return by_id.agg(F.bool_or("is_running").alias("is_running"))


def derived_state(as_of: datetime | Column) -> Column:
    """Build the state expression for task rows joined with `is_running` (null if not queued)."""
    as_of_col = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    active_state = (
        F.when(F.col("is_running").isNull(), "created")
        .when(F.col("is_running"), "running")
        .when(F.col("not_before") > as_of_col, "deferred")
        .otherwise("pending")
    )
    return F.coalesce("state", active_state)


def _union_ended_tasks(
    tasks: DataFrame, flagged_active: DataFrame, as_of: datetime
) -> DataFrame:
    """Derive the states of active tasks and union them with the ended tasks.

    Ended tasks make up most of the table and need no queue data, so they are never shuffled.
    """
    # The explicit null lets the optimizer prune the active branch when filtering on a terminal state.
    active = flagged_active.withColumn("state", F.lit(None)).withColumn(
        "state", derived_state(as_of)
    )
    return tasks.where(F.col("state").isNotNull()).unionByName(
        active.select(tasks.columns)
    )


def derive_current_states(
    tasks: DataFrame, queue: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each task row exactly once, with its derived state."""
    active = tasks.where(F.col("state").isNull())
    return _union_ended_tasks(
        tasks, join_lookup(active, aggregate_queue_flags(queue), TASK_ID), as_of
    )


def build_task_state_view(
    tasks: DataFrame, queue: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the raw state view, in which an active task appears once per matching queue row.

    The outer join is written as an inner join plus an anti join because only an inner join can
    split skewed keys on either side.
    """
    active = tasks.where(F.col("state").isNull())
    queue_rows = queue.select("tenant", F.col("task_id").alias("id"), "is_running")
    unqueued = join_lookup(
        active, queue_rows.select(TASK_ID).distinct(), TASK_ID, "left_anti"
    )
    flagged = active.join(queue_rows, TASK_ID).unionByName(
        unqueued, allowMissingColumns=True
    )
    return _union_ended_tasks(tasks, flagged, as_of)


def with_derived_state(
    unique_tasks: DataFrame, queue: DataFrame, as_of: datetime
) -> DataFrame:
    """Derive the state of tasks already grouped by id, reusing that shuffle for the join."""
    flagged = unique_tasks.join(aggregate_queue_flags(queue), TASK_ID, "left")
    return flagged.withColumn("state", derived_state(as_of)).select(
        unique_tasks.columns
    )


def filter_unique_tasks(tasks: DataFrame) -> DataFrame:
    """Keep tasks whose id is unique within their tenant. Only these can be listed or admitted."""
    first_values = [
        F.first(name).alias(name) for name in tasks.columns if name not in TASK_ID
    ]
    by_id = tasks.groupBy(TASK_ID).agg(F.count("*").alias("n_rows"), *first_values)
    return by_id.where(F.col("n_rows") == 1).select(tasks.columns)


def derive_unique_states(
    tasks: DataFrame, queue: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the tasks kept by `filter_unique_tasks`, with their derived states."""
    return with_derived_state(filter_unique_tasks(tasks), queue, as_of)


def get_earliest_tasks(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest created task for each id, with `created_at` and the given columns."""
    earliest = F.min(F.struct("created_at", *columns)).alias("task")
    return tasks.groupBy(TASK_ID).agg(earliest).select(*TASK_ID, "task.*")


def filter_registered_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Keep rows of registered tenants. Spark broadcasts the registry if its files are small."""
    return df.join(tenants.select("tenant"), "tenant", "left_semi")
