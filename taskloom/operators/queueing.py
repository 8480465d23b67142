"""Queue operations: admitting tasks, finding due tasks, and pruning stale rows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.domain import ADMISSION_LIMIT, QUEUE_KEY, TASK_ID
from taskloom.functions.times import MICROS_PER_MINUTE, floor_div, timestamp_literal
from taskloom.functions.values import union_with_label
from taskloom.operators.constraints import select_queue_key
from taskloom.operators.joins import join_lookup, add_exists_flag
from taskloom.operators.ordering import OrderedGroups, max_before, row_position, top_k
from taskloom.operators.states import aggregate_queue_flags


def build_queue_rows(
    tasks: DataFrame, queued_at: Column, *extra_cols: str
) -> DataFrame:
    """Build a new queue row for each task. `not_before` defaults to the task's creation time."""
    return select_queue_key(
        tasks,
        F.coalesce("not_before", "created_at").alias("not_before"),
        queued_at.alias("queued_at"),
        F.lit(False).alias("is_running"),
        F.lit(0).cast("smallint").alias("retries"),
        *extra_cols,
    )


def select_admission_candidates(
    states: DataFrame, as_of: datetime, limit: int | None
) -> DataFrame:
    """Return queue rows for each tenant's `limit` lowest ids in state `created` (all if None)."""
    waiting_tasks = states.where(F.col("state") == "created")
    if limit is not None:
        waiting_tasks = top_k(waiting_tasks, ["tenant"], ["id"], limit)
    return build_queue_rows(waiting_tasks, timestamp_literal(as_of))


def build_admitted_rows(
    states: DataFrame,
    queue: DataFrame,
    as_of: datetime,
    limit: int | None = ADMISSION_LIMIT,
) -> DataFrame:
    """Return the rows that one admission round adds to the queue.

    Candidates that are already queued still count toward `limit`, so admission is idempotent for a
    given snapshot. Further tasks are admitted only after the snapshot is refreshed.
    """
    return select_admission_candidates(states, as_of, limit).join(
        queue, QUEUE_KEY, "left_anti"
    )


def with_task_status(queue: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add `task_status` (`live`, `ended` or `missing`) to each queue row."""
    status = F.when(F.col("state").isNull(), "live").otherwise("ended")
    joined = queue.join(
        select_queue_key(tasks, status.alias("task_status")), QUEUE_KEY, "left"
    )
    return joined.fillna({"task_status": "missing"})


def classify_candidates(
    candidates: DataFrame, queue: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Check candidates from a stale snapshot against current tables; add `outcome`, `has_ended`.

    The outcome is `conflict` if the candidate is already queued, `orphan` if its task no longer
    exists, and `admitted` otherwise.
    """
    flagged = add_exists_flag(
        with_task_status(candidates, tasks), queue, QUEUE_KEY, "is_queued"
    )
    outcome = (
        F.when(F.col("is_queued"), "conflict")
        .when(F.col("task_status") == "missing", "orphan")
        .otherwise("admitted")
    )
    has_ended = F.col("task_status") == "ended"
    return flagged.select(
        *candidates.columns, outcome.alias("outcome"), has_ended.alias("has_ended")
    )


def get_waiting_tasks(tasks: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the live tasks whose id has no queue row."""
    return join_lookup(
        tasks.where(F.col("state").isNull()),
        aggregate_queue_flags(queue),
        TASK_ID,
        "left_anti",
    )


def build_admission_schedule(
    waiting_tasks: DataFrame, start: datetime, limit: int, source: DataFrame
) -> DataFrame:
    """Build queue rows for all waiting tasks, admitting `limit` per tenant per minute from `start`.

    Each round admits the lowest remaining ids, so `round_no` can be derived from a task's rank with
    a single sort instead of a loop. `source` is the table that `waiting_tasks` was derived from.
    """
    backlogs = OrderedGroups.of_result(waiting_tasks, ["tenant"], ["id"], source)
    ranked = backlogs.scan(rank=row_position()).rows
    scheduled = ranked.withColumn("round_no", floor_div(F.col("rank") - 1, limit) + 1)
    queued_at = timestamp_literal(start) + (F.col("round_no") - 1) * F.lit(
        timedelta(minutes=1)
    )
    return build_queue_rows(scheduled, queued_at, "round_no")


def assign_admission_slots(
    new_rows: DataFrame, scheduled_rows: DataFrame, limit: int = ADMISSION_LIMIT
) -> DataFrame:
    """Advance the `queued_at` of each new queue row to the next minute with free capacity.

    Each minute has `limit` slots per tenant. New rows are assigned slots after `scheduled_rows`, in
    order of arrival time and id. A row gets the later of its earliest eligible slot and the slot
    after the previous row's; a running maximum computes this for all minutes in one pass.
    """
    combined = union_with_label({"booked": scheduled_rows, "new": new_rows}, "origin")
    groups = OrderedGroups.of(combined, ["tenant"], ["origin", "queued_at", "task_id"])
    is_new = F.col("origin") == "new"
    earliest_minute = floor_div(
        F.unix_micros("queued_at"), MICROS_PER_MINUTE
    ) + is_new.cast("int")
    slot_offset = earliest_minute * limit - F.col("rank")
    ranked = (
        groups.scan(rank=row_position())
        .scan(earlier_lead=max_before(slot_offset))
        .rows.where(is_new)
    )
    slot = F.col("rank") + F.greatest(slot_offset, "earlier_lead")
    slot_time = F.timestamp_micros(floor_div(slot, limit) * MICROS_PER_MINUTE)
    return ranked.withColumn("queued_at", slot_time).select(scheduled_rows.columns)


def get_idle_live_rows(queue: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the queue rows that are not running and whose task exists and has not ended."""
    live_keys = select_queue_key(tasks.where(F.col("state").isNull()))
    return queue.where(~F.col("is_running")).join(live_keys, QUEUE_KEY, "left_semi")


def due_tasks(tasks: DataFrame, queue: DataFrame, as_of: datetime) -> DataFrame:
    """Return the queue rows that a worker may start at `as_of`."""
    return get_idle_live_rows(
        queue.where(F.col("not_before") <= timestamp_literal(as_of)), tasks
    )


def with_pruning_outcome(queue: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the pruning outcome (`fate`) and an `is_kept` flag to each queue row.

    The outcome is `live`, `held` (running but not live), `removed_ended` or `removed_orphan`.
    """
    outcome = (
        F.when(F.col("task_status") == "live", "live")
        .when(F.col("is_running"), "held")
        .when(F.col("task_status") == "ended", "removed_ended")
        .otherwise("removed_orphan")
    )
    return with_task_status(queue, tasks).select(
        *queue.columns,
        outcome.alias("fate"),
        outcome.isin("live", "held").alias("is_kept"),
    )


def summarize_pruning(outcomes: DataFrame) -> DataFrame:
    """Count the rows returned by `with_pruning_outcome` per tenant and outcome."""
    return outcomes.groupBy("tenant").agg(
        *(
            F.count_if(F.col("fate") == outcome).alias(f"n_{outcome}")
            for outcome in ("live", "held", "removed_ended", "removed_orphan")
        ),
        F.min(F.when(F.col("is_kept"), F.col("queued_at"))).alias("oldest_kept_at"),
    )
