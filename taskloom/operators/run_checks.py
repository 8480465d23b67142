"""Check runs against the service guarantees: each task is processed once, and not before due."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.domain import (
    QUEUE_KEY,
    QUEUED_ID,
    RUN_KEY,
    RUN_RESULTS,
    RUN_TASK_KEY,
    TASK_ID,
)
from taskloom.functions.times import timestamp_literal, micros_between
from taskloom.functions.values import is_true
from taskloom.operators.constraints import select_queue_key
from taskloom.operators.joins import join_lookup
from taskloom.operators.ordering import OrderedGroups, max_before, min_before
from taskloom.operators.states import get_earliest_tasks
from taskloom.scratch import materialize


def group_runs_by_task(runs: DataFrame) -> OrderedGroups:
    """Group runs by task, ordered by start time."""
    return OrderedGroups.of(runs, RUN_TASK_KEY, ["started_at", "id"])


def with_task_columns(runs: DataFrame, tasks: DataFrame, *columns: str) -> DataFrame:
    """Add `columns` from each run's task, prefixed with `task_`; null if the task is missing."""
    prefixed_cols = [F.col(name).alias(f"task_{name}") for name in columns]
    task_lookup = get_earliest_tasks(tasks, *columns).select(
        "tenant", F.col("id").alias("task"), *prefixed_cols
    )
    return join_lookup(runs, task_lookup, RUN_TASK_KEY)


def find_redundant_runs(runs: DataFrame) -> DataFrame:
    """Return runs that overlap an earlier run of the same task or start after a successful one."""
    finished_at = F.col("finished_at")
    started_at = F.col("started_at")
    windowed = group_runs_by_task(runs).scan(
        any_open=max_before(finished_at.isNull()),
        latest_end=max_before(finished_at),
        first_success=min_before(F.when(F.col("state") == "done", finished_at)),
    )
    return windowed.rows.select(
        *RUN_KEY,
        "task",
        is_true(F.col("any_open") | (F.col("latest_end") > started_at)).alias(
            "is_overlap"
        ),
        is_true(F.col("first_success") <= started_at).alias("is_after_done"),
    ).where(F.col("is_overlap") | F.col("is_after_done"))


def untimely_runs(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per run and start time violation (`too_early` or `after_delete`)."""
    started_at = F.col("started_at")
    not_before = F.col("task_not_before")
    ended_at = F.col("task_inactive_since")

    def build_violation(finding: str, condition: Column, limit_at: Column) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(finding).alias("finding"), limit_at.alias("limit_at")),
        )

    is_deleted = F.col("task_state") == "deleted"
    violations = F.array(
        build_violation("too_early", started_at < not_before, not_before),
        build_violation("after_delete", is_deleted & (started_at > ended_at), ended_at),
    )
    enriched_runs = with_task_columns(
        runs, tasks, "state", "not_before", "inactive_since"
    )
    violating_runs = enriched_runs.withColumn("breach", F.explode(violations)).where(
        F.col("breach").isNotNull()
    )
    return violating_runs.select(
        *RUN_KEY,
        "breach.finding",
        "task",
        "breach.limit_at",
        F.abs(micros_between("breach.limit_at", started_at)).alias("off_by_us"),
    )


def find_live_tasks_with_finished_runs(
    tasks: DataFrame, runs: DataFrame, finished_by: datetime
) -> DataFrame:
    """Return live tasks whose latest run ended by `finished_by`, with its result and end time."""
    latest_run = F.max(F.struct("started_at", "id", "state", "finished_at")).alias(
        "run"
    )
    finished_runs = (
        runs.groupBy(RUN_TASK_KEY)
        .agg(latest_run)
        .where(F.col("run.state").isin(*RUN_RESULTS))
        .where(F.col("run.finished_at") <= timestamp_literal(finished_by))
        .withColumnRenamed("task", "id")
    )
    live_tasks = tasks.where(F.col("state").isNull() & F.col("inactive_since").isNull())
    updates = {"state": F.col("run.state"), "inactive_since": F.col("run.finished_at")}
    return (
        join_lookup(live_tasks, finished_runs, TASK_ID, "inner")
        .withColumns(updates)
        .select(tasks.columns)
    )


def stuck_runs(
    queue: DataFrame, runs: DataFrame, overdue_before: datetime
) -> DataFrame:
    """Return tasks whose running flag and open runs disagree or whose last open run is overdue."""
    running_flags = queue.where("is_running").select("tenant", "task_id", "is_running")
    open_runs = runs.where(F.col("finished_at").isNull()).select(
        "tenant", F.col("task").alias("task_id"), "started_at"
    )
    by_task = running_flags.unionByName(open_runs, allowMissingColumns=True).groupBy(
        "tenant", "task_id"
    )
    finding = (
        F.when(F.col("n_open_runs") == 0, "flag_without_run")
        .when(F.col("n_flags") == 0, "run_without_flag")
        .when(F.col("last_started_at") < timestamp_literal(overdue_before), "overdue")
    )
    return (
        by_task.agg(
            F.count("is_running").alias("n_flags"),
            F.count("started_at").alias("n_open_runs"),
            F.max("started_at").alias("last_started_at"),
        )
        .select(
            "tenant",
            "task_id",
            finding.alias("finding"),
            "n_open_runs",
            "last_started_at",
        )
        .where(F.col("finding").isNotNull())
    )


def filter_applicable_deadlines(deadlines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the queue rows whose task had not ended by the row's `deadline`."""
    joined = deadlines.join(
        select_queue_key(tasks, "inactive_since"), QUEUE_KEY, "left"
    )
    ended_by_deadline = is_true(F.col("inactive_since") <= F.col("deadline"))
    return joined.where(~ended_by_deadline).select(*QUEUE_KEY, "queued_at", "deadline")


def with_deadline_met(deadlines: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `is_met`: whether a run of the id started between `queued_at` and `deadline`, inclusive.

    This holds if the latest start up to the deadline is at or after `queued_at`. Sorting starts and
    deadlines together finds that start without a range join.
    """
    run_starts = runs.select("tenant", F.col("task").alias("task_id"), "started_at")
    events = deadlines.unionByName(run_starts, allowMissingColumns=True)
    events = materialize(
        events.withColumn("moment", F.coalesce("started_at", "deadline"))
    )
    # Run starts have a null `task_created_at`, so they sort before deadlines at the same timestamp.
    groups = OrderedGroups.of(events, QUEUED_ID, ["moment", "task_created_at"])
    windowed = groups.scan(latest_start=max_before("started_at")).rows
    is_met = is_true(F.col("latest_start") >= F.col("queued_at"))
    return windowed.where(F.col("deadline").isNotNull()).select(
        *deadlines.columns, is_met.alias("is_met")
    )
