"""Streaming jobs for the task lifecycle: creation, admission, release and deletion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.domain import QUEUE_KEY, QUEUED_ID, TASK_ID, TASK_KEY
from taskloom.functions.times import timestamp_literal, year_month
from taskloom.operators import queueing
from taskloom.operators.deletion import get_deleted_rows
from taskloom.operators.fetching import filter_valid_id_calls
from taskloom.operators.joins import join_lookup, anti_join_null_safe
from taskloom.plans.admission import read_queue_with_new_flag
from taskloom.plans.calls import read_created_tasks, store_new_tasks
from taskloom.plans.task_changes import update_tasks
from taskloom.schemas import TEXT, TIME, schema
from taskloom.scratch import materialize
from taskloom.sources.layout import (
    BY_TENANT,
    Table,
    partition_by_day,
    partition_by_id_prefix,
)
from taskloom.sources.store import Store
from taskloom.sources.tables import QUEUE, TASKS
from taskloom.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

_RELEASE_SCHEMA = schema(
    tenant=TEXT, task_id=TEXT, task_created_at=TIME, not_before=TIME, queued_at=TIME
)

HELD_TASKS = Table(
    "held_tasks", _RELEASE_SCHEMA, QUEUE_KEY, partition_by_day("not_before")
)
RELEASED_TASKS = Table(
    "released_tasks", _RELEASE_SCHEMA, QUEUE_KEY, partition_by_day("not_before")
)
INITIAL_QUEUE = Table(
    "starting_queue", schema(tenant=TEXT, task_id=TEXT), QUEUED_ID, BY_TENANT
)
# Task ids that were deleted by `stream_soft_delete` itself.
DELETIONS = Table(
    "streamed_deletions",
    schema(tenant=TEXT, id=TEXT, own_since=TIME),
    TASK_ID,
    partition_by_id_prefix("id"),
)


def stream_create_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest create calls, storing valid ones as tasks and quarantining invalid ones.

    Produces the same tasks and ids as the batch job. Calls are deduplicated against the stored
    tables, so the query is stateless. Returns the tasks created by calls.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("create_tasks", store, pace)

    def process_batch(calls: DataFrame) -> None:
        store_new_tasks(store, calls, runner.clock(as_of), "stream_create_tasks")

    runner.run(runner.read("create_requests"), process_batch)
    return read_created_tasks(store).select(
        "request_key", *TASKS.columns, year_month("created_at").alias("year_month")
    )


def stream_enqueue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enqueue live tasks as they arrive, with no timer or limit, and return the full queue.

    Ids are checked against a snapshot of the queue taken at the first batch, so rows that share
    an id are handled consistently regardless of batch boundaries.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("enqueue", store, pace)

    def process_batch(live_tasks: DataFrame) -> None:
        if not store.holds(INITIAL_QUEUE):
            store.replace(INITIAL_QUEUE, store.read(QUEUE))
        queue_rows = queueing.build_queue_rows(
            live_tasks, timestamp_literal(runner.clock(as_of))
        )
        already_queued = store.read_matching(INITIAL_QUEUE, queue_rows, QUEUED_ID)
        store.insert_missing(
            QUEUE, anti_join_null_safe(queue_rows, already_queued, QUEUED_ID)
        )

    runner.run(runner.read("tasks").where(F.col("state").isNull()), process_batch)
    return read_queue_with_new_flag(store)


def stream_soft_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Soft-delete tasks as delete calls arrive, and return the task table.

    Streaming state keeps the earliest call per id. Calls are evaluated against the stored tables.
    A late-arriving call with an earlier timestamp backdates a deletion if this stream made it.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("soft_delete", store, pace)

    def process_batch(calls: DataFrame) -> None:
        prior_deletions = store.read_matching(DELETIONS, calls, TASK_ID).join(
            calls, TASK_ID
        )
        superseded = prior_deletions.where("received_at < own_since").select(
            DELETIONS.columns
        )
        tasks = join_lookup(
            store.read_matching(TASKS, calls, TASK_ID), superseded, TASK_ID
        )
        reset_tasks = tasks.withColumn(
            "inactive_since", F.nullif("inactive_since", "own_since")
        )
        queue = store.read_matching(
            QUEUE, calls.withColumnRenamed("id", "task_id"), QUEUED_ID
        )
        deleted = materialize(
            get_deleted_rows(reset_tasks, queue, calls).where("is_changed")
        )
        update_tasks(store, deleted, runner.clock(as_of), "stream_soft_delete")
        store.upsert(
            DELETIONS,
            deleted.selectExpr(*TASK_ID, "inactive_since AS own_since").distinct(),
        )

    calls_by_id = filter_valid_id_calls(runner.read("id_requests"), "DELETE").groupBy(
        TASK_ID
    )
    runner.run(
        calls_by_id.agg(F.min("received_at").alias("received_at")),
        process_batch,
        "update",
    )
    return store.read(TASKS)


def stream_release_due_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming queue row to the workers' release log once it is due.

    The current time is the latest `queued_at` seen. Rows that are not yet due are buffered in a
    separate table that persists across restarts. A row is released only if its stored task is
    still live when it becomes due. Returns the release log, which contains no duplicates.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("release_due_tasks", store, pace)

    def process_batch(queue: DataFrame) -> None:
        now = runner.advance_clock(queue, "queued_at")
        due = runner.hold_back(HELD_TASKS, queue.where(~F.col("is_running")), now)
        tasks = store.read_matching(
            TASKS, due.select(QUEUE_KEY).toDF(*TASK_KEY), TASK_KEY
        )
        due_with_status = queueing.with_task_status(due, tasks)
        store.append(
            RELEASED_TASKS, due_with_status.where(F.col("task_status") == "live")
        )

    runner.run(runner.read("task_queue"), process_batch)
    return store.read(RELEASED_TASKS)
