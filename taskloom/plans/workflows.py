"""Workflows that run several jobs against one output directory.

Every step is either idempotent or records its completion in the version it publishes, so an
interrupted workflow can simply be rerun.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME, RESTORE_TIME
from taskloom.domain import LEGACY_STATES, QUEUE_KEY, RETIRED_STATES, TASK_ID, TASK_KEY
from taskloom.functions.times import as_utc, timestamp_literal
from taskloom.functions.values import map_value
from taskloom.operators import queueing
from taskloom.operators.audit_log import with_row_image
from taskloom.operators.changes import extract_changes, join_versions
from taskloom.operators.constraints import select_queue_key, check_rows, legacy_rules
from taskloom.operators.deletion import get_deleted_rows
from taskloom.operators.joins import add_exists_flag
from taskloom.operators.migration import migrate_legacy, recode_column
from taskloom.operators.snapshot import queue_as_of
from taskloom.operators.states import with_derived_state
from taskloom.plans.admission import DRAINED_TASKS, drain_backlog
from taskloom.plans.audit import restore_to_point_in_time
from taskloom.plans.calls import create_tasks, read_created_tasks, soft_delete_tasks
from taskloom.plans.dumps import load_task_dump
from taskloom.plans.reports import repeated_submissions
from taskloom.plans.runs import settle_finished_tasks
from taskloom.plans.states import publish_state_snapshot
from taskloom.plans.task_changes import insert_tasks, apply_task_changes, update_tasks
from taskloom.schemas import TEXT, TIME, schema
from taskloom.scratch import materialize
from taskloom.sources.layout import Table
from taskloom.sources.store import Store
from taskloom.sources.tables import (
    ACCEPTED_REQUESTS,
    CAPTURED_AUDIT,
    QUEUE,
    REJECTED_LEGACY,
    SNAPSHOT,
    TASKS,
)

_OUTCOME_SCHEMA = schema(tenant=TEXT, id=TEXT, created_at=TIME, outcome=TEXT)

CUTOVER_OUTCOMES = Table("cut_over_outcomes", _OUTCOME_SCHEMA, TASK_ID)
ROLLBACK_OUTCOMES = Table("roll_back_outcomes", _OUTCOME_SCHEMA, TASK_KEY)


def _admit_and_publish(store: Store, as_of: datetime) -> None:
    for job in (drain_backlog, publish_state_snapshot):
        job(store.spark, store.inputs.folder, store.root, as_of=as_of)
    store.reload()


def _rename_to_task_key(queue: DataFrame, *columns: str) -> DataFrame:
    return queue.select(*QUEUE_KEY, *columns).toDF(*TASK_KEY, *columns)


def _with_state_and_listed_flag(
    store: Store, tasks: DataFrame, as_of: datetime
) -> DataFrame:
    """Derive each stored task's state and add `is_listed`, true if the task is in the snapshot."""
    derived = with_derived_state(tasks, store.read(QUEUE), as_of)
    return add_exists_flag(derived, store.read(SNAPSHOT), TASK_KEY, "is_listed")


def audit_every_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the create, load, settle and delete jobs on one task table and return their audit trail.

    The jobs log their changes at one-second intervals after `as_of`. Each entry includes fields
    from its row image and `task_ref`: the key of the request that created the task, or the task id.
    """
    store = Store(spark, data_dir, out_dir)
    create_time, load_time, settle_time, delete_time = (
        as_of + timedelta(seconds=n) for n in (1, 2, 3, 4)
    )
    create_tasks(spark, data_dir, store.root, as_of=create_time)
    load_task_dump(spark, data_dir, store.root, as_of=load_time)
    settle_finished_tasks(
        spark, data_dir, store.root, as_of=as_of, logged_at=settle_time
    )
    soft_delete_tasks(spark, data_dir, store.root, as_of=delete_time)
    store.reload()

    job_names = (
        "create_tasks",
        "load_task_dump",
        "settle_finished_tasks",
        "soft_delete_tasks",
    )
    entries = with_row_image(
        store.read(CAPTURED_AUDIT).where(F.col("app").isin(*job_names))
    )
    return entries.join(store.read(ACCEPTED_REQUESTS), TASK_KEY, "left").select(
        "app",
        "tenant",
        F.coalesce("request_key", "id").alias("task_ref"),
        "created_at",
        "operation",
        "executed_at",
        "userid",
        "id",
        *(f"image.{name}" for name in ("typ", "state", "not_before", "inactive_since")),
        "row_data",
    )


def track_created_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Create tasks, delete duplicates caused by retries, admit the rest and report their status.

    Returns the task of each accepted request as a fetch call would see it afterwards, with flags
    for whether a worker may start it (`is_due`) and whether list calls return it (`is_listed`).
    """
    store = Store(spark, data_dir, out_dir)
    create_tasks(spark, data_dir, store.root, as_of=as_of)
    store.reload()
    retries = repeated_submissions(spark, data_dir)
    accepted_retries = store.read(ACCEPTED_REQUESTS).join(
        retries, "request_key", "left_semi"
    )
    duplicate_tasks = materialize(
        store.read_matching(TASKS, accepted_retries, TASK_KEY)
    )
    delete_calls = duplicate_tasks.withColumn("received_at", timestamp_literal(as_of))
    deleted = get_deleted_rows(duplicate_tasks, store.read(QUEUE), delete_calls)
    update_tasks(store, deleted, as_of, "track_created_tasks")
    store.publish()
    _admit_and_publish(store, as_of)

    tasks = materialize(read_created_tasks(store))
    due_keys = _rename_to_task_key(queueing.due_tasks(tasks, store.read(QUEUE), as_of))
    tracked = add_exists_flag(
        _with_state_and_listed_flag(store, tasks, as_of), due_keys, TASK_KEY, "is_due"
    )
    return tracked.select("request_key", *TASKS.columns, "is_due", "is_listed")


def _merge_legacy(store: Store, as_of: datetime) -> None:
    """Validate legacy tasks with no recorded outcome and insert the valid ones into the task table."""
    legacy = store.missing(CUTOVER_OUTCOMES, store.inputs.read("legacy_tasks"))
    recoded = recode_column(legacy, "state", LEGACY_STATES, RETIRED_STATES)
    existing_ids = (
        store.read_matching(TASKS, legacy, TASK_ID).select(TASK_ID).distinct()
    )
    validated = add_exists_flag(
        check_rows(recoded, legacy_rules()), existing_ids, TASK_ID, "is_taken"
    )
    outcome = (
        F.when(F.size(F.array_remove("violations", "not_before_check")) > 0, "invalid")
        .when(F.size("violations") > 0, "too_far")
        .when(F.col("is_taken"), "exists")
        .otherwise("merged")
    )
    classified = materialize(validated.withColumn("outcome", outcome))
    migrated, _ = migrate_legacy(classified.where("outcome = 'merged'"), as_of)
    insert_tasks(store, migrated, as_of, "cut_over_legacy_tasks")
    reasons = F.array_compact(
        F.array_append("violations", F.when(F.col("is_taken"), "id_unique"))
    )
    rejected = classified.where("outcome != 'merged'").withColumn("violations", reasons)
    store.upsert(REJECTED_LEGACY, rejected)
    store.append(CUTOVER_OUTCOMES, classified)


def cut_over_legacy_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Merge legacy tasks into the task table, admit them and publish them in the snapshot.

    Retired states are remapped first. A task is quarantined if it fails validation (`invalid`), is
    scheduled too far ahead (`too_far`) or its id is already in use (`exists`). Tasks with outcome
    `merged` are returned as a fetch call would see them afterwards, with the one-minute round in
    which they were admitted as `round_no`.
    """
    store = Store(spark, data_dir, out_dir)
    _merge_legacy(store, as_of)
    store.publish()
    _admit_and_publish(store, as_of)

    outcomes = store.read(CUTOVER_OUTCOMES)
    merged = store.read(TASKS).join(
        outcomes.where("outcome = 'merged'"), TASK_KEY, "left_semi"
    )
    admissions = _rename_to_task_key(store.read(DRAINED_TASKS), "round_no")
    task_status = _with_state_and_listed_flag(store, merged, as_of).join(
        admissions, TASK_KEY, "left"
    )
    report = outcomes.drop("created_at").join(materialize(task_status), TASK_ID, "left")
    return report.select(
        *TASK_ID, "outcome", *TASKS.columns[2:], "round_no", "is_listed"
    )


def _restore_from_backup(store: Store, restore_time: datetime, as_of: datetime) -> None:
    restored = restore_to_point_in_time(
        store.spark, store.inputs.folder, store.root, restore_time=restore_time
    )
    store.reload()
    diff = materialize(join_versions(store.read(TASKS), restored, TASK_KEY))
    apply_task_changes(
        store, extract_changes(diff, TASK_KEY), as_of, "roll_back_service"
    )
    queue = queue_as_of(store.read(QUEUE), restore_time)
    store.replace(QUEUE, queue.join(select_queue_key(restored), QUEUE_KEY, "left_semi"))
    store.replace(DRAINED_TASKS, store.empty(DRAINED_TASKS))
    outcome = map_value(
        F.col("operation"), {"I": "reinstated", "U": "reverted", "D": "removed"}
    )
    store.replace(
        ROLLBACK_OUTCOMES,
        diff.withColumn("outcome", F.coalesce(outcome, F.lit("unchanged"))),
    )


def roll_back_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    restore_time: datetime = RESTORE_TIME,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Roll back the tasks, queue and snapshot to `restore_time` and return each task's outcome.

    Queue rows that existed by then are kept, marked as not running, if their task is restored.
    Waiting tasks are then admitted. The changes are logged at `as_of`, the time of the rollback, so
    that replaying the full audit log reproduces the restored table.
    """
    store = Store(spark, data_dir, out_dir)
    rollback_id = f"{as_utc(restore_time).isoformat()} at {as_utc(as_of).isoformat()}"
    if store.marks.get("rolled_back_to") != rollback_id:
        _restore_from_backup(store, restore_time, as_of)
        store.marks["rolled_back_to"] = rollback_id
        store.publish()
    _admit_and_publish(store, restore_time)

    task_status = _with_state_and_listed_flag(store, store.read(TASKS), restore_time)
    report = (
        store.read(ROLLBACK_OUTCOMES)
        .join(task_status, TASK_KEY, "left")
        .fillna({"is_listed": False})
    )
    report = add_exists_flag(
        report, _rename_to_task_key(store.read(QUEUE)), TASK_KEY, "is_queued"
    )
    report = add_exists_flag(
        report, _rename_to_task_key(store.read(DRAINED_TASKS)), TASK_KEY, "is_admitted"
    )
    queue_status = F.when(F.col("is_admitted"), "admitted").when(
        F.col("is_queued"), "kept"
    )
    return report.select(
        *TASK_KEY,
        "outcome",
        queue_status.otherwise("none").alias("queue_row"),
        "state",
        "is_listed",
    )
