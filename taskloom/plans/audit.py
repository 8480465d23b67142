"""Jobs that write, replay and analyze the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import BACKUP_TIME, EXPORT_TIME, RESTORE_TIME
from taskloom.domain import TASK_KEY
from taskloom.functions.times import timestamp_literal
from taskloom.operators import audit_history, audit_log, audit_review
from taskloom.operators.changes import apply_changes
from taskloom.operators.fetching import filter_valid_id_calls
from taskloom.plans.task_changes import read_app_audit_entries
from taskloom.scratch import cached
from taskloom.sources.current import CurrentTables
from taskloom.sources.store import Store
from taskloom.sources.tables import (
    CAPTURED_AUDIT,
    RESTORED_TASKS,
    SKIPPED_AUDIT_ENTRIES,
)


def capture_task_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    userid: str = "dba",
    app: str | None = "batch",
) -> DataFrame:
    """Diff the task backup against the current tasks and append the changes to the audit log.

    This replaces a database trigger when only exports are available. Capturing the same versions
    again is a no-op. Returns the audit entries for `app`.
    """
    store = Store(spark, data_dir, out_dir)
    before = store.inputs.read("task_backup")
    after = store.inputs.read("tasks")
    entries = audit_log.audit_changes(before, after, as_of, userid, app)
    store.insert_missing(CAPTURED_AUDIT, entries)
    store.publish()
    return read_app_audit_entries(store, app).select(entries.columns)


def restore_to_point_in_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    backup_time: datetime = BACKUP_TIME,
    restore_time: datetime = RESTORE_TIME,
) -> DataFrame:
    """Restore the task table as of `restore_time` by replaying the audit log over the backup.

    Entries whose row image has no parseable `created_at` cannot be matched and are quarantined.
    """
    store = Store(spark, data_dir, out_dir)
    audit = CurrentTables(spark, data_dir, out_dir).read("task_audit", spread=True)
    executed_at = F.col("executed_at")
    to_replay = audit.where(executed_at > timestamp_literal(backup_time))
    to_replay = to_replay.where(executed_at <= timestamp_literal(restore_time))
    with cached(audit_log.keyed_entries(to_replay)) as entries:
        backup = store.inputs.read("task_backup")
        changes = audit_log.net_changes(entries)
        store.replace(RESTORED_TASKS, apply_changes(backup, changes, TASK_KEY))
        store.insert_missing(
            SKIPPED_AUDIT_ENTRIES, audit_log.get_unkeyed_entries(entries)
        )
    store.publish()
    return store.read(RESTORED_TASKS)


def task_version_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of tasks: one row per version, with its validity interval.

    No-op updates do not create a version. `valid_to` is null for the current version.
    """
    audit = CurrentTables(spark, data_dir, out_dir).read("task_audit")
    return audit_history.version_history(audit)


def audit_field_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Explode logged updates into field-level changes with the old value, new value and author.

    Each update is compared with the task's previous entry; `entry_no` is its position in the
    task's log.
    """
    audit = CurrentTables(spark, data_dir, out_dir).read("task_audit")
    return audit_history.field_changes(audit)


def illegal_audit_transitions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flag audit entries that are not a valid transition from the previous entry.

    These indicate a lost entry or a write that bypassed the service: a log that starts without an
    insert, a duplicate insert, a change after removal, or a change from a terminal state.
    """
    audit = CurrentTables(spark, data_dir, out_dir).read("task_audit")
    return audit_history.illegal_transitions(audit)


def reconcile_audit_with_tasks(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the audit log with the task table and return the mismatched rows.

    Mismatch types are `never_logged`, `still_present` (after a logged removal),
    `removal_not_logged`, and `differs` (values do not match the latest row image).
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    return audit_log.reconcile(
        inputs.read("task_audit", spread=True), inputs.read("tasks")
    )


def lookup_as_of_request(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """As-of join fetch requests to the audit log to find the row stored at request time.

    This shows what a caller could have seen. `outcome` is `present`, `removed` or `no_entry`, and
    `as_of` is the timestamp of the matched audit entry.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    requests = filter_valid_id_calls(inputs.read("id_requests"), "GET").distinct()
    return audit_history.get_stored_state_as_of(requests, inputs.read("task_audit"))


def audit_actor_activity(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count logged inserts, updates and deletes by month, user and application.

    The counts of affected tenants and tasks show whether an actor's access matches its role.
    """
    audit = CurrentTables(spark, data_dir, out_dir).read("task_audit")
    return audit_review.actor_activity(audit)


def sample_audit_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified sample of `size` audit entries per tenant and operation for manual review.

    The sample is deterministic for a given seed. `sample_weight` is the number of entries that
    each sampled row represents.
    """
    audit = CurrentTables(spark, data_dir, out_dir).read("task_audit")
    return audit_review.stratified_sample(audit, ["tenant", "operation"], size, seed)
