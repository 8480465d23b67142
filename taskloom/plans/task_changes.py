"""The single write path for the task table, which logs an audit entry for every changed row."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.functions.times import as_utc
from taskloom.operators.audit_log import build_audit_entries
from taskloom.operators.changes import apply_changes
from taskloom.scratch import materialize, scratch_scope
from taskloom.sources.store import Store
from taskloom.sources.tables import CAPTURED_AUDIT, TASKS

AUDIT_USER = "dba"

_LAST_LOGGED_MARKER = "audit.last_logged"


def apply_task_changes(
    store: Store, changes: DataFrame, as_of: datetime, app: str
) -> None:
    """Apply task changes by `operation` and log them. The next publish commits both atomically.

    The log is replayed in timestamp order, so each batch needs a strictly increasing timestamp:
    `as_of` or one microsecond after the previous batch, whichever is later.
    """
    logged_at = as_utc(as_of)
    if last_logged := store.marks.get(_LAST_LOGGED_MARKER):
        logged_at = max(
            logged_at, datetime.fromisoformat(last_logged) + timedelta(microseconds=1)
        )
    store.marks[_LAST_LOGGED_MARKER] = logged_at.isoformat()
    with scratch_scope():
        changes = materialize(changes.select("operation", *TASKS.columns))
        store.replace_partitions(
            TASKS, changes, lambda existing: apply_changes(existing, changes, TASKS.key)
        )
        store.append(
            CAPTURED_AUDIT, build_audit_entries(changes, logged_at, AUDIT_USER, app)
        )


def insert_tasks(store: Store, tasks: DataFrame, as_of: datetime, app: str) -> None:
    apply_task_changes(store, tasks.withColumn("operation", F.lit("I")), as_of, app)


def update_tasks(store: Store, tasks: DataFrame, as_of: datetime, app: str) -> None:
    apply_task_changes(store, tasks.withColumn("operation", F.lit("U")), as_of, app)


def read_app_audit_entries(store: Store, app: str | None) -> DataFrame:
    """Read the audit entries that `app` has written to the store."""
    return store.read(CAPTURED_AUDIT).where(F.col("app").eqNullSafe(app))
