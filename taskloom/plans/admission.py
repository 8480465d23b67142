"""Jobs that populate, query and prune the task queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import BACKUP_TIME, EXPORT_TIME
from taskloom.domain import ADMISSION_LIMIT, QUEUE_KEY
from taskloom.operators import queueing
from taskloom.operators.joins import add_exists_flag
from taskloom.operators.snapshot import build_snapshot, queue_as_of
from taskloom.operators.states import filter_registered_tenants, filter_unique_tasks
from taskloom.plans.states import get_or_publish_snapshot
from taskloom.schemas import BIGINT, QUEUE_SCHEMA, schema
from taskloom.scratch import materialize
from taskloom.sources.current import CurrentTables
from taskloom.sources.layout import Table
from taskloom.sources.store import Store
from taskloom.sources.tables import QUEUE, TASKS, TENANTS

DRAINED_TASKS = Table("drained_tasks", schema(QUEUE_SCHEMA, round_no=BIGINT), QUEUE_KEY)


def read_queue_with_new_flag(store: Store) -> DataFrame:
    """Read the store's queue, flagging rows absent from the exported queue as `is_new`."""
    flagged = add_exists_flag(
        store.read(QUEUE), store.inputs.read(QUEUE.seed), QUEUE_KEY, "is_old"
    )
    return flagged.select(*QUEUE.columns, (~F.col("is_old")).alias("is_new"))


def populate_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    limit: int | None = ADMISSION_LIMIT,
) -> DataFrame:
    """Run one admission round: enqueue each tenant's `limit` oldest `created` tasks.

    Candidates come from the published snapshot, which is built first if missing. Reruns are
    idempotent until the snapshot is refreshed. Returns the full queue.
    """
    store = Store(spark, data_dir, out_dir)
    snapshot = get_or_publish_snapshot(store, as_of)
    store.append(
        QUEUE, queueing.build_admitted_rows(snapshot, store.read(QUEUE), as_of, limit)
    )
    store.publish()
    return read_queue_with_new_flag(store)


def admit_from_stale_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    backup_time: datetime = BACKUP_TIME,
    limit: int | None = ADMISSION_LIMIT,
) -> DataFrame:
    """Run admission on a snapshot built from the task backup and return each candidate's outcome.

    Candidates queued or removed since the backup count toward `limit` but are not admitted.
    Candidates that have since ended are still admitted because the snapshot is stale.
    """
    store = Store(spark, data_dir, out_dir)
    backup = store.inputs.read("task_backup")
    tenants = store.read(TENANTS)
    queue = store.read(QUEUE)
    # Admission reads only `created` tasks, which are exempt from the cap.
    stale_snapshot = build_snapshot(
        backup, queue_as_of(queue, backup_time), tenants, backup_time, cap=None
    )
    candidates = queueing.select_admission_candidates(stale_snapshot, as_of, limit)
    outcomes = materialize(
        queueing.classify_candidates(candidates, queue, store.read(TASKS))
    )
    store.append(QUEUE, outcomes.where(F.col("outcome") == "admitted"))
    store.publish()
    return outcomes.select(*QUEUE_KEY, "not_before", "outcome", "has_ended")


def drain_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    limit: int = ADMISSION_LIMIT,
) -> DataFrame:
    """Admit all waiting tasks at the admission rate of `limit` per tenant per minute.

    Returns the queue rows added by draining, with `round_no` identifying each row's minute.
    """
    store = Store(spark, data_dir, out_dir)
    tasks = store.read(TASKS)
    eligible = filter_unique_tasks(
        filter_registered_tenants(tasks, store.read(TENANTS))
    )
    waiting = queueing.get_waiting_tasks(eligible, store.read(QUEUE))
    schedule = materialize(
        queueing.build_admission_schedule(waiting, as_of, limit, source=tasks)
    )
    store.append(QUEUE, schedule)
    store.append(DRAINED_TASKS, schedule)
    store.publish()
    return store.read(DRAINED_TASKS)


def due_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Return the queue rows available to workers at `as_of`.

    A row is available if it is due, is not running, and its task is still active.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    return queueing.due_tasks(inputs.read("tasks"), inputs.read("task_queue"), as_of)


def prune_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete queue rows whose task has ended or no longer exists. Nothing else removes these rows.

    Rows flagged as running are always kept because a worker may still hold them. Returns the number
    of rows kept and deleted per tenant.
    """
    store = Store(spark, data_dir, out_dir)
    outcomes = materialize(
        queueing.with_pruning_outcome(store.read(QUEUE), store.read(TASKS))
    )
    store.replace(QUEUE, outcomes.where("is_kept"))
    store.publish()
    return queueing.summarize_pruning(outcomes)
