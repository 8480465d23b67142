"""Jobs that derive, publish, filter and paginate task lifecycle states."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from taskloom.defaults import BACKUP_TIME, EXAMPLE_TENANT, EXPORT_TIME
from taskloom.domain import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    SNAPSHOT_CAP,
    TASK_ID,
    TASK_KEY,
)
from taskloom.operators import listing, snapshot
from taskloom.operators.constraints import check_unique
from taskloom.operators.joins import join_lookup
from taskloom.operators.states import (
    derive_current_states,
    build_task_state_view,
    derive_unique_states,
)
from taskloom.sources.current import CurrentTables
from taskloom.sources.layout import PartitionFilter
from taskloom.sources.store import Store
from taskloom.sources.tables import (
    QUEUE,
    DUPLICATE_TASKS,
    SNAPSHOT,
    SNAPSHOT_CHANGES,
    STATE_VIEW,
    TASKS,
    TENANTS,
)

# The lowest possible id for a task created in 2024.
_FIRST_ID_OF_2024 = "018cc251-f400-0000-0000-000000000000"


def write_snapshot(
    store: Store, as_of: datetime, cap: int | None = SNAPSHOT_CAP
) -> None:
    """Rebuild and overwrite the store's snapshot from its current tasks and queue."""
    tasks = store.read(TASKS)
    queue = store.read(QUEUE)
    tenants = store.read(TENANTS)
    store.replace(SNAPSHOT, snapshot.build_snapshot(tasks, queue, tenants, as_of, cap))


def get_or_publish_snapshot(
    store: Store, as_of: datetime, partition_filter: PartitionFilter | None = None
) -> DataFrame:
    """Read the store's snapshot, even if stale. If none exists, publish one for `as_of` first."""
    if not store.holds(SNAPSHOT):
        write_snapshot(store, as_of)
        store.publish()
    return store.read(SNAPSHOT, partition_filter)


def task_state_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Write and return every task with its lifecycle state, uncapped and partitioned by tenant.

    A live task whose id matches several queue rows appears once per match.
    """
    store = Store(spark, data_dir, out_dir)
    store.replace(
        STATE_VIEW, build_task_state_view(store.read(TASKS), store.read(QUEUE), as_of)
    )
    store.publish()
    return store.read(STATE_VIEW)


def publish_state_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    cap: int | None = SNAPSHOT_CAP,
) -> DataFrame:
    """Publish and return the capped state snapshot of all registered tenants.

    Tasks with a duplicate id within their tenant cannot be listed by id and are quarantined.
    """
    store = Store(spark, data_dir, out_dir)
    store.replace(DUPLICATE_TASKS, snapshot.find_duplicate_tasks(store.read(TASKS)))
    write_snapshot(store, as_of, cap)
    store.publish()
    return store.read(SNAPSHOT)


def refresh_state_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    backup_time: datetime = BACKUP_TIME,
    cap: int | None = SNAPSHOT_CAP,
) -> DataFrame:
    """Refresh the published snapshot to `as_of` for changed tenants only, and return the changes.

    `operation` is I, U or D for a task inserted into, updated in or deleted from the snapshot.
    Readers see the old snapshot until the new one is complete. If no snapshot exists, an initial
    one is built from the task backup and published first.
    """
    store = Store(spark, data_dir, out_dir)
    tasks = store.read(TASKS)
    queue = store.read(QUEUE)
    tenants = store.read(TENANTS)
    if not store.holds(SNAPSHOT):
        backup = store.inputs.read("task_backup")
        backup_queue = snapshot.queue_as_of(queue, backup_time)
        initial_snapshot = snapshot.build_snapshot(
            backup, backup_queue, tenants, backup_time, cap
        )
        store.replace(SNAPSHOT, initial_snapshot)
        store.publish()

    changes = snapshot.compute_snapshot_changes(
        store.read(SNAPSHOT), tasks, queue, tenants, as_of, cap
    )
    store.replace(SNAPSHOT_CHANGES, changes)
    store.merge(SNAPSHOT, store.read(SNAPSHOT_CHANGES))
    store.publish()
    return store.read(SNAPSHOT_CHANGES).select("operation", *SNAPSHOT.columns)


def snapshot_blind_spots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
    cap: int = SNAPSHOT_CAP,
) -> DataFrame:
    """Count the tasks missing from listings per tenant and state, broken down by reason.

    These tasks can still be fetched by id. They are unlisted because the tenant is unregistered,
    the id is duplicated, or the task is too old to fit within the snapshot cap.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    return snapshot.compute_snapshot_coverage(
        *map(inputs.read, ("tasks", "task_queue", "tenants")), as_of, cap
    )


def filter_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
    typ: str | None = "type_a",
    state: str | None = "pending",
    anchor: str | None = _FIRST_ID_OF_2024,
) -> DataFrame:
    """Filter all tenants' current task states by type, state and upper id bound, without paging.

    Filters set to None are ignored, and `processing` is accepted as an alias for `running`.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    states = derive_current_states(
        inputs.read("tasks"), inputs.read("task_queue"), as_of
    )
    return listing.filter_tasks(states, typ, state, anchor).select(
        *TASK_KEY, "typ", "state"
    )


def list_tenant_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tenant: str = EXAMPLE_TENANT,
    typ: str | None = None,
    state: str | None = None,
    anchor: str | None = None,
    per_page: int = DEFAULT_PAGE_SIZE,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Return one page of a tenant's tasks from the published snapshot, as a list request would.

    Pass a page's `next_anchor` as `anchor` to get the next page. Only the tenant's partition is
    read. If no snapshot exists, one is published for `as_of` first.
    """
    store = Store(spark, data_dir, out_dir)
    tenant_snapshot = get_or_publish_snapshot(
        store, as_of, lambda partition: partition == (tenant,)
    )
    return listing.get_single_tenant_page(
        listing.filter_tasks(tenant_snapshot, typ, state, anchor), per_page
    )


def newest_pending_page(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
    typ: str | None = "type_a",
    per_page: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the first page of each tenant's currently pending tasks, bypassing the snapshot.

    Returns up to `per_page` rows per tenant, newest first, with a cursor if the page is full.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    tasks = inputs.read("tasks")
    queue = inputs.read("task_queue")
    pending = listing.filter_tasks(
        derive_current_states(tasks, queue, as_of), typ, "pending"
    )
    listable = join_lookup(pending, check_unique(tasks, TASK_ID), TASK_ID, "left_anti")
    return listing.get_first_pages(listable, per_page)


def paginate_all_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Precompute all page boundaries and cursors for each tenant and state.

    This lets an export fetch pages in parallel instead of following cursors sequentially.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    tasks = inputs.read("tasks")
    states = derive_unique_states(tasks, inputs.read("task_queue"), as_of)
    return listing.compute_page_bounds(states, page_size, source=tasks)
