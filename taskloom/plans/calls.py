"""Jobs that process a backlog of create, fetch, list and delete requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.domain import SNAPSHOT_CAP, TASK_KEY
from taskloom.operators import deletion, fetching, ingest, listing
from taskloom.operators.snapshot import build_snapshot
from taskloom.plans.task_changes import insert_tasks, update_tasks
from taskloom.scratch import materialize
from taskloom.sources.current import CurrentTables
from taskloom.sources.inputs import Inputs
from taskloom.sources.store import Store
from taskloom.sources.tables import ACCEPTED_REQUESTS, QUEUE, REJECTED_REQUESTS, TASKS


def store_new_tasks(
    store: Store, requests: DataFrame, as_of: datetime, app: str
) -> DataFrame:
    """Insert tasks for valid create requests and quarantine invalid ones, skipping existing rows.

    Returns the deduplicated requests with their outcomes.
    """
    parsed = materialize(ingest.parse_create_requests(requests.distinct()))
    accepted = ingest.build_accepted_tasks(parsed)
    insert_tasks(store, store.missing(TASKS, accepted), as_of, app)
    store.insert_missing(ACCEPTED_REQUESTS, accepted)
    store.insert_missing(REJECTED_REQUESTS, ingest.get_rejected_requests(parsed))
    return parsed


def read_created_tasks(store: Store) -> DataFrame:
    """Read the tasks that originated from create requests, each with its `request_key`."""
    accepted = store.read(ACCEPTED_REQUESTS)
    return accepted.join(
        store.read(TASKS, store.partitions_of(TASKS, accepted)), TASK_KEY
    )


def create_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Ingest the create request backlog, storing valid requests as tasks and quarantining the rest.

    Tasks get time-sortable ids and their inserts are logged at `as_of`. Requests are deduplicated
    within and across runs. Returns each request's outcome, read back from the store.
    """
    store = Store(spark, data_dir, out_dir)
    store_new_tasks(store, store.inputs.read("create_requests"), as_of, "create_tasks")
    store.publish()

    accepted = read_created_tasks(store).withColumn("outcome", F.lit("accepted"))
    rejected = store.read(REJECTED_REQUESTS).withColumnRenamed("reason", "outcome")
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "request_key", "tenant", "outcome", "id", "typ", "created_at", "not_before"
    )


def check_create_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate create requests as a dry run, to preview which would be rejected.

    Returns request counts per tenant and outcome, with the key and body of the earliest request.
    """
    parsed = ingest.parse_create_requests(
        Inputs(spark, data_dir).read("create_requests").distinct()
    )
    return ingest.summarize_outcomes(parsed)


def get_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Look up the task for each fetch request, with its state at `as_of`.

    Returns one row per request; unknown or malformed ids are reported in `outcome`. If several
    tasks share an id, the earliest created is returned.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    requests = fetching.parse_id_requests(inputs.read("id_requests"), "GET").distinct()
    responses = fetching.get_tasks(
        requests, inputs.read("tasks"), inputs.read("task_queue"), as_of
    )
    return responses.drop("received_at")


def list_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = EXPORT_TIME,
    cap: int | None = SNAPSHOT_CAP,
) -> DataFrame:
    """Compute the page and cursor for every list request from the snapshot, in one batch.

    Returns one row per request and listed task, with a 1-based `pos`. An empty page or an invalid
    request produces a single row with `pos` 0.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    tasks, queue, tenants = map(inputs.read, ("tasks", "task_queue", "tenants"))
    snapshot = materialize(build_snapshot(tasks, queue, tenants, as_of, cap))
    pages = listing.list_tasks(inputs.read("list_requests").distinct(), snapshot)
    return pages.select("*", F.posexplode_outer("tasks").alias("index", "task")).select(
        "request_key",
        "tenant",
        "outcome",
        "page_size",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("pos"),
        "task.*",
        "next_anchor",
    )


def soft_delete_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    protect_running: bool = True,
) -> DataFrame:
    """Apply delete requests by marking their tasks as deleted; no rows are removed.

    Running tasks, tasks in a terminal state and the queue are left unchanged. Changes are logged
    at `as_of`. Returns the updated task table.
    """
    store = Store(spark, data_dir, out_dir)
    requests = fetching.filter_valid_id_calls(
        store.inputs.read("id_requests"), "DELETE"
    )
    deleted = deletion.get_deleted_rows(
        store.read(TASKS), store.read(QUEUE), requests, protect_running
    )
    update_tasks(store, deleted.where("is_changed"), as_of, "soft_delete_tasks")
    store.publish()
    return store.read(TASKS)


def delete_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    protect_running: bool = True,
) -> DataFrame:
    """Compute the outcome and HTTP status of each delete request without modifying any table.

    Deletes are idempotent so that callers can safely retry: later requests for a task also succeed
    and report the first request's time. Deleting a task that is running or has run is `forbidden`.
    """
    inputs = CurrentTables(spark, data_dir, out_dir)
    requests = fetching.parse_id_requests(
        inputs.read("id_requests"), "DELETE"
    ).distinct()
    tasks = inputs.read("tasks")
    queue = inputs.read("task_queue")
    return deletion.delete_outcomes(requests, tasks, queue, protect_running).drop(
        "received_at"
    )
