"""Streaming implementation of the service, covering all four kinds of call and the timers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.domain import HTTP_STATUS, QUEUE_KEY, QUEUED_ID, TASK_ID, TASK_KEY
from taskloom.functions.ids import normalize_id
from taskloom.functions.json_text import json_object
from taskloom.functions.times import MICROS_PER_MINUTE, from_micros, timestamp_literal
from taskloom.functions.values import is_true, map_value
from taskloom.operators import deletion, fetching, ingest, queueing, states
from taskloom.operators.constraints import select_queue_key
from taskloom.operators.joins import join_lookup
from taskloom.operators.snapshot import build_snapshot
from taskloom.operators.timed_listing import list_by_minute
from taskloom.operators.traffic import union_calls
from taskloom.plans.calls import store_new_tasks
from taskloom.plans.task_changes import update_tasks
from taskloom.schemas import (
    CALL_SCHEMA,
    CREATE_CALL_SCHEMA,
    INT,
    LIST_CALL_SCHEMA,
    QUEUE_SCHEMA,
    TEXT,
    TIME,
    schema,
)
from taskloom.scratch import materialize, scratch_scope
from taskloom.session import low_disk_usage
from taskloom.sources.layout import Table, partition_by_day
from taskloom.sources.store import Store
from taskloom.sources.tables import QUEUE, SNAPSHOT, TASKS, TENANTS
from taskloom.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

_APP = "stream_serve_requests"
_LAST_TICK_MARKER = "serve_requests.last_tick"
_OWN_VERSION_MARKER = "serve_requests.own_version"

# Queue rows scheduled for admission at a future minute.
SCHEDULED_ADMISSIONS = Table(
    "booked_admissions", QUEUE_SCHEMA, QUEUE_KEY, partition_by_day("queued_at")
)
# When each tenant's snapshot partition becomes stale, due to a data change or elapsed time.
EXPIRIES = Table("snapshot_expiries", schema(tenant=TEXT, expires_at=TIME), ["tenant"])
RESPONSES = Table(
    "responses",
    schema(CALL_SCHEMA, kind=TEXT, outcome=TEXT, http_status=INT, body=TEXT),
    ["request_key", "kind"],
    partition_by_day("received_at"),
)


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Serve create, delete, fetch and list calls while timers refresh the snapshot and admit tasks.

    The current time is the latest `received_at`; with a trigger interval, the wall clock also
    advances it. At each minute boundary after the first call, up to 100 waiting tasks per tenant
    are admitted, oldest first, regardless of how many minutes a batch spans. A task deleted while
    waiting still consumes its slot. Fetch and delete calls see the state as of their own
    `received_at`, and list calls see the capped snapshot as of the start of their minute. For
    calls that arrive in event-time order, the responses and the queue are therefore independent
    of batch boundaries. The stored snapshot, which other jobs read, is refreshed at the end of
    each batch that crosses a minute boundary, for tenants whose tasks have changed or become due.

    A batch's responses and table changes are published atomically, so each call is served exactly
    once. Returns the response log, where `body` is the JSON response to a successful call.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("serve_requests", store, pace)

    @low_disk_usage(spark)
    def process_batch(calls: DataFrame) -> None:
        now = runner.advance_clock(calls, "received_at")
        backlog = _initialize_timers(store, calls)
        parsed = store_new_tasks(
            store,
            _filter_by_kind(calls, "create").select(CREATE_CALL_SCHEMA.names),
            now,
            _APP,
        )
        create_responses = _build_responses(
            ingest.assign_ids(parsed, "received_at", "request_key"), "create", "id"
        )
        new_tasks = states.filter_registered_tenants(
            ingest.build_accepted_tasks(parsed), store.read(TENANTS)
        )
        queue_rows = backlog.unionByName(
            queueing.build_queue_rows(new_tasks, F.col("created_at"))
        )
        scheduled = materialize(
            queueing.assign_admission_slots(
                materialize(queue_rows), store.read(SCHEDULED_ADMISSIONS)
            )
        )
        due = runner.hold_back(SCHEDULED_ADMISSIONS, scheduled, now)
        id_responses = _handle_fetch_and_delete_calls(
            store, _filter_by_kind(calls, "get", "delete"), due, now
        )
        _admit_due_tasks(store, due)
        deletions = id_responses.where(F.col("outcome") == "deleted").select("tenant")
        _refresh_stale_snapshots(
            store,
            new_tasks.select("tenant").union(due.select("tenant")).union(deletions),
            now,
        )
        list_responses = _handle_list_calls(
            store, _filter_by_kind(calls, "list").select(LIST_CALL_SCHEMA.names)
        )
        store.append(
            RESPONSES,
            list_responses.unionByName(create_responses).unionByName(id_responses),
        )

    calls = union_calls(
        *map(runner.read, ("create_requests", "id_requests", "list_requests"))
    )
    calls = calls.dropDuplicates(["kind", "request_key"])
    runner.run(
        calls.unionByName(_heartbeat_stream(spark, pace), allowMissingColumns=True),
        process_batch,
    )
    return store.read(RESPONSES)


def _heartbeat_stream(spark: SparkSession, pace: TriggerConfig) -> DataFrame:
    """Emit one wall-clock row per batch if a trigger interval is set, so timers fire while idle.

    The source is always included, because a checkpoint requires a fixed number of sources.
    """
    heartbeats = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    heartbeats = heartbeats.where(F.lit(pace.interval is not None))
    return heartbeats.select(F.current_timestamp().alias("received_at"))


def _filter_by_kind(calls: DataFrame, *kinds: str) -> DataFrame:
    return calls.where(F.col("kind").isin(*kinds))


def _build_responses(
    results: DataFrame, kind: str, *body_columns: Column | str
) -> DataFrame:
    status = map_value(F.col("outcome"), HTTP_STATUS)
    return results.select(
        *CALL_SCHEMA.names,
        F.lit(kind).alias("kind"),
        "outcome",
        status.alias("http_status"),
        F.when(status < 400, json_object(*body_columns)).alias("body"),
    )


def _initialize_timers(store: Store, calls: DataFrame) -> DataFrame:
    """Start the timers at the first call, and return queue rows for the tasks already waiting."""
    if _LAST_TICK_MARKER in store.marks:
        return store.empty(SCHEDULED_ADMISSIONS)
    first_call_micros = calls.agg(F.min(F.unix_micros("received_at"))).first()[0]
    store.marks[_LAST_TICK_MARKER] = first_call_micros // MICROS_PER_MINUTE
    listable_tasks = states.filter_unique_tasks(
        states.filter_registered_tenants(store.read(TASKS), store.read(TENANTS))
    )
    waiting_tasks = queueing.get_waiting_tasks(listable_tasks, store.read(QUEUE))
    return queueing.build_queue_rows(
        waiting_tasks, timestamp_literal(from_micros(first_call_micros))
    )


@scratch_scope()
def _admit_due_tasks(store: Store, due: DataFrame) -> None:
    """Enqueue the scheduled tasks that had not ended before their admission time."""
    tasks = store.read_matching(TASKS, due.select(QUEUE_KEY).toDF(*TASK_KEY), TASK_KEY)
    scheduled = due.join(select_queue_key(tasks, "state", "inactive_since"), QUEUE_KEY)
    store.insert_missing(
        QUEUE, scheduled.where("state IS NULL OR inactive_since >= queued_at")
    )


@scratch_scope()
def _refresh_stale_snapshots(store: Store, changed: DataFrame, now: datetime) -> None:
    """Mark the `changed` tenants as stale, and rebuild stale partitions at each minute boundary.

    If another job has published since the last batch, all tenants are treated as changed.
    """
    registry = store.read(TENANTS)
    if store.marks.get(_OWN_VERSION_MARKER) != store.version.number:
        changed = registry.select("tenant").union(store.read(SNAPSHOT).select("tenant"))
    store.marks[_OWN_VERSION_MARKER] = store.version.number + 1
    all_expiries = store.read(EXPIRIES).unionByName(
        changed.withColumn("expires_at", timestamp_literal(now))
    )
    expiries = materialize(
        all_expiries.groupBy("tenant").agg(F.min("expires_at").alias("expires_at"))
    )

    current_minute = int(now.timestamp() // 60)
    if current_minute > store.marks[_LAST_TICK_MARKER] or not store.holds(SNAPSHOT):
        store.marks[_LAST_TICK_MARKER] = current_minute
        has_expired = F.col("expires_at") <= timestamp_literal(now)
        stale_tenants = expiries.where(has_expired).select("tenant")
        tasks, queue = (
            store.read_matching(t, stale_tenants, ["tenant"]) for t in (TASKS, QUEUE)
        )
        rebuilt = materialize(build_snapshot(tasks, queue, registry, now))
        store.replace_partitions(SNAPSHOT, stale_tenants, lambda _: rebuilt)
        is_deferred = (F.col("state") == "deferred") & (
            F.col("not_before") > timestamp_literal(now)
        )
        next_due = rebuilt.where(is_deferred).groupBy("tenant").agg(F.min("not_before"))
        expiries = expiries.where(~has_expired).union(next_due)
    store.replace(EXPIRIES, expiries)


def _handle_list_calls(store: Store, requests: DataFrame) -> DataFrame:
    if requests.isEmpty():
        return store.empty(RESPONSES)
    tenants = requests.select("tenant")
    tasks, queue = (
        store.read(t, store.partitions_of(t, tenants)) for t in (TASKS, QUEUE)
    )
    listable_tasks = states.filter_unique_tasks(
        states.filter_registered_tenants(tasks, store.read(TENANTS))
    )
    cursor = F.col("next_anchor").alias("anchor")
    page_size = F.col("page_size").alias("per_page")
    return _build_responses(
        list_by_minute(requests, listable_tasks, queue),
        "list",
        "tasks",
        cursor,
        page_size,
    )


def _handle_fetch_and_delete_calls(
    store: Store, requests: DataFrame, due: DataFrame, now: datetime
) -> DataFrame:
    requested_ids = requests.select("tenant", normalize_id(F.col("raw_id")).alias("id"))
    tasks = materialize(store.read_matching(TASKS, requested_ids, TASK_ID))
    queue = store.read_matching(QUEUE, requested_ids.toDF(*QUEUED_ID), QUEUED_ID)

    delete_calls = fetching.parse_id_requests(requests, "DELETE")
    delete_results = materialize(deletion.delete_outcomes(delete_calls, tasks, queue))
    update_tasks(
        store,
        deletion.get_deleted_rows(tasks, queue, delete_calls).where("is_changed"),
        now,
        _APP,
    )

    fetched = fetching.get_tasks(
        fetching.parse_id_requests(requests, "GET"), tasks, queue, now
    )
    fetched = _derive_states_at_receipt(fetched, tasks, due)
    fetched = _apply_batch_deletions(
        fetched, delete_results.where(F.col("outcome") == "deleted")
    )
    delete_responses = _build_responses(
        delete_results,
        "delete",
        "id",
        F.lit("deleted").alias("state"),
        "inactive_since",
    )
    return delete_responses.unionByName(
        _build_responses(fetched, "get", *TASKS.columns[1:])
    )


def _derive_states_at_receipt(
    fetched: DataFrame, tasks: DataFrame, due: DataFrame
) -> DataFrame:
    """Recompute live states as of each `received_at`, including this batch's admissions so far."""
    stored_states = states.get_earliest_tasks(tasks, "state").selectExpr(
        *TASK_ID, "state AS stored_state"
    )
    admissions = due.selectExpr("tenant", "task_id AS id", "queued_at")
    was_queued = (F.col("state") != "created") | (
        F.col("queued_at") <= F.col("received_at")
    )
    return (
        join_lookup(join_lookup(fetched, stored_states, TASK_ID), admissions, TASK_ID)
        .withColumn("is_running", F.when(was_queued, F.col("state") == "running"))
        .withColumn("state", F.col("stored_state"))
        .withColumn("state", states.derived_state(F.col("received_at")))
    )


def _apply_batch_deletions(fetched: DataFrame, deletions: DataFrame) -> DataFrame:
    """Apply this batch's deletions to fetch calls received at or after the deletion time."""
    deletion_times = deletions.select(
        *TASK_ID, F.col("inactive_since").alias("deleted_at")
    )
    is_deleted = is_true(F.col("received_at") >= F.col("deleted_at"))
    return join_lookup(fetched, deletion_times, TASK_ID).withColumns(
        {
            "state": F.when(is_deleted, "deleted").otherwise(F.col("state")),
            "inactive_since": F.coalesce(
                F.when(is_deleted, F.col("deleted_at")), "inactive_since"
            ),
        }
    )
