"""Streaming job that incrementally refreshes the state snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.domain import SNAPSHOT_CAP, TASK_ID
from taskloom.functions.times import timestamp_literal
from taskloom.operators.joins import anti_join_null_safe
from taskloom.operators.snapshot import cap_states
from taskloom.operators.states import derived_state, filter_registered_tenants
from taskloom.schemas import BIGINT, BOOLEAN, TASK_SCHEMA, TEXT, TIME, schema
from taskloom.scratch import materialize
from taskloom.sources.layout import Table, partition_by_id_prefix
from taskloom.sources.store import Store
from taskloom.sources.tables import SNAPSHOT, TENANTS
from taskloom.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

# Running aggregate per id: the task row count, one representative row and the queue's running flag.
KNOWN_IDS = Table(
    "known_ids",
    schema(TASK_SCHEMA, n_rows=BIGINT, is_running=BOOLEAN),
    TASK_ID,
    partition_by_id_prefix("id"),
)
# Tenants covered by the snapshot, and when each tenant's next deferred task becomes due.
SERVED_TENANTS = Table("served_tenants", schema(tenant=TEXT, next_due=TIME), ["tenant"])


def stream_refresh_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    cap: int | None = SNAPSHOT_CAP,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish a full state snapshot after each batch of task and queue rows, and return the latest.

    A stateful aggregation joins the two streams by id, regardless of arrival order. Only tenants
    affected by a batch are rewritten, using their previous snapshot and the changed ids. A tenant's
    tasks are fully reloaded only when it is newly registered, or when an id in its snapshot turns
    out to be duplicated and an older task has to replace it.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("refresh_snapshot", store, pace)

    def process_batch(changed: DataFrame) -> None:
        changed = changed.where(F.col("n_rows") > 0)
        _apply_batch_to_snapshot(
            store,
            filter_registered_tenants(changed, store.read(TENANTS)),
            runner.clock(as_of),
            cap,
        )
        store.upsert(KNOWN_IDS, changed)

    runner.run(
        _aggregate_known_ids(runner.read("tasks"), runner.read("task_queue")),
        process_batch,
        "update",
    )
    return store.read(SNAPSHOT)


def _aggregate_known_ids(tasks: DataFrame, queue: DataFrame) -> DataFrame:
    task_rows = tasks.select(
        *TASK_ID, F.struct(tasks.drop(*TASK_ID).columns).alias("task")
    )
    running_flags = queue.select("tenant", F.col("task_id").alias("id"), "is_running")
    return (
        task_rows.unionByName(running_flags, allowMissingColumns=True)
        .groupBy(TASK_ID)
        .agg(
            F.max("task").alias("task"),
            F.count("task").alias("n_rows"),
            F.bool_or("is_running").alias("is_running"),
        )
        .select(*TASK_ID, "task.*", "n_rows", "is_running")
    )


def _apply_batch_to_snapshot(
    store: Store, changed: DataFrame, now: datetime, cap: int | None
) -> None:
    """Apply a batch to the snapshot. Must run before the batch is upserted into `KNOWN_IDS`."""
    served_tenants = store.read(SERVED_TENANTS)
    new_tenants = anti_join_null_safe(
        store.read(TENANTS), served_tenants, ["tenant"]
    ).select("tenant")
    stale_tenants = served_tenants.where(
        F.col("next_due") <= timestamp_literal(now)
    ).select("tenant")
    affected_tenants = materialize(
        changed.select("tenant").union(new_tenants).union(stale_tenants).distinct()
    )
    affected_partitions = store.partitions_of(SNAPSHOT, affected_tenants)
    snapshot = store.read(SNAPSHOT, affected_partitions)

    is_deferred = F.col("state") == "deferred"
    is_future = F.col("not_before") > timestamp_literal(now)
    tenants_with_duplicates = snapshot.join(
        changed.where(F.col("n_rows") > 1), TASK_ID, "left_semi"
    ).select("tenant")
    reloaded = store.read(
        KNOWN_IDS,
        store.partitions_of(KNOWN_IDS, new_tenants.union(tenants_with_duplicates)),
    )
    newly_due = store.read_matching(
        KNOWN_IDS, snapshot.where(is_deferred & ~is_future), TASK_ID
    )
    unchanged = anti_join_null_safe(
        reloaded.unionByName(newly_due), changed, TASK_ID
    ).distinct()
    to_recompute = materialize(changed.unionByName(unchanged))
    states = to_recompute.where(F.col("n_rows") == 1).withColumn(
        "state", derived_state(now)
    )
    candidates = anti_join_null_safe(snapshot, to_recompute, TASK_ID).unionByName(
        states.select(SNAPSHOT.columns)
    )
    store.replace_partitions(
        SNAPSHOT, affected_tenants, lambda _: cap_states(candidates, cap)
    )

    deferred = store.read(SNAPSHOT, affected_partitions).where(is_deferred & is_future)
    next_due = deferred.groupBy("tenant").agg(F.min("not_before").alias("next_due"))
    store.upsert(SERVED_TENANTS, affected_tenants.join(next_due, "tenant", "left"))
