"""Streaming jobs that consume the audit feed, which may contain late or duplicate entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.domain import TASK_ID, TASK_KEY, TERMINAL_STATES
from taskloom.operators import audit_log
from taskloom.schemas import AUDIT_ENTRY_SCHEMA, BIGINT, TASK_SCHEMA, TEXT, TIME, schema
from taskloom.sources.layout import Table, partition_by_id_prefix, partition_by_month
from taskloom.sources.store import Store
from taskloom.sources.tables import SKIPPED_AUDIT_ENTRIES
from taskloom.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

REPLICA = Table(
    "task_replica",
    schema(TASK_SCHEMA, changed_at=TIME),
    TASK_KEY,
    partition_by_month("created_at"),
)
STATUSES = Table(
    "task_statuses",
    schema(tenant=TEXT, id=TEXT, status=TEXT),
    TASK_ID,
    partition_by_id_prefix("id"),
)
STATUS_COUNTS = Table(
    "status_counts",
    schema(tenant=TEXT, status=TEXT, n_tasks=BIGINT),
    ["tenant", "status"],
)


def stream_audit_replica(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Apply the audit feed to an initially empty replica of the task table, and return the replica.

    Streaming state keeps the latest entry per row in log order, including deletes, so a late entry
    cannot overwrite a newer one or restore a deleted row. Entries without a parseable `created_at`
    cannot be matched to a row and are quarantined.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("audit_replica", store, pace)
    is_valid = F.col("created_at").isNotNull()

    def process_batch(latest_entries: DataFrame) -> None:
        changes = audit_log.entries_to_changes(latest_entries.where(is_valid))
        store.merge(REPLICA, changes.withColumnRenamed("executed_at", "changed_at"))
        store.insert_missing(
            SKIPPED_AUDIT_ENTRIES, latest_entries.where(~is_valid).select("skipped.*")
        )

    # Give each invalid entry its own grouping key so that the aggregation preserves it intact.
    entries = audit_log.keyed_entries(runner.read("task_audit", spread=True))
    entries = entries.withColumn(
        "skipped", F.when(~is_valid, F.struct(AUDIT_ENTRY_SCHEMA.names))
    )
    runner.run(
        audit_log.get_latest_entries(entries, [*TASK_KEY, "skipped"], "image"),
        process_batch,
        "update",
    )
    return store.read(REPLICA)


def stream_state_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain task counts per tenant and status from the audit feed, and return the counts.

    A task's latest entry determines its status: `live`, `deleted`, `failed`, `done`, `other` or
    `removed`. Each batch decrements the counts for its tasks' previous statuses and increments
    the counts for their new ones.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("state_counts", store, pace)

    def process_batch(statuses: DataFrame) -> None:
        previous_statuses = store.read_matching(STATUSES, statuses, TASK_ID)
        counts = (
            store.read(STATUS_COUNTS)
            .union(statuses.select(*STATUS_COUNTS.key, F.lit(1)))
            .union(previous_statuses.select(*STATUS_COUNTS.key, F.lit(-1)))
            .groupBy(STATUS_COUNTS.key)
            .agg(F.sum("n_tasks").alias("n_tasks"))
        )
        store.replace(STATUS_COUNTS, counts.where(F.col("n_tasks") > 0))
        store.upsert(STATUSES, statuses)

    state = F.col("image.state")
    status = (
        F.when(F.col("operation") == "D", "removed")
        .when(state.isNull(), "live")
        .when(state.isin(*TERMINAL_STATES), state)
        .otherwise("other")
    )
    latest_entries = audit_log.get_latest_entries(
        audit_log.filter_log_entries(runner.read("task_audit")), TASK_ID
    )
    current_statuses = audit_log.with_row_image(latest_entries, ["state"]).select(
        *TASK_ID, status.alias("status")
    )
    runner.run(current_statuses, process_batch, "update")
    return store.read(STATUS_COUNTS)
