"""Definitions of the tables that the batch jobs maintain in an output directory."""

from taskloom.domain import QUEUE_KEY, RUN_KEY, TASK_ID, TASK_KEY
from taskloom.schemas import (
    AUDIT_ENTRY_SCHEMA,
    CREATE_CALL_SCHEMA,
    DUMP_LINE_SCHEMA,
    LEGACY_TASK_SCHEMA,
    QUEUE_SCHEMA,
    RUN_SCHEMA,
    TASK_SCHEMA,
    TENANT_SCHEMA,
    TEXT,
    TEXT_ARRAY,
    TIME,
    schema,
)
from taskloom.sources.layout import (
    BY_TENANT,
    Table,
    partition_by_day,
    partition_by_month,
    partition_by_tier,
)

_AUDIT_ENTRY_KEY = ["tenant", "id", "executed_at", "operation", "row_data"]

# Core service tables. Each is seeded from the input table of the same name.
TENANTS = Table("tenants", TENANT_SCHEMA, ["tenant"], seed="tenants")
TASKS = Table(
    "tasks", TASK_SCHEMA, TASK_KEY, partition_by_month("created_at"), seed="tasks"
)
QUEUE = Table("task_queue", QUEUE_SCHEMA, QUEUE_KEY, BY_TENANT, seed="task_queue")
RUNS = Table(
    "job_runs", RUN_SCHEMA, RUN_KEY, partition_by_month("started_at"), seed="job_runs"
)
AUDIT_LOG = Table(
    "task_audit",
    AUDIT_ENTRY_SCHEMA,
    _AUDIT_ENTRY_KEY,
    partition_by_month("executed_at"),
    seed="task_audit",
)

# The same rows partitioned by close time, which keeps the active partitions small.
TIERED_TASKS = Table(
    "tiered_tasks",
    TASK_SCHEMA,
    TASK_KEY,
    partition_by_tier("inactive_since"),
    seed="tasks",
)
TIERED_RUNS = Table(
    "tiered_runs",
    RUN_SCHEMA,
    RUN_KEY,
    partition_by_tier("finished_at"),
    seed="job_runs",
)
COLD_TASKS = Table(
    "cold_tasks", TASK_SCHEMA, TASK_KEY, partition_by_tier("inactive_since")
)
MIGRATED_TASKS = Table(
    "migrated_tasks", TASK_SCHEMA, TASK_ID, partition_by_tier("inactive_since")
)

# Derived tables.
ACCEPTED_REQUESTS = Table(
    "accepted_requests",
    schema(request_key=TEXT, tenant=TEXT, id=TEXT, created_at=TIME),
    TASK_KEY,
    partition_by_day("created_at"),
)
RESTORED_TASKS = Table(
    "restored_tasks", TASK_SCHEMA, TASK_KEY, partition_by_month("created_at")
)
STATE_VIEW = Table("task_states", TASK_SCHEMA, TASK_KEY, BY_TENANT)
SNAPSHOT = Table("state_snapshot", TASK_SCHEMA, TASK_ID, BY_TENANT)
SNAPSHOT_CHANGES = Table(
    "state_snapshot_changes", schema(TASK_SCHEMA, operation=TEXT), TASK_ID
)

# Audit entries written by the jobs. Reports union this table with `AUDIT_LOG`.
CAPTURED_AUDIT = Table(
    "captured_audit",
    schema(AUDIT_ENTRY_SCHEMA, created_at=TIME, state=TEXT),
    _AUDIT_ENTRY_KEY,
    partition_by_month("executed_at"),
)

# Quarantine tables: rows that a job could not process, stored in full with the rejection reason.
REJECTED_REQUESTS = Table(
    "rejected_requests",
    schema(CREATE_CALL_SCHEMA, reason=TEXT),
    ["request_key"],
    partition_by_day("received_at"),
)
REJECTED_LINES = Table(
    "rejected_lines",
    schema(DUMP_LINE_SCHEMA, violations=TEXT_ARRAY),
    DUMP_LINE_SCHEMA.names,
)
REJECTED_LEGACY = Table(
    "rejected_legacy_tasks", schema(LEGACY_TASK_SCHEMA, violations=TEXT_ARRAY), TASK_ID
)
DUPLICATE_TASKS = Table("repeated_tasks", TASK_SCHEMA, TASK_KEY)
SKIPPED_AUDIT_ENTRIES = Table(
    "skipped_audit_entries", AUDIT_ENTRY_SCHEMA, AUDIT_ENTRY_SCHEMA.names
)
