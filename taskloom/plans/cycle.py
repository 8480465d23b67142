"""The end-to-end service cycle: create, delete, refresh, admit and refresh again."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.domain import TASK_ID
from taskloom.functions.times import as_utc, timestamp_literal
from taskloom.functions.values import union_with_label
from taskloom.operators.deletion import get_deleted_rows
from taskloom.operators.fetching import filter_valid_id_calls
from taskloom.operators.joins import anti_join_null_safe
from taskloom.operators.queueing import build_admitted_rows
from taskloom.plans.admission import read_queue_with_new_flag
from taskloom.plans.calls import store_new_tasks
from taskloom.plans.states import write_snapshot
from taskloom.plans.task_changes import read_app_audit_entries, update_tasks
from taskloom.scratch import scratch_scope
from taskloom.sources.store import Store
from taskloom.sources.tables import QUEUE, REJECTED_REQUESTS, SNAPSHOT, TASKS, TENANTS

_APP = "service_cycle"


def service_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Run one full service cycle with audit logging.

    Applies create and delete requests, refreshes the snapshot, admits tasks from it, and refreshes
    it again. Each stage publishes its tables together with a checkpoint. Rerunning with the same
    `out_dir` and `as_of` resumes after the last completed stage; a different `as_of` starts a new
    cycle on the same tables.

    Returns per-tenant totals for the resulting tables.
    """
    store = Store(spark, data_dir, out_dir)
    cycle_id = as_utc(as_of).isoformat()
    stages_finished = (
        store.marks["stages_finished"] if store.marks.get("cycle") == cycle_id else 0
    )
    for stage_number, stage in enumerate(
        STAGES[stages_finished:], start=stages_finished + 1
    ):
        with scratch_scope():
            stage(store, as_of)
        store.marks.update(cycle=cycle_id, stages_finished=stage_number)
        store.publish()
    return _compute_tenant_totals(store)


def _run_create_stage(store: Store, as_of: datetime) -> None:
    store_new_tasks(store, store.inputs.read("create_requests"), as_of, _APP)


def _run_delete_stage(store: Store, as_of: datetime) -> None:
    # Exclude tasks created in this cycle, since no caller can have received their ids yet.
    is_new_insert = (F.col("operation") == "I") & (
        F.col("executed_at") >= timestamp_literal(as_of)
    )
    requests = filter_valid_id_calls(store.inputs.read("id_requests"), "DELETE")
    requests = anti_join_null_safe(
        requests, read_app_audit_entries(store, _APP).where(is_new_insert), TASK_ID
    )
    deleted = get_deleted_rows(store.read(TASKS), store.read(QUEUE), requests)
    update_tasks(store, deleted.where("is_changed"), as_of, _APP)


def _run_admit_stage(store: Store, as_of: datetime) -> None:
    store.append(
        QUEUE, build_admitted_rows(store.read(SNAPSHOT), store.read(QUEUE), as_of)
    )


STAGES = (
    _run_create_stage,
    _run_delete_stage,
    write_snapshot,
    _run_admit_stage,
    write_snapshot,
)


def _compute_tenant_totals(store: Store) -> DataFrame:
    dfs_by_table = {
        "tenants": store.read(TENANTS).select("tenant"),
        "tasks": store.read(TASKS).select("tenant"),
        "rejected": store.read(REJECTED_REQUESTS).select("tenant"),
        "admitted": read_queue_with_new_flag(store).where("is_new").select("tenant"),
        "snapshot": store.read(SNAPSHOT).select("tenant", "state"),
        "audit": read_app_audit_entries(store, _APP).select("tenant", "operation"),
    }
    table = F.col("table_name")
    count_conditions = {
        "n_accepted": F.col("operation") == "I",
        "n_rejected": table == "rejected",
        "n_deleted": F.col("operation") == "U",
        "n_admitted": table == "admitted",
        "n_tasks": table == "tasks",
        "n_snapshot": table == "snapshot",
        "n_waiting": F.col("state") == "created",
        "n_audit": table == "audit",
    }
    per_tenant = union_with_label(dfs_by_table).groupBy("tenant")
    return per_tenant.agg(
        *(F.count_if(cond).alias(name) for name, cond in count_conditions.items())
    )
