"""Batch jobs.

Each job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that
persist tables also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Jobs with the same `out_dir` share their tables. Read-only jobs accept `out_dir` as a keyword
argument and, when it is set, read those tables in place of the inputs.
"""

from taskloom.plans.admission import (
    admit_from_stale_snapshot,
    drain_backlog,
    due_tasks,
    populate_queue,
    prune_queue,
)
from taskloom.plans.audit import (
    audit_actor_activity,
    audit_field_changes,
    capture_task_audit,
    illegal_audit_transitions,
    lookup_as_of_request,
    reconcile_audit_with_tasks,
    restore_to_point_in_time,
    sample_audit_entries,
    task_version_history,
)
from taskloom.plans.calls import (
    check_create_requests,
    create_tasks,
    delete_outcomes,
    get_tasks,
    list_tasks,
    soft_delete_tasks,
)
from taskloom.plans.cycle import service_cycle
from taskloom.plans.dumps import load_job_dump, load_queue_dump, load_task_dump
from taskloom.plans.integrity import (
    check_foreign_keys,
    check_unique_keys,
    id_clock_skew,
    register_missing_tenants,
    validate_stored_rows,
)
from taskloom.plans.legacy import (
    migrate_legacy_tasks,
    recode_legacy_states,
    rekey_legacy_ids,
)
from taskloom.plans.predictions import (
    cluster_tenant_workloads,
    detect_workload_anomalies,
    forecast_task_arrivals,
    predict_run_duration,
    predict_run_failure,
)
from taskloom.plans.reports import (
    approx_distinct_polled_tasks,
    approx_hot_tasks,
    completion_curve,
    daily_backlog,
    endpoint_health,
    lifecycle_funnel,
    repeated_submissions,
    state_counts,
    tenant_monthly_usage,
    upcoming_releases,
)
from taskloom.plans.runs import (
    approx_run_duration_quantiles,
    failure_streaks,
    peak_concurrency,
    retry_outcomes,
    run_once_violations,
    settle_finished_tasks,
    start_delay_percentiles,
    stuck_runs,
    untimely_runs,
)
from taskloom.plans.states import (
    filter_tasks,
    list_tenant_page,
    newest_pending_page,
    paginate_all_tasks,
    publish_state_snapshot,
    refresh_state_snapshot,
    snapshot_blind_spots,
    task_state_view,
)
from taskloom.plans.workflows import (
    audit_every_change,
    cut_over_legacy_tasks,
    roll_back_service,
    track_created_tasks,
)

__all__ = [
    "admit_from_stale_snapshot",
    "approx_distinct_polled_tasks",
    "approx_hot_tasks",
    "approx_run_duration_quantiles",
    "audit_actor_activity",
    "audit_every_change",
    "audit_field_changes",
    "capture_task_audit",
    "check_create_requests",
    "check_foreign_keys",
    "check_unique_keys",
    "cluster_tenant_workloads",
    "completion_curve",
    "create_tasks",
    "cut_over_legacy_tasks",
    "daily_backlog",
    "delete_outcomes",
    "detect_workload_anomalies",
    "drain_backlog",
    "due_tasks",
    "endpoint_health",
    "failure_streaks",
    "filter_tasks",
    "forecast_task_arrivals",
    "get_tasks",
    "id_clock_skew",
    "illegal_audit_transitions",
    "lifecycle_funnel",
    "list_tasks",
    "list_tenant_page",
    "load_job_dump",
    "load_queue_dump",
    "load_task_dump",
    "lookup_as_of_request",
    "migrate_legacy_tasks",
    "newest_pending_page",
    "paginate_all_tasks",
    "peak_concurrency",
    "populate_queue",
    "predict_run_duration",
    "predict_run_failure",
    "prune_queue",
    "publish_state_snapshot",
    "recode_legacy_states",
    "reconcile_audit_with_tasks",
    "refresh_state_snapshot",
    "register_missing_tenants",
    "rekey_legacy_ids",
    "repeated_submissions",
    "restore_to_point_in_time",
    "retry_outcomes",
    "roll_back_service",
    "run_once_violations",
    "sample_audit_entries",
    "service_cycle",
    "settle_finished_tasks",
    "snapshot_blind_spots",
    "soft_delete_tasks",
    "start_delay_percentiles",
    "state_counts",
    "stuck_runs",
    "task_state_view",
    "task_version_history",
    "tenant_monthly_usage",
    "track_created_tasks",
    "untimely_runs",
    "upcoming_releases",
    "validate_stored_rows",
]
