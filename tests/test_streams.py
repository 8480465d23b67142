"""Check that streams match the batch result regardless of arrival order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from taskloom import plans, streaming
from taskloom.plain_sql import has_plain_sql
from taskloom.sources import tables
from taskloom.sources.store import Store
from taskloom.streaming.lifecycle import HELD_TASKS
from taskloom.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.build import (
    CREATED_AT,
    DAY,
    HOUR,
    MICRO,
    MINUTE,
    NOW,
    create_call,
    make_audit_entry,
    id_call,
    make_queue_row,
    make_tenant_rows,
    run,
    task,
    make_id,
)
from tests.compare import assert_matches_sql, values

STREAMED_TABLES = {
    "stream_api_calls": ["service_log"],
    "stream_audit_replica": ["task_audit"],
    "stream_create_tasks": ["create_requests"],
    "stream_enqueue": ["tasks"],
    "stream_missed_starts": ["task_queue", "job_runs"],
    "stream_polling_sessions": ["id_requests"],
    "stream_refresh_snapshot": ["tasks", "task_queue"],
    "stream_release_due_tasks": ["task_queue"],
    "stream_request_rates": ["create_requests", "id_requests", "list_requests"],
    "stream_soft_delete": ["id_requests"],
    "stream_state_counts": ["task_audit"],
}


@pytest.mark.parametrize(
    "name", [name for name in streaming.__all__ if has_plain_sql(name)]
)
def test_out_of_order_batches_and_restarts_do_not_change_result(
    spark, data, out, stopping, name
):
    static = generate_edge_case_tables(seed=1)
    streamed = {table: static.pop(table) for table in STREAMED_TABLES[name]}
    for records in streamed.values():
        random.Random(0).shuffle(records)
    data.add(**static)
    for batch_index in range(3):
        data.add(
            **{table: records[batch_index::3] for table, records in streamed.items()}
        )

    def run_stream():
        return getattr(streaming, name)(
            spark, data.path, out, pace=TriggerConfig(files_per_batch=1)
        )

    # Spark replays both batches: the first is interrupted after publishing, the second before.
    with stopping(published=True):
        run_stream()
    with stopping(published=False):
        run_stream()
    assert_matches_sql(run_stream(), name, data.path)
    assert Store(spark, data.path, out).version.number == 3


@pytest.mark.parametrize("direction", [1, -1])
@pytest.mark.parametrize(
    "name", [job for job, sources in STREAMED_TABLES.items() if len(sources) > 1]
)
def test_sources_can_arrive_in_separate_batches(spark, data, out, name, direction):
    static = generate_edge_case_tables(seed=2)
    streamed = [{table: static.pop(table)} for table in STREAMED_TABLES[name]]
    data.add(**static)
    for batch in streamed[::direction]:
        result = getattr(streaming, name)(spark, data.add(**batch), out)
    assert_matches_sql(result, name, data.path)


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="service_log"):
        streaming.stream_api_calls(spark, str(tmp_path))


def test_stale_checkpoint_is_rejected(spark, data, out):
    store = Store(spark, data.add(create_requests=[create_call("call")]), out)
    store.marks["create_tasks.last_batch"] = 7
    store.publish()
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        streaming.stream_create_tasks(spark, data.path, out)


def test_redelivered_invalid_request_is_quarantined_once(spark, data, out):
    for _ in range(2):
        data.add(create_requests=[create_call("good"), create_call("bad", "type_z")])
        tasks = streaming.stream_create_tasks(spark, data.path, out)
        assert values(tasks, "request_key") == ["good"]
    rejected = Store(spark, data.path, out).read(tables.REJECTED_REQUESTS)
    assert values(rejected, "request_key", "reason") == [("bad", "bad_type")]


def test_stream_continues_from_batch_job_output(spark, data, out):
    plans.create_tasks(spark, data.add(create_requests=[create_call("old")]), out)
    data.add(create_requests=[create_call("new")])
    tasks = streaming.stream_create_tasks(spark, data.path, out)
    assert values(tasks, "request_key") == ["new", "old"]


def test_request_rates_include_arbitrarily_late_requests(spark, data, out):
    for key, age_days in enumerate([0, 0, 400]):
        data.add(create_requests=[create_call(key, received_at=NOW - age_days * DAY)])
        rates = streaming.stream_request_rates(
            spark, data.path, out, period="1 day", slide="1 day"
        )
    assert values(rates, "period_start", "n_create") == [(NOW - 400 * DAY, 1), (NOW, 2)]


def test_late_audit_entry_does_not_restore_deleted_row(spark, data, out):
    # The empty row image is synthetic test data.
    malformed = make_audit_entry("U", NOW, task(3), row_data="")
    done_task = task(2, state="done")
    data.add(
        task_audit=[
            make_audit_entry("D", NOW, task(1)),
            make_audit_entry("U", NOW, done_task),
            malformed,
        ]
    )
    streaming.stream_audit_replica(spark, data.path, out)
    data.add(
        task_audit=[
            make_audit_entry("I", CREATED_AT, task(1)),
            make_audit_entry("I", CREATED_AT, task(2)),
            malformed,
        ]
    )
    replica = streaming.stream_audit_replica(spark, data.path, out)
    assert values(replica, "id", "state", "changed_at") == [(make_id(2), "done", NOW)]
    assert values(
        Store(spark, data.path, out).read(tables.SKIPPED_AUDIT_ENTRIES), "id"
    ) == [make_id(3)]


def test_held_task_is_released_when_event_time_reaches_not_before(spark, data, out):
    data.add(
        tasks=[task(1)], task_queue=[make_queue_row(1, not_before=CREATED_AT + HOUR)]
    )
    assert streaming.stream_release_due_tasks(spark, data.path, out).isEmpty()
    assert values(Store(spark, data.path, out).read(HELD_TASKS), "task_id") == [
        make_id(1)
    ]
    data.add(
        task_queue=[make_queue_row(2, tenant="other", queued_at=CREATED_AT + HOUR)]
    )
    assert values(
        streaming.stream_release_due_tasks(spark, data.path, out), "task_id"
    ) == [make_id(1)]
    assert Store(spark, data.path, out).read(HELD_TASKS).isEmpty()


def test_late_arriving_run_retracts_alert_only_if_started_on_time(spark, data, out):
    data.add(task_queue=[make_queue_row(1), make_queue_row(2)])
    assert streaming.stream_missed_starts(spark, data.path, out).count() == 2
    deadline = CREATED_AT + 15 * MINUTE
    runs_outside_window = [run(2, 2, deadline + MICRO), run(3, 2, CREATED_AT - MICRO)]
    data.add(job_runs=[run(1, 1, deadline), *runs_outside_window])
    alerts = streaming.stream_missed_starts(spark, data.path, out)
    assert values(alerts, "task_id", "deadline") == [(make_id(2), deadline)]


def test_late_lookup_merges_two_sessions(spark, data, out):
    data.add(
        id_requests=[
            id_call("a", "GET", 1),
            id_call("c", "GET", 1, received_at=NOW + HOUR),
        ]
    )
    assert streaming.stream_polling_sessions(spark, data.path, out).count() == 2
    data.add(id_requests=[id_call("b", "GET", 1, received_at=NOW + 30 * MINUTE)])
    sessions = streaming.stream_polling_sessions(spark, data.path, out)
    assert values(sessions, "first_at", "last_at", "n_lookups") == [
        (NOW, NOW + HOUR, 3)
    ]


def test_capped_snapshot_is_refilled_when_duplicate_id_is_dropped(spark, data, out):
    def refresh_snapshot_ids():
        return values(
            streaming.stream_refresh_snapshot(spark, data.path, out, cap=2), "id"
        )

    data.add(
        tenants=make_tenant_rows("acme"),
        tasks=[task(number, state="done") for number in (1, 2, 3)],
    )
    assert refresh_snapshot_ids() == [make_id(2), make_id(3)]
    data.add(tasks=[task(3, created_at=NOW)])
    assert refresh_snapshot_ids() == [make_id(1), make_id(2)]
