"""Check that jobs sharing an output directory use one task table and audit every change to it."""

from pathlib import Path

import pytest

from taskloom import plans, streaming
from taskloom.plans import workflows
from taskloom.scratch import materialize
from taskloom.sources import tables
from taskloom.sources.store import Store
from taskloom.streaming.monitors import ALERTS
from tests.build import (
    CREATED_AT,
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SECOND,
    call,
    create_call,
    make_audit_entry,
    id_call,
    make_queue_row,
    make_tenant_rows,
    run,
    task,
    make_id,
    utc,
)
from tests.compare import assert_matches_sql, values


def test_changes_are_audited_exactly_once_across_restart(spark, data, out, stopping):
    # These dump lines are synthetic test data.
    lines = [
        {"line_id": n, "tenant": "acme", "target_table": "task"}
        | {"line_text": f"2024-01-02 00:00:00+00\t\\N\t\\N\t{make_id(n)}\ttype_a\t\\N"}
        for n in (1, 2)
    ]
    data.add(
        create_requests=[create_call("new"), create_call("bad", "type_z")],
        dump_lines=lines,
        job_runs=[run(1, 1, CREATED_AT, finished_at=CREATED_AT, state="done")],
        id_requests=[id_call("a", "DELETE", 1), id_call("b", "DELETE", 2)],
    )
    with stopping(3):
        plans.audit_every_change(spark, data.path, out)
    audit_log = plans.audit_every_change(spark, data.path, out)
    assert values(
        audit_log, "executed_at", "app", "task_ref", "operation", "state"
    ) == [
        (NOW + SECOND, "create_tasks", "new", "I", None),
        (NOW + 2 * SECOND, "load_task_dump", make_id(1), "I", None),
        (NOW + 2 * SECOND, "load_task_dump", make_id(2), "I", None),
        (NOW + 3 * SECOND, "settle_finished_tasks", make_id(1), "U", "done"),
        (NOW + 4 * SECOND, "soft_delete_tasks", make_id(2), "U", "deleted"),
    ]
    assert plans.reconcile_audit_with_tasks(spark, data.path, out_dir=out).isEmpty()


def test_created_tasks_are_tracked_and_retries_deleted(spark, data, out, stopping):
    deferred_body = '{"task_type": "type_a", "not_before": "2024-02-02T00:00:00Z"}'
    requests = [
        create_call("first", request_id="same", received_at=NOW - 2 * MINUTE),
        create_call("retry", request_id="same", received_at=NOW - MINUTE),
        create_call("later", body=deferred_body),
        create_call("stranger", tenant="other"),
    ]
    data.add(
        tenants=make_tenant_rows("acme"), tasks=[task(1)], create_requests=requests
    )
    with stopping(3):
        plans.track_created_tasks(spark, data.path, out)
    tracked = plans.track_created_tasks(spark, data.path, out)
    assert values(
        tracked, "request_key", "state", "inactive_since", "is_due", "is_listed"
    ) == [
        ("first", "pending", None, True, True),
        ("later", "deferred", None, False, True),
        ("retry", "deleted", NOW, False, True),
        ("stranger", "created", None, False, False),
    ]


def test_duplicates_from_retries_are_found_without_shuffling_task_table(
    spark, data, out, stopping, setting, monkeypatch, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    captured_dfs = []

    def spy_materialize(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(workflows, "materialize", spy_materialize)
    requests = [
        create_call(n, request_id="same", received_at=NOW - n * MINUTE) for n in (1, 2)
    ]
    with stopping(2):
        plans.track_created_tasks(
            spark, data.add(tasks=[task(1)], create_requests=requests), out
        )
    [duplicates] = captured_dfs
    duplicates.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert values(duplicates, "created_at") == [NOW - MINUTE]


@pytest.mark.parametrize(
    ("name", "logged"),
    [("cut_over_legacy_tasks", ["I"]), ("roll_back_service", ["D", "I", "U"])],
)
def test_workflow_resumes_after_modifying_tasks(
    spark, data, out, stopping, name, logged
):
    data.add_empty_files()
    data.add(
        tenants=make_tenant_rows("acme"),
        tasks=[task(1, state="done"), task(2)],
        task_backup=[task(1), task(3)],
        task_queue=[
            make_queue_row(1, queued_at=utc("2024-01-01"), is_running=True),
            make_queue_row(2),
        ],
        legacy_tasks=[
            task(2, state="finished"),
            task(8, state="pending"),
            task(9, state="lost"),
        ],
    )
    with stopping(3):
        getattr(plans, name)(spark, data.path, out)
    assert_matches_sql(getattr(plans, name)(spark, data.path, out), name, data.path)
    assert (
        values(Store(spark, data.path, out).read(tables.CAPTURED_AUDIT), "operation")
        == logged
    )


def test_streams_respect_terminal_states_set_by_batch_jobs(spark, data, out):
    data.add(
        tasks=[task(1)],
        task_queue=[make_queue_row(1, not_before=CREATED_AT + HOUR)],
        job_runs=[run(1, 1, CREATED_AT, finished_at=CREATED_AT, state="done")],
        id_requests=[id_call("a", "DELETE", 1)],
    )
    streaming.stream_release_due_tasks(spark, data.path, out)
    plans.settle_finished_tasks(spark, data.path, out)
    assert values(streaming.stream_soft_delete(spark, data.path, out), "state") == [
        "done"
    ]
    data.add(task_queue=[make_queue_row(2, queued_at=NOW)])
    assert streaming.stream_release_due_tasks(spark, data.path, out).isEmpty()


def test_snapshot_backfills_tasks_of_late_registered_tenant(spark, data, out):
    assert streaming.stream_refresh_snapshot(
        spark, data.add(tasks=[task(1)]), out
    ).isEmpty()
    plans.register_missing_tenants(spark, data.path, out)
    data.add(tasks=[task(2, tenant="other")])
    assert values(streaming.stream_refresh_snapshot(spark, data.path, out), "id") == [
        make_id(1)
    ]


def test_alert_is_persisted_only_after_deadline_passes(spark, data, out):
    for number, as_of, expected_ids in ((1, NOW, []), (2, NOW + 2 * DAY, [make_id(1)])):
        data.add(task_queue=[make_queue_row(number, not_before=as_of + DAY)])
        streaming.stream_missed_starts(spark, data.path, out, as_of=as_of)
        assert (
            values(Store(spark, data.path, out).read(ALERTS), "task_id") == expected_ids
        )


@pytest.mark.parametrize(
    "name",
    [
        "stream_enqueue",
        "stream_soft_delete",
        "stream_state_counts",
        "stream_refresh_snapshot",
    ],
)
def test_micro_batch_prunes_partitions_of_other_tenants(spark, data, out, name):
    def make_batch(number: int, *tenants: str) -> dict:
        tasks = [task(number, tenant=tenant) for tenant in tenants]
        requests = [
            id_call(f"{t}{number}", "DELETE", number, tenant=t) for t in tenants
        ]
        entries = [make_audit_entry("I", NOW, row) for row in tasks]
        return {"tasks": tasks, "id_requests": requests, "task_audit": entries}

    data.add(
        tenants=make_tenant_rows("acme", "other"), **make_batch(1, "acme", "other")
    )
    getattr(streaming, name)(spark, data.path, out)
    other_files = set(Path(out).glob("*/write=*/tenant=other/**/*.parquet"))
    # Corrupt the other tenant's files so that any attempt to read them fails.
    for file in other_files:
        file.write_text("not parquet")
    getattr(streaming, name)(spark, data.add(**make_batch(2, "acme")), out)
    assert other_files and other_files == set(
        Path(out).glob("*/write=*/tenant=other/**/*.parquet")
    )
