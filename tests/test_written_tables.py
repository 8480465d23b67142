"""Test the tables written by batch jobs, including after interruptions and reruns."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from taskloom import plans
from taskloom.domain import TASK_KEY
from taskloom.operators.audit_log import keyed_entries, net_changes
from taskloom.operators.changes import apply_changes
from taskloom.plans.cycle import STAGES
from taskloom.sources import tables
from taskloom.sources.inputs import Inputs
from taskloom.sources.store import Store
from tests.build import (
    DAY,
    MICRO,
    MINUTE,
    NOW,
    create_call,
    make_audit_entry,
    id_call,
    make_tenant_rows,
    task,
    make_id,
    utc,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows, values


@pytest.fixture
def stored(spark, awkward_dir, out):
    """Return a function that reads the latest published version of a table."""
    return lambda table: Store(spark, awkward_dir, out).read(table)


@pytest.mark.parametrize(
    "name",
    [
        "soft_delete_tasks",
        "populate_queue",
        "drain_backlog",
        "capture_task_audit",
        "migrate_legacy_tasks",
    ],
)
def test_job_is_atomic_and_idempotent(spark, awkward_dir, out, stopping, name):
    job = getattr(plans, name)
    with stopping():
        job(spark, awkward_dir, out)
    assert Store(spark, awkward_dir, out).version.tables == {}
    job(spark, awkward_dir, out)
    assert_matches_sql(job(spark, awkward_dir, out), name, awkward_dir)


def test_created_tasks_have_sortable_ids_and_are_stored_once(
    spark, awkward_dir, out, stored
):
    first_run_df = plans.create_tasks(spark, awkward_dir, out)
    assert_matches_sql(first_run_df.drop("id"), "create_outcomes", awkward_dir)
    assert_same_rows(plans.create_tasks(spark, awkward_dir, out), first_run_df)

    new_tasks = rows(
        stored(tables.TASKS).exceptAll(Inputs(spark, awkward_dir).read("tasks"))
    )
    assert len(new_tasks) == first_run_df.where("outcome = 'accepted'").count()
    assert len({row["id"] for row in new_tasks}) == len(new_tasks)
    for row in new_tasks:
        assert re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row["id"])
        epoch_millis = (row["created_at"] - utc("1970-01-01")) // (1000 * MICRO)
        assert int(row["id"].replace("-", "")[:12], 16) == epoch_millis
        assert row["state"] is None and row["inactive_since"] is None
    requests_df = Inputs(spark, awkward_dir).read("create_requests").distinct()
    rejected_df = requests_df.join(
        stored(tables.ACCEPTED_REQUESTS), "request_key", "left_anti"
    )
    assert_same_rows(stored(tables.REJECTED_REQUESTS).drop("reason"), rejected_df)


def test_duplicate_ids_are_quarantined_instead_of_listed(spark, data, out, stored):
    tasks = [task(1), task(1, created_at=NOW), task(2), task(2, tenant="other")]
    data.add(tasks=tasks, tenants=make_tenant_rows("acme", "other"))
    assert (
        values(plans.publish_state_snapshot(spark, data.path, out), "id")
        == [make_id(2)] * 2
    )
    assert values(stored(tables.DUPLICATE_TASKS), "id") == [make_id(1)] * 2


def test_old_snapshot_is_retained_until_refresh_completes(
    spark, awkward_dir, out, stopping, stored
):
    with stopping(2):
        plans.refresh_state_snapshot(spark, awkward_dir, out)
    old_df = stored(tables.SNAPSHOT)
    changes_df = plans.refresh_state_snapshot(spark, awkward_dir, out)
    assert_matches_sql(changes_df, "refresh_state_snapshot", awkward_dir)
    assert_matches_sql(stored(tables.SNAPSHOT), "publish_state_snapshot", awkward_dir)
    assert_same_rows(
        apply_changes(old_df, changes_df, tables.SNAPSHOT.key), stored(tables.SNAPSHOT)
    )
    assert plans.refresh_state_snapshot(spark, awkward_dir, out).isEmpty()


def test_admission_from_stale_snapshot_is_idempotent(spark, awkward_dir, out, stored):
    before_df = stored(tables.QUEUE)
    first_run_df = plans.admit_from_stale_snapshot(spark, awkward_dir, out)
    rerun_df = plans.admit_from_stale_snapshot(spark, awkward_dir, out)
    assert "admitted" not in values(rerun_df, "outcome")
    assert before_df.exceptAll(stored(tables.QUEUE)).isEmpty()
    added_df = stored(tables.QUEUE).exceptAll(before_df).select(tables.QUEUE.key)
    assert_same_rows(
        added_df, first_run_df.where("outcome = 'admitted'").select(tables.QUEUE.key)
    )


def test_tenant_tasks_are_listed_and_queued_after_registration(spark, data, out):
    data.add(tasks=[task(1)])
    assert plans.populate_queue(spark, data.path, out).isEmpty()
    plans.register_missing_tenants(spark, data.path, out)
    plans.refresh_state_snapshot(spark, data.path, out)
    assert values(
        plans.list_tenant_page(spark, data.path, out, tenant="acme"), "id"
    ) == [make_id(1)]
    assert values(plans.populate_queue(spark, data.path, out), "task_id") == [
        make_id(1)
    ]


def test_prune_queue_is_idempotent(spark, awkward_dir, out, stored):
    report = rows(plans.prune_queue(spark, awkward_dir, out))
    assert stored(tables.QUEUE).count() == sum(
        row["n_live"] + row["n_held"] for row in report
    )
    rerun_df = plans.prune_queue(spark, awkward_dir, out)
    assert set(values(rerun_df, "n_removed_ended", "n_removed_orphan")) == {(0, 0)}


def test_settle_finished_tasks_is_idempotent(spark, awkward_dir, out):
    first_run_df = plans.settle_finished_tasks(
        spark, awkward_dir, out, as_of=NOW + 9 * DAY
    )
    rerun_df = plans.settle_finished_tasks(spark, awkward_dir, out, as_of=NOW + 9 * DAY)
    assert any(values(first_run_df, "is_settled"))
    assert_same_rows(rerun_df, first_run_df.withColumn("is_settled", F.lit(False)))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (plans.load_task_dump, tables.TASKS),
        (plans.load_queue_dump, tables.QUEUE),
        (plans.load_job_dump, tables.RUNS),
    ],
)
def test_dump_load_is_idempotent(spark, awkward_dir, out, stored, job, table):
    before_df = stored(table)
    outcomes_df = job(spark, awkward_dir, out)
    assert set(values(outcomes_df, "outcome")) == {
        "rejected",
        "exists",
        "repeated",
        "inserted",
    }
    assert set(values(job(spark, awkward_dir, out), "outcome")) == {
        "rejected",
        "exists",
    }

    inserted_df = outcomes_df.where("outcome = 'inserted'").select(table.columns)
    assert_same_rows(stored(table), before_df.union(inserted_df))
    rejected_df = outcomes_df.where("outcome = 'rejected'").select(
        "line_id", "violations"
    )
    lines_df = Inputs(spark, awkward_dir).read("dump_lines")
    assert_same_rows(
        stored(tables.REJECTED_LINES), lines_df.join(rejected_df, "line_id")
    )


def test_replaying_audit_entries_on_backup_reproduces_tasks(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    entries_df = plans.capture_task_audit(spark, awkward_dir).drop(
        "created_at", "state"
    )
    changes_df = net_changes(keyed_entries(entries_df))
    replayed_df = apply_changes(inputs.read("task_backup"), changes_df, TASK_KEY)
    assert_same_rows(replayed_df, inputs.read("tasks"))


def test_restoring_twice_quarantines_malformed_entry_once(spark, data, out, stored):
    changed_at = utc("2024-01-15")
    # The truncated row image is synthetic test data.
    malformed = make_audit_entry("U", changed_at, task(1), row_data='{"state": "do')
    log = [
        malformed,
        malformed,
        make_audit_entry("U", changed_at, task(2, state="done")),
        make_audit_entry("D", NOW, task(1)),
    ]
    data.add(task_backup=[task(1), task(2)], task_audit=log)
    plans.restore_to_point_in_time(spark, data.path, out)
    restored_df = plans.restore_to_point_in_time(spark, data.path, out)
    assert values(restored_df, "id", "state") == [
        (make_id(1), None),
        (make_id(2), "done"),
    ]
    assert rows(stored(tables.SKIPPED_AUDIT_ENTRIES)) == [malformed | {"app": None}]


class TestServiceCycle:
    @pytest.fixture
    def folder(self, data) -> str:
        return data.add(
            tenants=make_tenant_rows("acme"),
            tasks=[task(number) for number in range(150)],
            task_queue=[],
            create_requests=[create_call("good"), create_call("bad", "type_z")],
            id_requests=[id_call("delete", "DELETE", 0)],
        )

    def test_each_stage_is_applied_once_despite_interruptions(
        self, spark, folder, out, stopping
    ):
        with stopping():
            plans.service_cycle(spark, folder, out)
        for _ in STAGES:
            with stopping(published=True):
                plans.service_cycle(spark, folder, out)
        assert_matches_sql(
            plans.service_cycle(spark, folder, out), "service_cycle", folder
        )
        assert Store(spark, folder, out).version.number == len(STAGES)

    def test_next_cycle_starts_from_previous_state(self, spark, folder, out):
        count_cols = (
            "n_accepted",
            "n_rejected",
            "n_deleted",
            "n_admitted",
            "n_tasks",
            "n_waiting",
        )
        assert values(plans.service_cycle(spark, folder, out), *count_cols) == [
            (1, 1, 1, 100, 151, 50)
        ]
        next_cycle_df = plans.service_cycle(spark, folder, out, as_of=NOW + MINUTE)
        assert values(next_cycle_df, *count_cols) == [(1, 1, 1, 150, 151, 0)]
