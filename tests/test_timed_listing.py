"""Check list requests batched across minutes against a reference snapshot built per request."""

import random
from datetime import datetime

import pytest

from taskloom.operators import listing, timed_listing
from taskloom.operators.timed_listing import list_by_minute
from taskloom.scratch import materialize
from tests.build import MINUTE, NOW, SECOND, call, make_queue_row, task, make_id

CAP = 12


def state_at(snapshot_time: datetime, row: dict, queue_row: dict | None) -> str:
    if row["state"] and (
        row["inactive_since"] is None or row["inactive_since"] < snapshot_time
    ):
        return row["state"]
    if queue_row is None or queue_row["queued_at"] > snapshot_time:
        return "created"
    if queue_row["is_running"]:
        return "running"
    return (
        "deferred"
        if row["not_before"] and row["not_before"] > snapshot_time
        else "pending"
    )


def expected_page(request: dict, tasks: list[dict], queue: list[dict]) -> list[tuple]:
    as_of = request["received_at"].replace(second=0)
    queue_by_id = {row["task_id"]: row for row in queue}
    visible = [
        t for t in tasks if t["tenant"] == request["tenant"] and t["created_at"] < as_of
    ]
    states = [
        (t["id"], t["typ"], state_at(as_of, t, queue_by_id.get(t["id"])))
        for t in visible[::-1]
    ]
    over_cap = [row for row in states if row[2] != "created"][CAP:]
    return [
        (task_id, typ, state)
        for task_id, typ, state in states
        if (task_id, typ, state) not in over_cap
        and request["typ"] in (None, typ)
        and request["state"] in (None, state)
        and (request["anchor"] is None or task_id < request["anchor"])
    ][: int(request["per_page"])]


@pytest.mark.parametrize("minutes", [0, 21])
def test_each_request_uses_snapshot_for_its_minute(frame, minutes):
    choice = random.Random(minutes).choice
    timestamps = [
        NOW + seconds * SECOND for seconds in range(-240, 60 * minutes + 240, 30)
    ]
    tenants = ["acme", "acme", "other"]
    types = ["type_a", "type_b"]
    tasks = [
        task(
            number,
            tenant=choice(tenants),
            typ=choice(types),
            state=choice([None, None, "deleted"]),
            created_at=min(choice(timestamps), choice(timestamps)),
            not_before=choice([None, choice(timestamps)]),
            inactive_since=choice([None, *timestamps]),
        )
        for number in range(120)
    ]
    queue = [
        make_queue_row(
            n, tenant=row["tenant"], queued_at=choice(timestamps), is_running=n % 7 == 0
        )
        for n, row in enumerate(tasks)
        if n % 4
    ]
    requests = [
        call(
            key,
            tenant=choice([*tenants, "unknown"]),
            received_at=NOW + choice(range(0, 60 * minutes + 60, 20)) * SECOND,
            typ=choice([None, *types]),
            state=choice(
                [
                    None,
                    None,
                    None,
                    "created",
                    "deferred",
                    "pending",
                    "running",
                    "deleted",
                ]
            ),
            anchor=choice([None, make_id(choice(range(120)))]),
            per_page=choice(["1", "5", "100"]),
        )
        for key in range(400)
    ]
    responses = list_by_minute(
        frame("list_requests", *requests, call("bad", state="asleep")),
        frame("tasks", *tasks),
        frame("task_queue", *queue),
        CAP,
    ).collect()

    expected = {r["request_key"]: expected_page(r, tasks, queue) for r in requests}
    assert sum(map(bool, expected.values())) > 100
    assert {r.request_key: list(map(tuple, r.tasks)) for r in responses} == expected | {
        "bad": []
    }
    assert [r.request_key for r in responses if r.outcome != "ok"] == ["bad"]
    for response in responses:
        is_full_page = len(response.tasks) == response.page_size
        assert response.next_anchor == (response.tasks[-1].id if is_full_page else None)


def assert_pages(
    frame, requests: list[dict], tasks: list[dict], queue: list[dict]
) -> None:
    tables = (
        frame("list_requests", *requests),
        frame("tasks", *tasks),
        frame("task_queue", *queue),
    )
    responses = list_by_minute(*tables, CAP).collect()
    expected = {r["request_key"]: expected_page(r, tasks, queue) for r in requests}
    assert {r.request_key: list(map(tuple, r.tasks)) for r in responses} == expected


def make_unfiltered_calls(minutes: int) -> list[dict]:
    unfiltered = {"typ": None, "state": None, "anchor": None, "per_page": "100"}
    return [call(n, received_at=NOW + n * MINUTE, **unfiltered) for n in range(minutes)]


def test_task_ending_in_created_state_stops_counting_toward_cap(frame, tiny_slices):
    choice = random.Random(0).choice
    timestamps = [NOW + minutes * MINUTE for minutes in range(-20, 50)]
    tasks = [
        task(
            n,
            state=choice(["created", "done"]),
            not_before=None,
            inactive_since=choice(timestamps),
        )
        for n in range(150)
    ]
    queue = [make_queue_row(n, queued_at=choice(timestamps)) for n in range(150)]
    assert_pages(frame, make_unfiltered_calls(40), tasks, queue)


def test_tasks_and_requests_are_not_replicated_per_time_interval(frame, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (listing, timed_listing):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    tasks = [
        task(n, state=None, not_before=None, created_at=NOW + n * MINUTE)
        for n in range(300)
    ]
    queue = [make_queue_row(n, queued_at=NOW + (n + 1) * MINUTE) for n in range(300)]
    requests = make_unfiltered_calls(300)
    assert_pages(frame, requests, tasks, queue)
    assert sum(row_counts) <= 4 * (len(tasks) + len(requests))
