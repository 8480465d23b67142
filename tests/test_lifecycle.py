"""Tests for the task lifecycle rules, with hand-written expected results."""

import json
from itertools import product

import pytest

from taskloom.operators import deletion, ingest, listing, queueing
from taskloom.operators.constraints import check_rows, task_rules
from taskloom.operators.fetching import parse_id_requests
from taskloom.operators.migration import migrate_legacy, recode_column
from taskloom.operators.snapshot import cap_states
from taskloom.operators.states import (
    derive_current_states,
    build_task_state_view,
    derive_unique_states,
)
from tests.build import (
    CREATED_AT,
    DAY,
    HOUR,
    MICRO,
    NOW,
    call,
    id_call,
    make_queue_row,
    task,
    make_id,
    utc,
)
from tests.compare import assert_same_rows, rows, values

# Each case is (task columns, queue row columns or None if not queued, expected state).
STATE_CASES = [
    ({}, None, "created"),
    ({"not_before": NOW + DAY}, None, "created"),
    ({}, {}, "pending"),
    ({"not_before": NOW}, {}, "pending"),
    ({"not_before": NOW + MICRO}, {}, "deferred"),
    ({}, {"not_before": NOW + DAY}, "pending"),
    ({"not_before": NOW + DAY}, {"is_running": True}, "running"),
    ({"state": "deleted"}, {"is_running": True}, "deleted"),
    ({"state": ""}, {}, ""),
    ({}, {"task_created_at": CREATED_AT + MICRO}, "pending"),
    ({}, {"tenant": "other"}, "created"),
]


@pytest.mark.parametrize(
    "derive", [derive_current_states, build_task_state_view, derive_unique_states]
)
def test_derives_state_from_task_and_queue_row(frame, derive):
    tasks = [task(n, **columns) for n, (columns, _, _) in enumerate(STATE_CASES)]
    queue = [
        make_queue_row(n, **row)
        for n, (_, row, _) in enumerate(STATE_CASES)
        if row is not None
    ]
    states = derive(frame("tasks", *tasks), frame("task_queue", *queue), NOW)
    assert values(states, "id", "state") == [
        (make_id(n), c[2]) for n, c in enumerate(STATE_CASES)
    ]


def test_duplicate_id_fans_out_only_in_raw_view(frame):
    tasks = frame("tasks", task(1), task(1, created_at=NOW))
    queue = frame(
        "task_queue",
        make_queue_row(1),
        make_queue_row(1, task_created_at=NOW, is_running=True),
    )
    assert (
        values(build_task_state_view(tasks, queue, NOW), "state")
        == ["pending"] * 2 + ["running"] * 2
    )
    assert values(derive_current_states(tasks, queue, NOW), "state") == ["running"] * 2
    assert derive_unique_states(tasks, queue, NOW).isEmpty()


def test_create_requests_get_first_matching_outcome(frame):
    # Synthetic request bodies, received on 2024-01-31 at midnight.
    outcomes = {
        '{"task_type": "type_a"}': "accepted",
        '{"task_type": "type\\u005fb", "not_before": null, "x": 1, "x": 2}': "accepted",
        '{"task_type": "type_c", "not_before": "2024-02-29T00:00:00.0000009Z"}': "accepted",
        '{"task_type": "type_c", "not_before": "1999-01-01T00:00:00+01:00"}': "accepted",
        json.dumps({"note": "x" * 100_000, "task_type": "type_a"}): "accepted",
        '{"task_type": "type_c", "not_before": "2024-02-29T00:00:00.000001Z"}': "too_far",
        '{"task_type": "type_a", "not_before": "2024-02-01T00:00:00"}': "bad_time",
        '{"task_type": "type_a", "not_before": 1706659200}': "bad_time",
        '{"task_type": "type_d", "not_before": "soon"}': "bad_type",
        '{"task": {"task_type": "type_a"}}': "bad_type",
        '{"task_type": "type_a", "task_type": "type_a"}': "malformed",
        '{"task_type": "type_a"} trailing': "malformed",
        None: "malformed",
    }
    requests = frame(
        "create_requests", *(call(n, body=body) for n, body in enumerate(outcomes))
    )
    assert (
        dict(values(ingest.parse_create_requests(requests), "body", "outcome"))
        == outcomes
    )


def test_check_constraints_fail_only_when_false(frame):
    tasks = frame(
        "tasks",
        task(1, created_at=utc("2024-01-31 10:00"), not_before=utc("2024-02-29 10:00")),
        task(
            2,
            created_at=utc("2024-01-31 10:00"),
            not_before=utc("2024-02-29 10:00") + MICRO,
        ),
        task(3, state="bogus", typ=None),
    )
    actual = values(check_rows(tasks, task_rules()), "id", "violations")
    expected = [[], ["not_before_check"], ["state_check", "typ_not_null"]]
    assert [violations for _, violations in actual] == expected


@pytest.mark.parametrize(
    ("typ", "state", "anchor"),
    list(product([None, "type_a"], [None, "pending"], [None, make_id(4)])),
)
def test_applies_all_provided_filters(frame, typ, state, anchor):
    type_state_pairs = list(product(["type_a", "type_b"], ["pending", "done"])) * 2
    tasks = [
        task(number, typ=pair[0], state=pair[1])
        for number, pair in enumerate(type_state_pairs)
    ]
    expected = [
        row["id"]
        for row in tasks
        if typ in (None, row["typ"])
        and state in (None, row["state"])
        and (anchor is None or row["id"] < anchor)
    ]
    actual = listing.filter_tasks(frame("tasks", *tasks), typ, state, anchor)
    assert values(actual, "id") == expected


def test_filters_resolve_aliases_and_reject_invalid_values(frame):
    tasks = frame("tasks", task(1, state="running"), task(2, state="done"))
    assert values(listing.filter_tasks(tasks, state="processing"), "id") == [make_id(1)]
    for invalid_filter in ({"typ": "type_z"}, {"state": "Done"}, {"anchor": "first"}):
        with pytest.raises(ValueError):
            listing.filter_tasks(tasks, **invalid_filter)


@pytest.mark.parametrize(("asked", "size"), [(0, 1), (7, 7), (101, 100)])
def test_page_sizes_are_clamped(frame, asked, size):
    assert (
        listing.get_first_pages(frame("tasks", *map(task, range(120))), asked).count()
        == size
    )


def test_cursor_pagination_returns_each_task_once_and_ends_with_empty_page(frame):
    tasks = frame("tasks", *map(task, range(6)))
    pages = []
    anchor = None
    while not pages or anchor:
        page = rows(
            listing.get_first_pages(listing.filter_tasks(tasks, anchor=anchor), 3).sort(
                "pos"
            )
        )
        pages.append([row["id"] for row in page])
        anchor = page[0]["next_anchor"] if page else None
    assert pages == [
        [make_id(5), make_id(4), make_id(3)],
        [make_id(2), make_id(1), make_id(0)],
        [],
    ]


def test_list_requests_return_correct_page_across_block_boundaries(frame):
    snapshot = frame("tasks", *(task(number, state="created") for number in range(350)))
    anchors = [0, 1, 99, 100, 101, 199, 200, 201, 300, 349, 350, 999]
    requests = frame(
        "list_requests", *(call(n, anchor=make_id(n), per_page="100") for n in anchors)
    )
    responses = rows(listing.list_tasks(requests, snapshot))
    assert len(responses) == len(anchors)
    for response in responses:
        ids_below_anchor = [
            make_id(n) for n in reversed(range(min(int(response["request_key"]), 350)))
        ]
        assert [item["id"] for item in response["tasks"]] == ids_below_anchor[:100]
        assert response["next_anchor"] == (
            ids_below_anchor[99] if len(ids_below_anchor) >= 100 else None
        )


def test_cap_never_drops_created_tasks(frame):
    states = frame(
        "tasks", *(task(n, state="created" if n < 3 else "done") for n in range(7))
    )
    assert values(cap_states(states, cap=2), "id") == [
        make_id(n) for n in (0, 1, 2, 5, 6)
    ]
    assert cap_states(states, cap=None).count() == 7


def test_admission_advances_only_after_snapshot_refresh(frame):
    tasks = frame("tasks", *map(task, range(150)))
    empty_queue = frame("task_queue")
    snapshot = derive_current_states(tasks, empty_queue, NOW)
    queue = frame(
        "task_queue", *rows(queueing.build_admitted_rows(snapshot, empty_queue, NOW))
    )
    assert_same_rows(
        queue,
        frame("task_queue", *(make_queue_row(n, queued_at=NOW) for n in range(100))),
    )
    assert queueing.build_admitted_rows(snapshot, queue, NOW).isEmpty()
    assert (
        queueing.build_admitted_rows(
            derive_current_states(tasks, queue, NOW), queue, NOW
        ).count()
        == 50
    )


def test_due_tasks_exclude_deferred_running_deleted_and_orphaned_rows(frame):
    tasks = frame("tasks", task(1), task(2), task(3), task(4, state="deleted"))
    queue = [
        make_queue_row(1, not_before=NOW),
        make_queue_row(2, not_before=NOW + MICRO),
    ]
    queue += [make_queue_row(3, is_running=True), make_queue_row(4), make_queue_row(5)]
    due = queueing.due_tasks(tasks, frame("task_queue", *queue), NOW)
    assert values(due, "task_id") == [make_id(1)]


class TestDeleting:
    @pytest.fixture
    def tables(self, frame):
        inactive = {"inactive_since": NOW - DAY}
        tasks = (
            task(1),
            task(2),
            task(3, state="done", **inactive),
            task(4, state="deleted", **inactive),
        )
        requests = [id_call(number, "DELETE", number) for number in range(1, 6)]
        requests += [id_call("0", "DELETE", 1, received_at=NOW + HOUR)]
        requests += [id_call("6", "DELETE", 1, raw_id="first")]
        parsed_requests = parse_id_requests(frame("id_requests", *requests), "DELETE")
        return (
            frame("tasks", *tasks),
            frame("task_queue", make_queue_row(2, is_running=True)),
            parsed_requests,
        )

    def test_returns_outcome_for_each_request(self, tables):
        tasks, queue, requests = tables
        outcomes = deletion.delete_outcomes(requests, tasks, queue)
        assert values(
            outcomes, "request_key", "outcome", "http_status", "inactive_since"
        ) == [
            ("0", "already_deleted", 200, NOW),
            ("1", "deleted", 200, NOW),
            ("2", "forbidden", 403, None),
            ("3", "forbidden", 403, None),
            ("4", "already_deleted", 200, NOW - DAY),
            ("5", "not_found", 404, None),
            ("6", "bad_id", 400, None),
        ]

    def test_soft_delete_is_idempotent(self, tables, frame):
        _, queue, requests = tables
        after_delete = frame("tasks", *rows(deletion.soft_delete(*tables)))
        states = [state for _, state in values(after_delete, "id", "state")]
        assert states == ["deleted", None, "done", "deleted"]
        assert_same_rows(
            deletion.soft_delete(after_delete, queue, requests), after_delete
        )

    def test_deletes_running_tasks_when_protection_is_disabled(self, tables):
        deleted = deletion.get_deleted_rows(*tables, protect_running=False)
        assert values(deleted, "id") == [make_id(1), make_id(2)]


def test_migration_derives_state_and_end_time_independently(frame):
    legacy = frame(
        "legacy_tasks",
        task(1, state="pending", deleted_at=CREATED_AT),
        task(2, state="deleted"),
        task(3, state="done", not_before=NOW + 900 * DAY),
        task(4, state="finished", typ="type_z"),
    )
    migrated, rejected = migrate_legacy(legacy, NOW)
    assert values(migrated, "id", "state", "inactive_since") == [
        (make_id(1), None, CREATED_AT),
        (make_id(2), "deleted", None),
        (make_id(3), "done", NOW),
    ]
    assert values(rejected, "id", "violations") == [
        (make_id(4), ["state_check", "typ_check"])
    ]


def test_recoding_maps_exact_matches_and_flags_invalid_values(frame):
    tasks = frame(
        "tasks", task(1, typ="a"), task(2, typ="A"), task(3, typ=None), task(4)
    )
    recoded = recode_column(tasks, "typ", ["type_a"], {"a": "type_a"})
    expected = [(None, True), ("A", False), ("type_a", True), ("type_a", True)]
    assert values(recoded, "typ", "is_valid") == expected
    assert (
        values(recode_column(recoded, "typ", ["type_a"]), "typ", "is_valid") == expected
    )
