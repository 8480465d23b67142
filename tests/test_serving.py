"""End-to-end tests of the service, from request files to responses."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from taskloom.sources.store import Store
from taskloom.sources.tables import QUEUE, SNAPSHOT, TASKS
from taskloom.streaming import stream_serve_requests
from taskloom.streaming.runner import TriggerConfig
from tests.build import (
    DAY,
    MINUTE,
    NOW,
    SECOND,
    DataFolder,
    call,
    create_call,
    id_call,
    make_queue_row,
    make_tenant_rows,
    task,
    make_id,
)
from tests.compare import assert_same_rows, rows, run_sql, values


def test_create_list_fetch_and_delete(spark, data, out):
    def serve(**requests) -> dict:
        responses = rows(stream_serve_requests(spark, data.add(**requests), out))
        return {
            response["request_key"]: (
                response["http_status"],
                json.loads(response["body"] or "null"),
            )
            for response in responses
        }

    types = ["type_c", "type_b", "type_a"] * 2
    creates = [
        create_call(n, typ, received_at=NOW + n * SECOND) for n, typ in enumerate(types)
    ]
    creates[2]["body"] = json.dumps(
        {"task_type": "type_a", "not_before": (NOW + DAY).isoformat()}
    )
    data.add(tenants=make_tenant_rows("acme"))
    responses = serve(create_requests=creates, list_requests=[call("early")])
    assert [responses[str(n)][0] for n in range(6)] == [202] * 6
    assert responses["early"] == (200, {"tasks": [], "anchor": None, "per_page": 10})
    ids = [responses[str(n)][1]["id"] for n in range(6)]

    def make_id_request(
        key: str, method: str, task_id: str, offset_seconds: int
    ) -> dict:
        received_at = NOW + MINUTE + offset_seconds * SECOND
        return call(key, http_method=method, raw_id=task_id, received_at=received_at)

    make_list_request = partial(call, received_at=NOW + MINUTE)
    responses = serve(
        create_requests=creates[:1],
        list_requests=[
            make_list_request("all"),
            make_list_request("first", per_page="2"),
            make_list_request("second", per_page="2", anchor=ids[4]),
            make_list_request("by type", typ="type_c"),
            make_list_request("by state", state="processing"),
            make_list_request("nonsense", state="asleep"),
        ],
        id_requests=[
            make_id_request("before", "GET", ids[1], 0),
            make_id_request("delete", "DELETE", ids[1], 1),
            make_id_request("after", "GET", ids[1], 2),
            make_id_request("again", "DELETE", ids[1], 3),
            make_id_request("postponed", "GET", ids[2], 4),
            make_id_request("fetch unknown", "GET", make_id(0), 5),
            make_id_request("delete unknown", "DELETE", make_id(0), 6),
        ],
    )

    def get_page(key: str) -> tuple[list[str], str | None]:
        return [item["id"] for item in responses[key][1]["tasks"]], responses[key][1][
            "anchor"
        ]

    assert get_page("all") == (ids[::-1], None)
    assert get_page("first") == ([ids[5], ids[4]], ids[4])
    assert get_page("second") == ([ids[3], ids[2]], ids[2])
    assert get_page("by type") == ([ids[3], ids[0]], None)
    assert get_page("by state") == ([], None)
    assert responses["nonsense"] == (400, None)

    states = [responses[key][1]["state"] for key in ("before", "after", "postponed")]
    assert states == ["pending", "deleted", "deferred"]
    deleted = {
        "id": ids[1],
        "state": "deleted",
        "inactive_since": "2024-01-31T00:01:01.000000Z",
    }
    assert responses["delete"] == responses["again"] == (200, deleted)
    assert responses["fetch unknown"] == responses["delete unknown"] == (404, None)
    assert values(Store(spark, data.path, out).read(QUEUE), "task_id") == ids


def test_requests_are_served_exactly_once_across_restart(
    spark, awkward_dir, out, stopping
):
    with stopping(published=True):
        stream_serve_requests(spark, awkward_dir, out)
    responses = stream_serve_requests(spark, awkward_dir, out)
    requests = run_sql(
        """SELECT 'create' AS kind, request_key FROM create_requests
           UNION SELECT 'list', request_key FROM list_requests
           UNION SELECT lower(http_method), request_key FROM id_requests
           WHERE http_method IN ('GET', 'DELETE')""",
        awkward_dir,
    )
    assert values(responses, "kind", "request_key") == sorted(
        tuple(r.values()) for r in rows(requests)
    )


def test_caught_up_stream_keeps_running_and_fires_timers_without_new_input(
    spark, data, out
):
    data.add(
        tenants=make_tenant_rows("acme"),
        tasks=list(map(task, range(101))),
        list_requests=[call(0)],
    )
    data.add(list_requests=[call(1, received_at=NOW + 119 * SECOND)])
    stream_serve_requests(spark, data.path, out, pace=TriggerConfig(files_per_batch=1))
    store = Store(spark, data.path, out)
    # Only one full minute has elapsed, so queue admission has run once.
    assert (store.version.number, store.read(QUEUE).count()) == (2, 100)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_serve_requests, spark, data.path, out, pace=TriggerConfig("1 hour")
        )
        deadline = time.monotonic() + 120
        while not (
            store.version.number > 2 or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
            store.reload()
        for query in spark.streams.active:
            query.stop()
    queued_at = dict(values(store.read(QUEUE), "task_id", "queued_at"))
    assert queued_at[make_id(100)] == NOW + 2 * MINUTE


def test_queue_admission_runs_every_minute_regardless_of_batching(spark, tmp_path):
    def received_after(seconds: int) -> dict:
        return {"received_at": NOW + seconds * SECOND}

    batches = [
        {
            "id_requests": [
                id_call("a", "GET", 150, **received_after(0)),
                id_call("b", "DELETE", 120, **received_after(70)),
            ]
        },
        {"create_requests": [create_call(n, **received_after(80)) for n in range(60)]},
        {
            "id_requests": [
                id_call("c", "GET", 150, **received_after(119)),
                id_call("d", "GET", 150, **received_after(900)),
            ]
        },
    ]
    batches[0]["list_requests"] = [
        call("e", state="pending", per_page="1", **received_after(61))
    ]
    batches[2]["list_requests"] = [
        call(key, per_page="1", **received_after(seconds))
        for key, seconds in {"f": 119, "g": 200}.items()
    ]

    def serve(files_per_batch: int, name: str) -> tuple:
        data = DataFolder(tmp_path / name)
        out = str(tmp_path / f"{name}-out")
        data.add(tenants=make_tenant_rows("acme"), tasks=list(map(task, range(250))))
        for batch_number, batch in enumerate(batches, start=1):
            data.add(**batch)
            if batch_number % files_per_batch == 0:
                responses = stream_serve_requests(spark, data.path, out)
        return responses, Store(spark, data.path, out).read(QUEUE)

    responses, queue = serve(3, "together")
    for incremental, single_batch in zip(
        serve(1, "apart"), (responses, queue), strict=True
    ):
        assert_same_rows(incremental, single_batch)
    admitted = values(queue.groupBy("queued_at").count(), "queued_at", "count")
    assert admitted == [
        (NOW + n * MINUTE, size) for n, size in enumerate([100, 99, 100, 10], 1)
    ]
    fetched = values(responses.where("kind = 'get'"), "request_key", "body")
    assert [json.loads(body)["state"] for _, body in fetched] == [
        "created",
        "created",
        "pending",
    ]
    created_ids = [
        json.loads(body)["id"]
        for body in values(responses.where("kind = 'create'"), "body")
    ]
    pages = values(responses.where("kind = 'list'"), "request_key", "body")
    latest_ids = [json.loads(body)["tasks"][0]["id"] for _, body in pages]
    assert latest_ids == [make_id(99), make_id(249), max(created_ids)]


def test_tick_rebuilds_only_stale_tenant_snapshots(spark, data, out, frame):
    def serve(seconds: int, method: str) -> Store:
        request = id_call(seconds, method, 1, received_at=NOW + seconds * SECOND)
        stream_serve_requests(spark, data.add(id_requests=[request]), out)
        return Store(spark, data.path, out)

    def get_states(store: Store) -> dict[str, str]:
        return dict(values(store.read(SNAPSHOT), "tenant", "state"))

    tenants = ("acme", "idle", "timed")
    data.add(
        tenants=make_tenant_rows(*tenants),
        tasks=[
            task(1),
            task(1, tenant="idle"),
            task(1, tenant="timed", not_before=NOW + MINUTE),
        ],
        task_queue=[make_queue_row(1, tenant=tenant) for tenant in tenants],
    )
    initial = serve(0, "GET")
    assert serve(30, "DELETE").folders(SNAPSHOT) == initial.folders(SNAPSHOT)
    refreshed = serve(60, "GET")
    assert get_states(refreshed) == {
        "acme": "deleted",
        "idle": "pending",
        "timed": "pending",
    }
    [unchanged_partition] = set(initial.folders(SNAPSHOT)) & set(
        refreshed.folders(SNAPSHOT)
    )
    assert unchanged_partition.endswith("tenant=idle")

    refreshed.upsert(TASKS, frame("tasks", task(1, tenant="idle", state="done")))
    refreshed.publish()
    assert get_states(serve(120, "GET"))["idle"] == "done"
