"""A small edge-case dataset that still satisfies the tables' key and nullability constraints.

All data is synthetic, including the deliberately malformed JSON, ids and dump lines.
Values are sampled from short lists so that ties, duplicate keys and boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.build import (
    DAY,
    HOUR,
    MICRO,
    MINUTE,
    NOW,
    call,
    make_audit_entry,
    make_tenant_rows,
    make_id,
    utc,
)

BIG_TENANT = "quorvane"
REGISTERED_TENANTS = [BIG_TENANT, "", "007", "a/b=c%20 ", "Zoë🕒"]
TENANTS = [*REGISTERED_TENANTS, BIG_TENANT, "unregistered"]
TYPES = ["type_a"] * 5 + ["type_b", "type_b", "type_c", "TYPE_A", "", "*", "unknown"]
STATES = [None] * 9 + ["deleted", "deleted", "failed", "done", "done ", "", "*"]
STATES += ["created", "pending", "deferred", "running"]
BASE_TIMES = [NOW, NOW, NOW - DAY]
BASE_TIMES += map(
    utc, ("2024-01-20", "2024-01-15", "2024-01-10", "2024-01-01", "2023-12-31")
)
BASE_TIMES += map(utc, ("2023-11-15", "2023-10-01", "2023-07-01"))
TIME_OFFSETS = [timedelta(0)] * 3 + [
    MICRO,
    -MICRO,
    -HOUR,
    10 * MINUTE,
    15 * MINUTE,
    30 * MINUTE,
]
TIME_OFFSETS += [20 * MINUTE + MICRO, HOUR + MICRO]
ZONES = [timezone(timedelta(minutes=minutes)) for minutes in (0, 0, 330, -210, -480)]

BAD_TIMES = [
    "",
    "2024-01-05",
    "2024-01-05T10:00:00",
    "2023-02-29T10:00:00Z",
    1704448800,
    True,
]
BAD_TIMES += [
    "2024-01-05T24:00:00Z",
    "2024-01-05T10:00:00Z\n",
    "2024-01-05t10:00:00z",
    {"a": 1},
]
BAD_JSON = [
    "",
    "null",
    "[]",
    "7",
    "{",
    "{'task_type': 'type_a'}",
    '{"task_type": "type_a",}',
]
BAD_JSON += [
    '{"task_type": "type_a"} x',
    '{"task_type": "type_a"},{}',
    '[{"task_type": "type_a"}]',
]
BAD_JSON += [
    '{"task_type": "type_a", "x": NaN}',
    '{"task_type": "type_a", "x": "a\tb"}',
]
EDGE_CASE_BODIES = [
    '{"task_type": "type_a", "task\\u005ftype": "type_a"}',
    '{"task_type": "type_a", "not_before": null, "not_before": null}',
    '{"task_type": "type\\u005fb", "x": 1, "x": {"task_type": 1, "task_type": 2}}',
    '{"task_type": "type_c", "not_before": "2024-01-05T10:00:00.9999999999-00:30"}',
    '{"task_type": ["type_a"]}',
]


class _RowGenerator(random.Random):
    def maybe(self, value: object, probability: float = 0.5) -> object:
        return value if self.random() < probability else None

    def time(self) -> datetime:
        return self.choice(BASE_TIMES) + self.choice(TIME_OFFSETS)

    def zoned(self, timestamp: datetime | None) -> datetime | None:
        return timestamp and timestamp.astimezone(self.choice(ZONES))

    def owner(self) -> dict:
        """Return a random tenant and id, skewed so that one hot key is used 25% of the time."""
        if self.random() < 0.25:
            return {"tenant": BIG_TENANT, "id": make_id(0)}
        return {"tenant": self.choice(TENANTS), "id": make_id(self.randrange(40))}

    def spelling(self, task_id: str) -> str | None:
        hex_id = task_id.replace("-", "")
        valid = [
            task_id,
            task_id.upper(),
            hex_id,
            f"{{{task_id}}}",
            f"urn:uuid:{task_id}",
        ]
        invalid = [
            None,
            "",
            f"{task_id}\n",
            f"{{{hex_id}}}",
            f"URN:UUID:{task_id}",
            task_id[1:],
        ]
        return self.choice(valid * 6 + invalid)

    def task(self) -> dict:
        return self.owner() | {
            "typ": self.choice(TYPES),
            "state": self.choice(STATES),
            "created_at": self.time(),
            "not_before": self.maybe(self.time()),
            "inactive_since": self.maybe(self.time(), 0.35),
        }

    def queue_row(self, task: dict) -> dict:
        return {
            "tenant": task["tenant"],
            "task_id": task["id"],
            "task_created_at": self.maybe(self.time(), 0.15) or task["created_at"],
            "not_before": self.time() + self.choice([timedelta(0)] * 5 + [DAY]),
            "queued_at": self.time(),
            "is_running": self.random() < 0.2,
            "retries": self.choice([0, 0, 0, 1, 32767, -1]),
        }

    def run(self) -> dict:
        task_ref, started_at = self.owner(), self.time()
        return {
            "tenant": task_ref["tenant"],
            "id": self.randrange(-5, 200),
            "task": task_ref["id"],
            "started_at": started_at,
            "finished_at": self.maybe(
                started_at + self.choice([*TIME_OFFSETS, 3 * DAY]), 0.97
            ),
            "state": self.choice(["failed"] * 6 + ["done", "done", "Done", None]),
        }

    def audit_entry(self, task: dict) -> dict:
        image = task | self.choice(
            [{}, {}, {"state": self.choice([*STATES, 5, "5", ["done"]])}]
        )
        image |= {
            name: self.zoned(image[name]) for name in ("created_at", "not_before")
        }
        if self.random() < 0.15:
            image[self.choice(["created_at", "not_before"])] = self.choice(BAD_TIMES)
        row = make_audit_entry(self.choice("IIUUUUDDu"), self.time(), image)
        if self.random() < 0.05:
            row["row_data"] = self.choice([*BAD_JSON, row["row_data"] + "}"])
        return row | {
            "userid": self.choice("aBé"),
            "app": self.choice([None, "", "api"]),
        }

    def call(self, key: int) -> dict:
        return call(f"k{key}", tenant=self.choice(TENANTS), received_at=self.time())

    def create_call(self, key: int) -> dict:
        if self.random() < 0.35:
            retry = {
                "tenant": BIG_TENANT,
                "request_id": "r",
                "body": '{"task_type": "type_a"}',
            }
            return self.call(key) | retry
        times = [
            None,
            self.zoned(self.time()),
            utc("2024-02-29"),
            self.choice(BAD_TIMES),
        ]
        fields = {"task_type": self.choice(TYPES), "not_before": self.choice(times)}
        body = json.dumps(fields, default=datetime.isoformat)
        body = self.maybe(body, 0.7) or self.choice(
            [None, *BAD_JSON, *EDGE_CASE_BODIES]
        )
        return self.call(key) | {
            "request_id": self.choice([None, "", "r", "s"]),
            "body": body,
        }

    def id_call(self, key: int) -> dict:
        task_ref = self.owner()
        return self.call(key) | {
            "tenant": task_ref["tenant"],
            "http_method": self.choice(["GET"] * 6 + ["DELETE"] * 3 + ["get"]),
            "raw_id": self.spelling(task_ref["id"]),
        }

    def list_call(self, key: int) -> dict:
        page_sizes = [
            "0",
            "1",
            "007",
            "99",
            "100",
            "101",
            str(2**64 - 1),
            "0" * 50 + "3",
        ]
        page_sizes += [str(2**64), "9" * 50, "", "+5", "5\n", "٣"]
        return self.call(key) | {
            "typ": self.maybe(self.choice(TYPES), 0.3),
            "state": self.choice([*STATES, "processing"]),
            "anchor": self.maybe(
                self.spelling(make_id(self.randrange(self.choice([45, 1900]))))
            ),
            "per_page": self.maybe(self.choice(page_sizes), 0.7),
        }

    def log_line(self) -> dict:
        paths = [
            "/task/create",
            "/task/list?a=/?",
            "/health",
            "/task/x",
            "/task/x\n",
            "/task/",
        ]
        return {
            "tenant": self.choice(TENANTS),
            "int_id": self.maybe(str(self.randrange(40)), 0.9),
            "instance_name": self.choice("ab"),
            "logged_at": self.time(),
            "log_level": self.choice(["INFO", "ERROR", "error"]),
            "message": self.choice(
                ["request", "response", "response", "Response", None]
            ),
            "http_method": self.choice(["GET", "GET", "POST", "DELETE", "get", None]),
            "uri": self.choice([*paths, "/task/x/y", "/task/list/", None]),
            "latency_ms": self.maybe(self.randrange(-2, 60), 0.8),
            "http_status": self.choice([200, 399, 400, 499, 500, 599, 600, None]),
        }

    def dump_line(self, line_id: int, task: dict, run: dict) -> dict:
        def format_time(timestamp: datetime) -> str:
            return (
                self.zoned(timestamp)
                .isoformat(" ")
                .removesuffix(self.choice([":00", ""]))
            )

        created_at = format_time(task["created_at"])
        task_id = self.choice([str, str.upper])(task["id"])
        time_a = format_time(self.time())
        time_b = format_time(self.time())
        state = self.choice(STATES) or r"\N"
        fields_by_table = {
            "task": [
                created_at,
                self.choice([time_a, created_at]),
                time_b,
                task_id,
                task["typ"],
                state,
            ],
            "queue": [
                self.choice("tf"),
                self.choice(["0", "07"]),
                time_a,
                time_b,
                created_at,
                task_id,
            ],
            "job": [
                format_time(run["started_at"]),
                time_a,
                task_id,
                str(run["id"]),
                state,
            ],
        }
        target_table = self.choice(list(fields_by_table))
        fields = fields_by_table[target_table]
        bad_values = [r"\N"] * 6 + [
            "",
            "-1",
            "32768",
            str(2**63),
            " 1",
            "x\ty",
            "T",
            time_a,
            make_id(7),
        ]
        bad_values += [
            "2023-02-30 10:00:00+00",
            "2023-02-03 10:00:00.1234567+00",
            f"{time_a}\n",
        ]
        if self.random() < 0.5:
            fields[self.randrange(len(fields))] = self.choice(bad_values)
        return {
            "line_id": line_id,
            "tenant": (run if target_table == "job" else task)["tenant"],
            "target_table": self.maybe(target_table, 0.97) or "Task",
            "line_text": self.maybe("\t".join(fields), 0.98),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def _deduplicate(rows: list[dict], *key: str) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all twelve input tables. `BIG_TENANT` exceeds the snapshot cap and admission limit."""
    gen = _RowGenerator(seed)
    task_pool = _deduplicate(
        [gen.task() for _ in range(380)], "tenant", "id", "created_at"
    )
    all_runs = _deduplicate(
        [gen.run() for _ in range(520)], "tenant", "id", "started_at"
    )
    colliding_tasks = task_pool[20:]
    runs = all_runs[20:]

    bulk_tasks = [
        gen.task() | {"tenant": BIG_TENANT, "id": make_id(100 + n)} for n in range(1700)
    ]
    bulk_tasks += [
        gen.task() | {"tenant": "007", "id": make_id(100 + n), "state": "x"}
        for n in range(200)
    ]
    pre_epoch = {
        "id": "00000000-0000-0000-0000-000000000000",
        "created_at": utc("1970-01-01") - MICRO,
    }
    bulk_tasks += [
        gen.task() | {"tenant": "007"} | overrides
        for overrides in (pre_epoch, {"id": "no uuid"})
    ]
    # Ids that encode the last millisecond of 2023, on tasks created before, at and after that time.
    bulk_tasks += [
        gen.task() | {"id": f"018cc251-f3ff-0000-0000-{n:012x}"} for n in range(120)
    ]
    tasks = colliding_tasks + bulk_tasks

    backup_overrides = [
        {},
        {},
        {"state": None, "inactive_since": None},
        {"not_before": None},
    ]
    backup = [
        row | gen.choice(backup_overrides)
        for row in task_pool + bulk_tasks
        if gen.random() < 0.9
    ]
    queue = [gen.queue_row(row) for row in task_pool + bulk_tasks if gen.random() < 0.5]
    return {
        "tenants": make_tenant_rows(*REGISTERED_TENANTS, "idle"),
        "tasks": gen.sample(tasks, len(tasks)),
        "task_backup": backup,
        "task_queue": _deduplicate(queue, "tenant", "task_id", "task_created_at"),
        "job_runs": runs,
        "task_audit": gen.with_copies(
            [gen.audit_entry(gen.choice(task_pool[:120])) for _ in range(700)]
        ),
        "legacy_tasks": [
            row
            | {"state": row["state"] or "finished", "deleted_at": row["inactive_since"]}
            for row in _deduplicate(task_pool + bulk_tasks[-122:], "tenant", "id")
        ],
        "create_requests": gen.with_copies([gen.create_call(n) for n in range(400)]),
        "id_requests": gen.with_copies([gen.id_call(n) for n in range(600)]),
        "list_requests": gen.with_copies([gen.list_call(n) for n in range(400)]),
        "service_log": gen.with_copies([gen.log_line() for _ in range(600)]),
        "dump_lines": [
            gen.dump_line(n, gen.choice(task_pool[:60]), gen.choice(all_runs[:40]))
            for n in range(600)
        ],
    }
