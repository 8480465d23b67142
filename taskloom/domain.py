"""Domain constants for the task service: allowed values, limits and key columns."""

# Values that the service accepts and stores.
TASK_TYPES = ("type_a", "type_b", "type_c")
LIVE_STATES = ("created", "pending", "deferred", "running")
TERMINAL_STATES = ("deleted", "failed", "done")
TASK_STATES = LIVE_STATES + TERMINAL_STATES
STATE_ALIASES = {"processing": "running"}
RUN_RESULTS = ("failed", "done")
LEGACY_STATES = ("pending", "running", "deleted", "failed", "done")
RETIRED_STATES = {"finished": "done"}

# Per-tenant service limits.
DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
SNAPSHOT_CAP = 1000
ADMISSION_LIMIT = 100

# HTTP status code for each request outcome.
HTTP_STATUS = {
    "ok": 200,
    "found": 200,
    "deleted": 200,
    "already_deleted": 200,
    "accepted": 202,
    "malformed": 400,
    "bad_type": 400,
    "bad_time": 400,
    "too_far": 400,
    "bad_id": 400,
    "bad_request": 400,
    "forbidden": 403,
    "not_found": 404,
}

# Ids are scoped to a tenant and are unique only in combination with the creation time.
TASK_ID = ["tenant", "id"]
TASK_KEY = ["tenant", "id", "created_at"]
QUEUED_ID = ["tenant", "task_id"]
QUEUE_KEY = ["tenant", "task_id", "task_created_at"]
RUN_TASK_KEY = ["tenant", "task"]
RUN_KEY = ["tenant", "id", "started_at"]
