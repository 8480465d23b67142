"""The Structured Streaming jobs.

Each job takes a Spark session and the input directory, processes the available files and returns
its output table. Rerunning with the same `out_dir` resumes with the files that have arrived since;
with `Pace(interval=...)` the job runs continuously. If `as_of` is None, wall-clock time is used.
"""

from taskloom.streaming.lifecycle import (
    stream_create_tasks,
    stream_enqueue,
    stream_release_due_tasks,
    stream_soft_delete,
)
from taskloom.streaming.monitors import (
    stream_api_calls,
    stream_missed_starts,
    stream_polling_sessions,
    stream_request_rates,
)
from taskloom.streaming.replicas import stream_audit_replica, stream_state_counts
from taskloom.streaming.serving import stream_serve_requests
from taskloom.streaming.snapshots import stream_refresh_snapshot

__all__ = [
    "stream_api_calls",
    "stream_audit_replica",
    "stream_create_tasks",
    "stream_enqueue",
    "stream_missed_starts",
    "stream_polling_sessions",
    "stream_refresh_snapshot",
    "stream_release_due_tasks",
    "stream_request_rates",
    "stream_serve_requests",
    "stream_soft_delete",
    "stream_state_counts",
]
