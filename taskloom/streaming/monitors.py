"""Streaming jobs that monitor missed starts, request rates, polling sessions and API calls."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.domain import QUEUE_KEY, QUEUED_ID, RUN_TASK_KEY, TASK_ID, TASK_KEY
from taskloom.functions.json_text import json_object
from taskloom.functions.values import union_with_label
from taskloom.operators import run_checks, traffic
from taskloom.operators.changes import diff_rows
from taskloom.operators.fetching import filter_valid_id_calls
from taskloom.schemas import BIGINT, CALL_SCHEMA, TEXT, TIME, schema
from taskloom.scratch import materialize
from taskloom.sources.layout import (
    BY_TENANT,
    Table,
    partition_by_day,
    partition_by_id_prefix,
)
from taskloom.sources.store import Store
from taskloom.sources.tables import TASKS
from taskloom.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

_RUN_START_SCHEMA = schema(tenant=TEXT, task=TEXT, started_at=TIME)
_DEADLINE_SCHEMA = schema(
    tenant=TEXT, task_id=TEXT, task_created_at=TIME, queued_at=TIME, deadline=TIME
)

RUN_STARTS = Table(
    "run_starts",
    _RUN_START_SCHEMA,
    _RUN_START_SCHEMA.names,
    partition_by_id_prefix("task"),
)
OPEN_DEADLINES = Table(
    "open_deadlines", _DEADLINE_SCHEMA, QUEUE_KEY, partition_by_day("deadline")
)
ALERTS = Table(
    "missed_starts", _DEADLINE_SCHEMA, QUEUE_KEY, partition_by_id_prefix("task_id")
)
SESSIONS = Table(
    "polling_sessions",
    schema(tenant=TEXT, id=TEXT, first_at=TIME, last_at=TIME, n_lookups=BIGINT),
    [*TASK_ID, "first_at"],
    partition_by_id_prefix("id"),
)


def stream_missed_starts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    grace: timedelta = timedelta(minutes=15),
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on queued tasks that have not started within `grace` of becoming due.

    Deadlines are buffered in a separate table and evaluated in the first batch after they pass.
    Returns the alerts table, which contains only active alerts: a late-arriving run retracts its
    alert, and a task that ended before its deadline does not raise one.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("missed_starts", store, pace)

    def process_batch(batch_df: DataFrame) -> None:
        queue = batch_df.where(F.col("table_name") == "queue")
        run_starts = batch_df.where(F.col("table_name") == "runs").withColumnRenamed(
            "task_id", "task"
        )
        store.append(RUN_STARTS, run_starts)

        deadlines = queue.withColumn(
            "deadline", F.greatest("not_before", "queued_at") + grace
        )
        expired = runner.hold_back(OPEN_DEADLINES, deadlines, runner.clock(as_of))
        tasks = store.read_matching(
            TASKS, expired.select(QUEUE_KEY).toDF(*TASK_KEY), TASK_KEY
        )
        new_deadlines = run_checks.filter_applicable_deadlines(expired, tasks)
        existing_alerts = store.read_matching(ALERTS, batch_df, QUEUED_ID)
        # Insert an alert for each new unmet deadline, and delete existing alerts that are now met.
        candidates = materialize(
            union_with_label({"I": new_deadlines, "D": existing_alerts}, "operation")
        )
        runs = store.read_matching(
            RUN_STARTS, candidates.select(QUEUED_ID).toDF(*RUN_TASK_KEY), RUN_TASK_KEY
        )
        evaluated = run_checks.with_deadline_met(candidates, runs)
        store.merge(
            ALERTS, evaluated.where(F.col("is_met") == (F.col("operation") == "D"))
        )

    queue = runner.read("task_queue").select(*QUEUE_KEY, "not_before", "queued_at")
    runs = runner.read("job_runs").select(
        "tenant", F.col("task").alias("task_id"), "started_at"
    )
    runner.run(union_with_label({"queue": queue, "runs": runs}), process_batch)
    return store.read(ALERTS).drop("queued_at")


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str = "1 hour",
    slide: str = "15 minutes",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count each tenant's calls of all four kinds over sliding windows, and return the counts."""
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("request_rates", store, pace)
    calls = traffic.union_calls(
        *map(runner.read, ("create_requests", "id_requests", "list_requests"))
    )
    calls = calls.select("kind", *CALL_SCHEMA.names)
    unique_calls = calls.dropDuplicates(["kind", "request_key"])
    rates = traffic.compute_call_rates(unique_calls, period, slide)
    table = Table(
        "request_rates",
        rates.schema,
        ["tenant", "period_start"],
        partition_by_day("period_start"),
    )
    runner.run(rates, partial(store.upsert, table), "update")
    return store.read(table)


def stream_polling_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_gap: timedelta = timedelta(minutes=30),
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize fetch calls per task, recording each session's time range and call count.

    A gap longer than `max_gap` ends a session. Each batch is merged with the stored sessions for
    its tasks, so an arbitrarily late call can extend a session or merge two sessions.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("polling_sessions", store, pace)

    def process_batch(lookups: DataFrame) -> None:
        existing_sessions = store.read_matching(SESSIONS, lookups, TASK_ID)
        intervals = existing_sessions.unionByName(
            traffic.aggregate_polling_bursts(lookups, max_gap)
        )
        merged_sessions = traffic.merge_sessions(intervals, max_gap)
        store.merge(
            SESSIONS, diff_rows(existing_sessions, merged_sessions, SESSIONS.key)
        )

    calls = filter_valid_id_calls(runner.read("id_requests"), "GET")
    runner.run(calls.dropDuplicates(["request_key"]), process_batch)
    return store.read(SESSIONS)


def stream_api_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match request and response lines in the service log, and return one record per call.

    A record is stored as soon as either line arrives and updated when the other does, so missing
    lines appear as `no_request` or `no_response`.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner("api_calls", store, pace)
    lines = runner.read("service_log")
    # Log lines have no key and can be long, so deduplicate on a hash to keep the state small.
    digest = F.unhex(F.sha2(json_object(*lines.columns), 256))
    unique_lines = lines.withColumn("digest", digest).dropDuplicates(["digest"])
    records = traffic.assemble_calls(unique_lines)
    table = Table("api_calls", records.schema, ["tenant", "int_id"], BY_TENANT)
    runner.run(records, partial(store.upsert, table), "update")
    return store.read(table)
