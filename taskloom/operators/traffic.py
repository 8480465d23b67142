"""API traffic analysis: retries, polling, call rates and endpoint health."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.domain import TASK_ID
from taskloom.functions.times import floor_div, micros_between
from taskloom.functions.values import is_true, union_with_label
from taskloom.operators.ordering import (
    OrderedGroups,
    last_before,
    row_position,
    lag_struct,
)
from taskloom.operators.percentiles import nearest_rank_percentile, rank_histogram
from taskloom.schemas import CALL_SCHEMA

CALL_KINDS = ("create", "get", "delete", "list")


def union_calls(creates: DataFrame, by_id: DataFrame, lists: DataFrame) -> DataFrame:
    """Union the three request tables and add each call's `kind`. Unknown methods are dropped."""
    method = F.col("http_method")
    # Unlike lower(), this expression is non-nullable, so the streaming state key schema stays the
    # same regardless of which tables contribute rows to a batch.
    kind = F.when(method == "GET", "get").otherwise("delete")
    supported_calls = by_id.where(method.isin("GET", "DELETE")).withColumn("kind", kind)
    other_calls = union_with_label({"create": creates, "list": lists}, "kind")
    return other_calls.unionByName(supported_calls, allowMissingColumns=True)


def compute_call_rates(
    calls: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Count each tenant's calls by kind over sliding windows. Supports streaming input."""
    counts = {f"n_{kind}": F.count_if(F.col("kind") == kind) for kind in CALL_KINDS}
    return (
        calls.groupBy(
            "tenant", F.window("received_at", window_duration, slide_duration)
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select("tenant", F.col("window.start").alias("period_start"), *counts)
    )


def find_retried_submissions(requests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find create calls that repeat a request id and body within `max_gap` of the previous call.

    Consecutive retries form a chain, and each is linked to the chain's original call. Bodies can
    be large, so they are compared by SHA-256 digest and never shuffled.
    """
    eligible = requests.where((F.col("request_id") != "") & F.col("body").isNotNull())
    calls = eligible.select(
        *CALL_SCHEMA.names, "request_id", F.unhex(F.sha2("body", 256)).alias("digest")
    )
    submissions = OrderedGroups.of_result(
        calls.distinct(),
        ["tenant", "request_id", "digest"],
        ["received_at", "request_key"],
        source=requests,
    )
    is_retry = is_true(F.col("received_at") <= F.col("prior.received_at") + max_gap)
    chain_start = F.when(~is_retry, F.struct("request_key", "received_at", "call_no"))
    numbered = submissions.scan(call_no=row_position(), prior=lag_struct("received_at"))
    with_original = numbered.scan(original=last_before(chain_start)).rows
    return with_original.where(is_retry).select(
        "request_key",
        "tenant",
        "request_id",
        F.col("original.request_key").alias("original_key"),
        (F.col("call_no") - F.col("original.call_no")).alias("retry_no"),
        micros_between("original.received_at", "received_at").alias("delay_us"),
    )


def aggregate_polling_bursts(lookups: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate lookups into one interval per task and time bucket of length `max_gap`.

    A bucket is too short to contain a session boundary. The number of intervals per task is
    bounded by the time range, regardless of polling frequency.
    """
    bucket = floor_div(
        F.unix_micros("received_at"), max_gap // timedelta(microseconds=1)
    )
    return (
        lookups.groupBy(*TASK_ID, bucket.alias("stretch"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n_lookups"),
        )
        .drop("stretch")
    )


def merge_sessions(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each task's intervals (bursts or earlier sessions) that are at most `max_gap` apart."""
    task_window = Window.partitionBy(TASK_ID).orderBy("first_at")
    session_expiry = (
        F.max("last_at").over(task_window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    return (
        intervals.withColumn("is_first", ~is_true(F.col("first_at") <= session_expiry))
        .withColumn("session", F.count_if("is_first").over(task_window))
        .groupBy(*TASK_ID, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_lookups").alias("n_lookups"),
        )
        .drop("session")
    )


def classify_endpoint(method: Column, uri: Column) -> Column:
    """Map a call's method and URI to its route: create, list, health, get, delete or other."""
    path = F.substring_index(uri, "?", 1)
    is_task_path = path.rlike(r"\A/task/[^/]+\z") & ~path.isin(
        "/task/create", "/task/list"
    )
    return (
        F.when((method == "POST") & (path == "/task/create"), "create")
        .when((method == "GET") & (path == "/task/list"), "list")
        .when((method == "GET") & (path == "/health"), "health")
        .when(method.isin("GET", "DELETE") & is_task_path, F.lower(method))
        .otherwise("other")
    )


def get_response_lines(log: DataFrame) -> DataFrame:
    """Return the deduplicated response lines of the service log."""
    return log.where(F.col("message") == "response").distinct()


def endpoint_health(log: DataFrame) -> DataFrame:
    """Compute call counts, error counts and exact latency percentiles per day and endpoint."""
    status = F.col("http_status")
    count_conditions = {
        "n_calls": F.lit(True),
        "n_client_errors": status.between(400, 499),
        "n_server_errors": status.between(500, 599),
    }
    histogram = (
        get_response_lines(log)
        .groupBy(
            F.to_date("logged_at").alias("log_date"),
            classify_endpoint(F.col("http_method"), F.col("uri")).alias("endpoint"),
            "latency_ms",
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    ranked = rank_histogram(
        histogram, ["log_date", "endpoint"], "latency_ms", "n_calls", source=log
    )
    return ranked.groupBy("log_date", "endpoint").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        *(
            nearest_rank_percentile("latency_ms", percent).alias(f"p{percent}_ms")
            for percent in (50, 99)
        ),
    )


def assemble_calls(log_lines: DataFrame) -> DataFrame:
    """Aggregate deduplicated log lines into one record per call. Supports streaming input.

    `outcome` is `complete`, or `no_request` or `no_response` if that log line is missing.
    """
    is_request = F.col("message") == "request"
    is_response = F.col("message") == "response"
    by_call = log_lines.where(F.col("int_id").isNotNull()).groupBy("tenant", "int_id")
    records = by_call.agg(
        F.min(F.when(is_request, F.col("logged_at"))).alias("requested_at"),
        F.min(F.when(is_response, F.col("logged_at"))).alias("responded_at"),
        F.min("http_method").alias("http_method"),
        F.min("uri").alias("uri"),
        F.max(F.when(is_response, F.col("http_status"))).alias("http_status"),
        F.max(F.when(is_response, F.col("latency_ms"))).alias("latency_ms"),
        F.count_if(F.col("log_level") == "ERROR").alias("n_errors"),
    )
    has_request = F.col("requested_at").isNotNull()
    has_response = F.col("responded_at").isNotNull()
    outcome = (
        F.when(has_request & has_response, "complete")
        .when(has_request, "no_response")
        .otherwise("no_request")
    )
    return records.where(has_request | has_response).select(
        "tenant",
        "int_id",
        outcome.alias("outcome"),
        *records.drop("tenant", "int_id").columns,
    )
