"""Reports on tenant tasks and API traffic."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME, FIRST_REPORT_DAY, LAST_REPORT_DAY
from taskloom.functions.times import timestamp_literal
from taskloom.operators import sketches, task_stats, traffic
from taskloom.operators.fetching import filter_valid_id_calls
from taskloom.operators.states import derive_current_states
from taskloom.sources.inputs import Inputs


def state_counts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Build a cube of task counts by tenant, type and state for dashboards.

    A null in a dimension column marks the total across all of its values.
    """
    inputs = Inputs(spark, data_dir)
    states = derive_current_states(
        inputs.read("tasks"), inputs.read("task_queue"), as_of
    )
    return task_stats.state_counts(states)


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Compute each tenant's daily backlog: tasks opened, tasks closed and the running balance.

    Days without activity are included, so that the series has no gaps.
    """
    return task_stats.daily_backlog(
        Inputs(spark, data_dir).read("tasks"), first_day, last_day
    )


def upcoming_releases(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count deferred tasks by the hour in which they become due, to preview scheduled load.

    Returns one row per tenant and hour, with counts by type and the number still deferred after
    that hour.
    """
    inputs = Inputs(spark, data_dir)
    is_postponed = F.col("state").isNull() & (
        F.col("not_before") > timestamp_literal(as_of)
    )
    postponed = inputs.read("tasks").where(is_postponed)
    states = derive_current_states(postponed, inputs.read("task_queue"), as_of)
    return task_stats.upcoming_releases(states.where(F.col("state") == "deferred"))


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lifecycle funnel per tenant and weekly cohort, to show where tasks get stuck.

    The steps are admitted, started and each terminal state. Includes the mean wait for admission.
    """
    inputs = Inputs(spark, data_dir)
    return task_stats.lifecycle_funnel(
        *map(inputs.read, ("tasks", "task_queue", "job_runs"))
    )


def tenant_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's monthly usage: tasks, runs, worker seconds and share of worker time.

    Each run is attributed entirely to the month in which it started.
    """
    inputs = Inputs(spark, data_dir)
    return task_stats.compute_monthly_usage(
        *map(inputs.read, ("tasks", "job_runs", "tenants"))
    )


def completion_curve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Estimate a survival curve per task type: the probability of still being open at each age.

    Open tasks are treated as right-censored, avoiding the bias of counting only finished tasks.
    """
    return task_stats.completion_curve(Inputs(spark, data_dir).read("tasks"), as_of)


def repeated_submissions(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Match retried create requests to their original request.

    The service treats every request as new, so each retry creates a duplicate task.
    """
    return traffic.find_retried_submissions(
        Inputs(spark, data_dir).read("create_requests"), max_gap
    )


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the service log by day and route: requests, 4xx and 5xx responses, and latency."""
    return traffic.endpoint_health(Inputs(spark, data_dir).read("service_log"))


def approx_distinct_polled_tasks(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Estimate the distinct tasks fetched per tenant over a rolling window of `days` days.

    Together with the exact fetch count, this indicates the size and benefit of a cache.
    """
    lookups = filter_valid_id_calls(
        Inputs(spark, data_dir).read("id_requests"), "GET"
    ).distinct()
    return sketches.estimate_distinct_polled_ids(lookups, days)


def approx_hot_tasks(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: tasks that each get at least `share` of all tenants' fetch requests."""
    lookups = filter_valid_id_calls(
        Inputs(spark, data_dir).read("id_requests"), "GET"
    ).distinct()
    return sketches.find_hot_tasks(lookups, share)
