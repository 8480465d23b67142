"""Jobs that validate and analyze task runs (worker execution attempts)."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from taskloom.defaults import EXPORT_TIME, FIRST_REPORT_DAY, LAST_REPORT_DAY
from taskloom.domain import TASK_KEY
from taskloom.operators import run_checks, run_stats, sketches
from taskloom.operators.joins import add_exists_flag
from taskloom.plans.task_changes import update_tasks
from taskloom.scratch import materialize
from taskloom.sources.inputs import Inputs
from taskloom.sources.store import Store
from taskloom.sources.tables import RUNS, TASKS


def run_once_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs that started while their task was already running or after it had succeeded.

    All earlier runs of the task are considered. A retry after a failed run has finished is valid.
    """
    return run_checks.find_redundant_runs(Inputs(spark, data_dir).read("job_runs"))


def untimely_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started before their task was due or after it was deleted, and by how much."""
    inputs = Inputs(spark, data_dir)
    return run_checks.untimely_runs(inputs.read("job_runs"), inputs.read("tasks"))


def settle_finished_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    grace: timedelta = timedelta(hours=1),
    logged_at: datetime | None = None,
) -> DataFrame:
    """Set the terminal state of tasks that are still stored as live after their last run finished.

    `grace` gives the worker time to record the result itself or to retry. Changes are logged at
    `logged_at`, which defaults to `as_of`. Returns the updated task table, with `is_settled`
    flagging the changed rows.
    """
    store = Store(spark, data_dir, out_dir)
    tasks, runs = store.read(TASKS), store.read(RUNS)
    settled = materialize(
        run_checks.find_live_tasks_with_finished_runs(
            tasks, runs, finished_by=as_of - grace
        )
    )
    update_tasks(store, settled, logged_at or as_of, "settle_finished_tasks")
    store.publish()
    return add_exists_flag(store.read(TASKS), settled, TASK_KEY, "is_settled")


def stuck_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORT_TIME,
    timeout: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Report tasks that appear to have been abandoned by their worker.

    A task is reported if the queue's running flag is inconsistent with its open runs, or if they
    are consistent but the latest open run is older than `timeout`.
    """
    inputs = Inputs(spark, data_dir)
    queue = inputs.read("task_queue")
    runs = inputs.read("job_runs")
    return run_checks.stuck_runs(queue, runs, overdue_before=as_of - timeout)


def retry_outcomes(
    spark: SparkSession, data_dir: str, *, last_attempt: int = 5
) -> DataFrame:
    """Measure retry effectiveness: success rate and mean wait by task type and attempt number.

    Attempt numbers are capped at `last_attempt`. Runs with no matching task get type `unknown`.
    """
    inputs = Inputs(spark, data_dir)
    return run_stats.retry_outcomes(
        inputs.read("job_runs"), inputs.read("tasks"), last_attempt
    )


def peak_concurrency(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Compute each tenant's daily peak of concurrent runs, i.e. the number of workers it needed.

    Also returns when the peak was first reached and the total busy time for the day.
    """
    return run_stats.peak_concurrency(
        Inputs(spark, data_dir).read("job_runs"), first_day, last_day
    )


def start_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of task start delay per tenant and type.

    Delay is measured from a task's due time to its first run, and is negative for an early start.
    """
    inputs = Inputs(spark, data_dir)
    return run_stats.compute_start_delay_percentiles(
        inputs.read("tasks"), inputs.read("job_runs")
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, *, min_runs: int = 5
) -> DataFrame:
    """Detect outages as `min_runs` or more consecutive failures across all of a tenant's runs.

    Returns each streak's time range, run and task counts, and the time of the next success.
    """
    return run_stats.failure_streaks(Inputs(spark, data_dir).read("job_runs"), min_runs)


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 run duration per tenant and month.

    Each value is an observed duration, with a rank error of at most 0.1%.
    """
    return sketches.estimate_duration_quantiles(
        Inputs(spark, data_dir).read("job_runs")
    )
