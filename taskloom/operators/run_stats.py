"""Run statistics: retries, concurrency, start delays and failure streaks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.domain import RUN_RESULTS, TASK_ID
from taskloom.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from taskloom.operators.joins import join_lookup
from taskloom.operators.ordering import (
    OrderedGroups,
    lead_struct,
    row_position,
    lag_struct,
    sum_before,
)
from taskloom.operators.percentiles import nearest_rank_percentile, rank_histogram
from taskloom.operators.run_checks import group_runs_by_task, with_task_columns


def retry_outcomes(runs: DataFrame, tasks: DataFrame, max_attempt: int) -> DataFrame:
    """Compute success rate and mean wait time by task type and attempt number.

    Attempts beyond `max_attempt` are counted under `max_attempt`.
    """
    attempts = (
        group_runs_by_task(runs)
        .scan(number=row_position(), prior=lag_struct("finished_at"))
        .rows
    )
    wait_times = attempts.withColumn(
        "wait_us", micros_between("prior.finished_at", "started_at")
    )
    n_done, n_failed = (
        F.count_if(F.col("state") == state) for state in ("done", "failed")
    )
    return (
        with_task_columns(wait_times, tasks, "typ")
        .groupBy(
            F.coalesce("task_typ", F.lit("unknown")).alias("typ"),
            F.least("number", F.lit(max_attempt)).cast("int").alias("attempt"),
        )
        .agg(
            F.count("*").alias("n_runs"),
            n_done.alias("n_done"),
            n_failed.alias("n_failed"),
            F.try_divide(n_done, n_done + n_failed).alias("success_rate"),
            (F.avg("wait_us") / MICROS_PER_SECOND).alias("mean_wait_seconds"),
        )
    )


def peak_concurrency(runs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute peak concurrent runs, when the peak first occurred, and busy time per tenant and day.

    A sweep line over start (+1) and end (-1) events yields intervals of constant concurrency. A
    tenant's intervals do not overlap, so splitting them at midnight adds at most one row per day,
    regardless of run duration.
    """
    clipped_start = F.greatest("started_at", timestamp_literal(first_day))
    clipped_end = F.least(
        "finished_at", timestamp_literal(last_day + timedelta(days=1))
    )
    deltas = F.array(
        F.struct(clipped_start.alias("since"), F.lit(1).alias("step")),
        F.struct(clipped_end.alias("since"), F.lit(-1).alias("step")),
    )
    events = runs.where(clipped_start < clipped_end).select(
        "tenant", "id", F.inline(deltas)
    )
    groups = OrderedGroups.of(events, ["tenant"], ["since", "id", "step"])
    intervals = groups.scan(
        before=sum_before("step"), successor=lead_struct("since")
    ).rows.select(
        "tenant",
        "since",
        F.col("successor.since").alias("until"),
        (F.col("before") + F.col("step")).alias("load"),
    )
    busy_intervals = intervals.where(
        (F.col("load") > 0) & (F.col("until") > F.col("since"))
    )

    days = F.sequence(
        F.to_date("since"), F.to_date(F.col("until") - timedelta(microseconds=1))
    )
    start = F.greatest("since", F.col("run_date").cast("timestamp"))
    end = F.least("until", F.date_add("run_date", 1).cast("timestamp"))
    return (
        busy_intervals.withColumn("run_date", F.explode(days))
        .groupBy("tenant", "run_date")
        .agg(
            F.max("load").alias("peak_runs"),
            F.min_by(start, F.struct(-F.col("load"), start)).alias("peak_at"),
            F.sum(micros_between(start, end)).alias("busy_us"),
        )
    )


def compute_start_delay_percentiles(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from due time to first run, per tenant and type."""
    by_task = runs.groupBy("tenant", F.col("task").alias("id"))
    first_runs = by_task.agg(F.min("started_at").alias("first_start"))
    delay = micros_between(F.greatest("created_at", "not_before"), "first_start")
    histogram = (
        join_lookup(tasks, first_runs, TASK_ID)
        .groupBy("tenant", "typ", delay.alias("delay"))
        .agg(F.count("*").alias("n_tasks"))
    )
    ranked = rank_histogram(
        histogram, ["tenant", "typ"], "delay", "n_tasks", source=tasks
    )
    return ranked.groupBy("tenant", "typ").agg(
        F.sum("n_tasks").alias("n_tasks"),
        F.max("n_values").alias("n_started"),
        *(
            nearest_rank_percentile("delay", percent).alias(f"p{percent}_us")
            for percent in (50, 95, 99)
        ),
        F.max("delay").alias("max_us"),
    )


def failure_streaks(runs: DataFrame, min_runs: int) -> DataFrame:
    """Return each tenant's streaks of at least `min_runs` consecutive failed runs.

    This is a gaps-and-islands query: the failures in a streak and the success that ends it have
    the same number of preceding successes, so that count serves as the grouping key.
    """
    finished_runs = runs.where(
        F.col("finished_at").isNotNull() & F.col("state").isin(*RUN_RESULTS)
    )
    has_failed = F.col("state") == "failed"
    failed_at = F.when(has_failed, F.col("finished_at"))
    ordered_runs = OrderedGroups.of(
        finished_runs, ["tenant"], ["finished_at", "started_at", "id"]
    )
    streaks = (
        ordered_runs.scan(n_successes=sum_before((~has_failed).cast("int")))
        .rows.groupBy("tenant", "n_successes")
        .agg(
            F.count(failed_at).alias("n_runs"),
            F.count_distinct(F.when(has_failed, F.col("task"))).alias("n_tasks"),
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.max(F.when(~has_failed, F.col("finished_at"))).alias("recovered_at"),
        )
        .where(F.col("n_runs") >= min_runs)
    )
    ordered_streaks = OrderedGroups.of_result(
        streaks, ["tenant"], ["n_successes"], source=runs
    )
    return ordered_streaks.scan(streak_no=row_position()).rows.select(
        "tenant", "streak_no", *streaks.drop("tenant", "n_successes").columns
    )
