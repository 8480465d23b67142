"""Counts and trends over the task table.

Each report first aggregates by tenant, type or calendar period. Window functions then run over
those aggregates, whose row count does not grow with the number of tasks.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskloom.domain import TASK_ID, TASK_TYPES
from taskloom.functions.ids import id_millis
from taskloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    timestamp_literal,
    micros_between,
    month_start,
)
from taskloom.operators.joins import join_lookup, add_exists_flag

_SYNC_TOLERANCE_MS = 1000
_DAY_MS = 86_400_000


def state_counts(states: DataFrame) -> DataFrame:
    """Count tasks by tenant, type and state, with all subtotals (where null means "all").

    Counts are pre-aggregated because a cube over the raw tasks would expand each row 8 times.
    """
    dimensions = ["tenant", "typ", "state"]
    base_counts = states.groupBy(dimensions).agg(
        F.count("*").alias("n_tasks"), F.min("created_at").alias("created_at")
    )
    return base_counts.cube(*dimensions).agg(
        F.sum("n_tasks").alias("n_tasks"),
        F.min("created_at").alias("oldest_created_at"),
    )


def daily_backlog(tasks: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count opened, closed and open tasks per tenant and day, including days with no activity."""
    closed_at = F.when(
        F.col("inactive_since").isNotNull(), F.greatest("inactive_since", "created_at")
    )
    events = tasks.select("tenant", F.posexplode(F.array("created_at", closed_at)))
    # Clamp earlier events to the day before the report starts to form the opening balance.
    baseline_day = F.lit(first_day - timedelta(days=1))
    daily_counts = (
        events.where(F.col("col").isNotNull())
        .groupBy(
            "tenant", F.greatest(F.to_date("col"), baseline_day).alias("backlog_date")
        )
        .agg(
            F.count_if(F.col("pos") == 0).alias("n_opened"),
            F.count_if(F.col("pos") == 1).alias("n_closed"),
        )
    )
    days = F.explode(F.sequence(baseline_day, F.lit(last_day)))
    date_spine = tasks.select("tenant").distinct().withColumn("backlog_date", days)
    running_window = Window.partitionBy("tenant").orderBy("backlog_date")
    return (
        date_spine.join(daily_counts, ["tenant", "backlog_date"], "left")
        .fillna(0)
        .withColumn(
            "n_open", F.sum(F.col("n_opened") - F.col("n_closed")).over(running_window)
        )
        .where(F.col("backlog_date") > baseline_day)
    )


def upcoming_releases(deferred: DataFrame) -> DataFrame:
    """Count the deferred tasks that become due per tenant and hour, and those still deferred."""
    hourly = deferred.groupBy(
        "tenant", F.date_trunc("hour", "not_before").alias("hour_start")
    ).agg(
        F.count("*").alias("n_released"),
        *(F.count_if(F.col("typ") == typ).alias(f"n_{typ}") for typ in TASK_TYPES),
    )
    reverse_window = Window.partitionBy("tenant").orderBy(F.desc("hour_start"))
    n_remaining = F.sum("n_released").over(reverse_window) - F.col("n_released")
    return hourly.withColumn("n_still_deferred", n_remaining)


def lifecycle_funnel(tasks: DataFrame, queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Count admitted, started and ended tasks per tenant and creation week."""
    admissions = queue.select("tenant", F.col("task_id").alias("id"), "queued_at")
    starts = runs.select(
        "tenant", F.col("task").alias("id"), F.lit(True).alias("is_run")
    )
    progress = (
        admissions.unionByName(starts, allowMissingColumns=True)
        .groupBy(TASK_ID)
        .agg(
            F.min("queued_at").alias("queued_at"), F.bool_or("is_run").alias("has_run")
        )
    )
    state = F.col("state")
    has_run = F.col("has_run").isNotNull()
    mean_admission_us = F.avg(micros_between("created_at", "queued_at"))
    week_start = F.trunc(F.to_date("created_at"), "week").alias("week_start")
    return (
        join_lookup(tasks, progress, TASK_ID)
        .groupBy("tenant", week_start)
        .agg(
            F.count("*").alias("n_tasks"),
            F.count_if(has_run | F.col("queued_at").isNotNull()).alias("n_admitted"),
            F.count_if(has_run).alias("n_started"),
            *(
                F.count_if(state == name).alias(f"n_{name}")
                for name in ("done", "failed", "deleted")
            ),
            F.count_if((state == "deleted") & ~has_run).alias("n_deleted_unstarted"),
            (mean_admission_us / MICROS_PER_SECOND).alias("mean_admission_seconds"),
        )
    )


def compute_monthly_usage(
    tasks: DataFrame, runs: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Aggregate tasks, runs and worker time per tenant and month.

    Includes the tenant's share of worker time and its month-over-month change in task count.
    """
    task_rows = tasks.select("tenant", month_start("created_at").alias("month_start"))
    # Sum as a decimal because a large tenant's total microseconds overflow 64 bits.
    duration = micros_between("started_at", "finished_at")
    run_us = F.greatest(duration, F.lit(0)).cast("decimal(20, 0)")
    run_rows = runs.select(
        "tenant", month_start("started_at").alias("month_start"), run_us.alias("run_us")
    )
    run_seconds = (
        F.coalesce(F.sum("run_us").cast("double"), F.lit(0.0)) / MICROS_PER_SECOND
    )
    usage = (
        task_rows.unionByName(run_rows, allowMissingColumns=True)
        .groupBy("tenant", "month_start")
        .agg(
            F.count_if(F.col("run_us").isNull()).alias("n_tasks"),
            F.count("run_us").alias("n_runs"),
            run_seconds.alias("run_seconds"),
        )
    )
    month_total = F.sum("run_seconds").over(Window.partitionBy("month_start"))
    tenant_window = Window.partitionBy("tenant").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(tenant_window) == F.add_months(
        "month_start", -1
    )
    prev_month_tasks = F.when(
        is_consecutive, F.lag("n_tasks").over(tenant_window)
    ).otherwise(0)
    usage_metrics = usage.withColumns(
        {
            "run_share": F.try_divide("run_seconds", month_total),
            "task_change": F.col("n_tasks") - prev_month_tasks,
        }
    )
    return add_exists_flag(usage_metrics, tenants, ["tenant"], "is_registered")


def completion_curve(tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of tasks still open, by type and age in hours.

    Tasks that have not ended by `as_of` are right-censored at that time.
    """
    now = timestamp_literal(as_of)
    age_us = F.greatest(
        micros_between("created_at", F.least("inactive_since", now)), F.lit(0)
    )
    by_age = (
        tasks.where(F.col("created_at") <= now)
        .groupBy("typ", floor_div(age_us, MICROS_PER_HOUR).alias("age_hours"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("inactive_since") <= now).alias("n_ended"),
        )
    )
    type_window = Window.partitionBy("typ")
    n_at_risk = F.sum("n").over(type_window.orderBy(F.desc("age_hours")))
    survival_rate = 1 - F.col("n_ended") / F.col("n_at_risk")
    return (
        by_age.select("typ", "age_hours", n_at_risk.alias("n_at_risk"), "n_ended")
        .where(F.col("n_ended") > 0)
        .withColumn(
            "share_open",
            F.product(survival_rate).over(type_window.orderBy("age_hours")),
        )
    )


def id_clock_skew(tasks: DataFrame) -> DataFrame:
    """Summarize, per tenant, the skew between the timestamps embedded in ids and `created_at`.

    Skew of up to a second is `in_sync`, and up to a day is `drifted`. Everything else, including
    random ids, is `unrelated`.
    """
    timestamps = tasks.select(
        "tenant",
        id_millis(F.col("id")).alias("id_ms"),
        F.unix_millis("created_at").alias("own_ms"),
    )
    skew = F.col("id_ms") - F.col("own_ms")
    skew_class = (
        F.when(F.abs(skew) <= _SYNC_TOLERANCE_MS, "in_sync")
        .when(F.abs(skew) <= _DAY_MS, "drifted")
        .otherwise("unrelated")
    )
    is_different_day = floor_div(F.col("id_ms"), _DAY_MS) != floor_div(
        F.col("own_ms"), _DAY_MS
    )
    is_related = F.col("skew_class") != "unrelated"
    return (
        timestamps.withColumn("skew_class", skew_class)
        .groupBy("tenant", "skew_class")
        .agg(
            F.count("*").alias("n_tasks"),
            F.when(is_related, F.min(skew)).alias("min_skew_ms"),
            F.when(is_related, F.max(skew)).alias("max_skew_ms"),
            F.when(is_related, F.count_if(is_different_day)).alias("n_other_day"),
        )
    )
