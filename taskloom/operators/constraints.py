"""Table constraints, validated in bulk instead of row by row on insert."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.domain import (
    LEGACY_STATES,
    QUEUE_KEY,
    RUN_RESULTS,
    TASK_ID,
    TASK_KEY,
    TASK_TYPES,
    TERMINAL_STATES,
)
from taskloom.functions.times import plus_one_month
from taskloom.operators.joins import join_lookup, add_exists_flag

Rules = Mapping[str, Column]


def _not_null(*columns: str) -> dict[str, Column]:
    return {f"{name}_not_null": F.col(name).isNotNull() for name in columns}


def within_horizon(created_at: Column, not_before: Column) -> Column:
    """Check that `not_before` is at most one calendar month after `created_at`."""
    return not_before <= plus_one_month(created_at)


def task_rules() -> dict[str, Column]:
    return _not_null("id", "typ", "created_at") | {
        "typ_check": F.col("typ").isin(*TASK_TYPES),
        "state_check": F.col("state").isin(*TERMINAL_STATES),
        "not_before_check": within_horizon(F.col("created_at"), F.col("not_before")),
    }


def legacy_rules() -> dict[str, Column]:
    return (
        task_rules()
        | _not_null("state")
        | {"state_check": F.col("state").isin(*LEGACY_STATES)}
    )


def queue_rules() -> dict[str, Column]:
    columns = (
        "task_id",
        "task_created_at",
        "not_before",
        "queued_at",
        "is_running",
        "retries",
    )
    return _not_null(*columns) | {"retries_check": F.col("retries") >= 0}


def run_rules() -> dict[str, Column]:
    state_check = F.col("state").isin(*RUN_RESULTS)
    return _not_null("id", "task", "started_at") | {"state_check": state_check}


def check_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `violations`, the sorted names of failed rules. As in SQL CHECK, a null result passes."""
    violations = [F.when(~rules[name], name) for name in sorted(rules)]
    return df.withColumn("violations", F.array_compact(F.array(*violations)))


def violating_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Run `check_rows` on only the rows that violate a rule, so valid rows cost just a filter."""
    has_violation = F.lit(False)
    for rule in rules.values():
        has_violation |= ~rule
    return check_rows(df.where(has_violation), rules)


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as `n_rows`."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)
    )


def select_queue_key(tasks: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the task key, aliased to the queue's column names, plus `columns`."""
    key_cols = [
        F.col(name).alias(alias)
        for name, alias in zip(TASK_KEY, QUEUE_KEY, strict=True)
    ]
    return tasks.select(*key_cols, *columns)


def orphan_queue_rows(queue: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return queue rows with no matching task. `reason` is `time_mismatch` if the id exists."""
    orphans = queue.join(select_queue_key(tasks), QUEUE_KEY, "left_anti")
    task_ids = tasks.select(TASK_ID).distinct().toDF("tenant", "task_id")
    flagged = add_exists_flag(orphans, task_ids, task_ids.columns, "has_id")
    reason = F.when(F.col("has_id"), "time_mismatch").otherwise("no_task")
    return flagged.select(*queue.columns, reason.alias("reason"))


def orphan_runs(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return runs whose task id does not exist for their tenant."""
    task_ids = tasks.select(TASK_ID).distinct().toDF("tenant", "task")
    return join_lookup(runs, task_ids, task_ids.columns, "left_anti").withColumn(
        "reason", F.lit("no_task")
    )


def orphan_tasks(tasks: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return tasks whose tenant is not in the registry."""
    orphans = tasks.join(tenants.select("tenant"), "tenant", "left_anti")
    return orphans.withColumn("reason", F.lit("no_tenant"))
