"""Migrate tasks from the legacy schema, which stored every state, to the current schema."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.domain import RUN_RESULTS, TERMINAL_STATES
from taskloom.functions.times import timestamp_literal
from taskloom.functions.values import map_value
from taskloom.operators.constraints import check_rows, legacy_rules, violating_rows
from taskloom.schemas import TASK_SCHEMA


def recode_column(
    df: DataFrame,
    column: str,
    allowed_values: Collection[str],
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast a column to string, apply `mapping`, and add `is_valid` based on `allowed_values`.

    No rows are dropped, and values are not trimmed or case-folded. Nulls are valid.
    """
    string_value = F.col(column).cast("string")
    recoded = df.withColumn(
        column, F.coalesce(map_value(string_value, mapping or {}), string_value)
    )
    return recoded.withColumn(
        "is_valid", F.col(column).isNull() | F.col(column).isin(*allowed_values)
    )


def migrate_legacy(
    legacy_tasks: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return legacy tasks converted to the current schema, and rejected rows with `violations`.

    Non-terminal states are set to null, since they are now derived from the queue. The legacy
    schema did not record when a task failed or completed, so `inactive_since` defaults to `as_of`
    for those tasks. `not_before_check` is skipped because these tasks were already accepted.
    """
    rules = {
        name: rule
        for name, rule in legacy_rules().items()
        if name != "not_before_check"
    }
    valid_tasks = check_rows(legacy_tasks, rules).where(F.size("violations") == 0)
    state = F.col("state")
    migrated = valid_tasks.withColumns(
        {
            "state": F.when(state.isin(*TERMINAL_STATES), state),
            "inactive_since": F.coalesce(
                "deleted_at", F.when(state.isin(*RUN_RESULTS), timestamp_literal(as_of))
            ),
        }
    )
    return migrated.select(TASK_SCHEMA.names), violating_rows(legacy_tasks, rules)
