"""Jobs that validate stored rows against integrity constraints."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.functions.times import timestamp_literal
from taskloom.functions.values import union_with_label
from taskloom.operators import constraints, task_stats
from taskloom.sources.inputs import Inputs
from taskloom.sources.store import Store
from taskloom.sources.tables import TASKS, TENANTS

# The id and timestamp columns that identify each table's rows in a finding.
_ROW_KEY_COLUMNS = {
    "tasks": ("id", "created_at"),
    "legacy_tasks": ("id", "created_at"),
    "task_queue": ("task_id", "task_created_at"),
    "job_runs": ("id", "started_at"),
}
_UNIQUE_ID_COLUMNS = {
    "tasks": "id",
    "task_queue": "task_id",
    "job_runs": "id",
    "create_requests": "request_key",
}


def _union_findings(
    dfs_by_table: dict[str, DataFrame], detail_column: str
) -> DataFrame:
    def select_findings(table: str, df: DataFrame) -> DataFrame:
        row_id, row_time = map(F.col, _ROW_KEY_COLUMNS[table])
        return df.select(
            "tenant",
            row_id.cast("string").alias("row_id"),
            row_time.alias("row_time"),
            detail_column,
        )

    return union_with_label(
        {table: select_findings(table, df) for table, df in dfs_by_table.items()}
    )


def validate_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the task, legacy, queue and run tables for constraint violations.

    Returns each invalid row's table, id and timestamp, with the names of the violated rules.
    """
    inputs = Inputs(spark, data_dir)
    rules = {
        "tasks": constraints.task_rules(),
        "legacy_tasks": constraints.legacy_rules(),
        "task_queue": constraints.queue_rules(),
        "job_runs": constraints.run_rules(),
    }
    violations = {
        name: constraints.violating_rows(inputs.read(name), rules[name])
        for name in rules
    }
    return _union_findings(violations, "violations")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids per tenant and table, with their row counts.

    The table keys include a timestamp and so allow duplicate ids, but joins and cursors assume
    that ids are unique.
    """
    inputs = Inputs(spark, data_dir)

    def find_duplicates(table: str, column: str) -> DataFrame:
        duplicates = constraints.check_unique(inputs.read(table), ["tenant", column])
        return duplicates.select(
            "tenant", F.col(column).cast("string").alias("key_value"), "n_rows"
        )

    return union_with_label(
        {
            table: find_duplicates(table, column)
            for table, column in _UNIQUE_ID_COLUMNS.items()
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows that reference a nonexistent task or tenant.

    For queue rows, `reason` distinguishes a missing task from a creation time mismatch.
    """
    inputs = Inputs(spark, data_dir)
    tasks = inputs.read("tasks")
    orphans = {
        "task_queue": constraints.orphan_queue_rows(inputs.read("task_queue"), tasks),
        "job_runs": constraints.orphan_runs(inputs.read("job_runs"), tasks),
        "tasks": constraints.orphan_tasks(tasks, inputs.read("tenants")),
    }
    return _union_findings(orphans, "reason")


def register_missing_tenants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Register any unregistered tenants that have tasks, and return the updated registry.

    Snapshots and admission cover only registered tenants, so other tenants' tasks never run.
    """
    store = Store(spark, data_dir, out_dir)
    task_tenants = store.read(TASKS).select("tenant").distinct()
    store.insert_missing(
        TENANTS, task_tenants.withColumn("created_at", timestamp_literal(as_of))
    )
    store.publish()
    return store.read(TENANTS)


def id_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-tenant skew between the timestamps embedded in task ids and `created_at`.

    Listings and admission assume that id order matches creation order; this report checks that.
    """
    return task_stats.id_clock_skew(Inputs(spark, data_dir).read("tasks"))
