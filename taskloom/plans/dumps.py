"""Jobs that bulk-load text dumps and enforce table constraints.

Each returns an outcome per line: rejected (with its violations), exists, repeated or inserted.
Inserted rows are appended to the target table and rejected lines are quarantined. Loads are
idempotent: reloading the same dump reports every valid line as already existing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.domain import QUEUE_KEY
from taskloom.operators.constraints import (
    Rules,
    select_queue_key,
    queue_rules,
    run_rules,
    task_rules,
)
from taskloom.operators.joins import add_exists_flag
from taskloom.operators.loading import classify_lines
from taskloom.plans.task_changes import insert_tasks
from taskloom.scratch import cached, materialize
from taskloom.sources.dumps import JOB_DUMP, QUEUE_DUMP, TASK_DUMP, decode_lines
from taskloom.sources.layout import Table
from taskloom.sources.store import Store
from taskloom.sources.tables import QUEUE, REJECTED_LINES, RUNS, TASKS


def load_task_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Bulk-load the dump's task lines that satisfy the task table's constraints."""
    store = Store(spark, data_dir, out_dir)
    decoded = decode_lines(store.inputs.read("dump_lines"), TASK_DUMP)
    return _load_dump_table(store, TASKS, decoded, task_rules(), as_of)


def load_queue_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-load the dump's queue lines, also enforcing the foreign key to the task table."""
    store = Store(spark, data_dir, out_dir)
    decoded = decode_lines(store.inputs.read("dump_lines"), QUEUE_DUMP)
    decoded = add_exists_flag(
        decoded, select_queue_key(store.read(TASKS)), QUEUE_KEY, "has_task"
    )
    has_null_task_key = F.col("task_id").isNull() | F.col("task_created_at").isNull()
    rules = queue_rules() | {"task_fk": has_null_task_key | F.col("has_task")}
    return _load_dump_table(store, QUEUE, decoded, rules)


def load_job_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-load the dump's job lines that satisfy the run table's constraints."""
    store = Store(spark, data_dir, out_dir)
    return _load_dump_table(
        store,
        RUNS,
        decode_lines(store.inputs.read("dump_lines"), JOB_DUMP),
        run_rules(),
    )


def _load_dump_table(
    store: Store,
    table: Table,
    decoded: DataFrame,
    rules: Rules,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    with cached(decoded):
        classified = materialize(
            classify_lines(decoded, rules, store.read(table), table.key)
        )
    inserted = classified.where(F.col("outcome") == "inserted")
    if table is TASKS:
        insert_tasks(store, inserted, as_of, "load_task_dump")
    else:
        store.append(table, inserted)
    store.insert_missing(
        REJECTED_LINES, classified.where(F.col("outcome") == "rejected")
    )
    store.publish()
    return classified.select("line_id", "outcome", "violations", *table.columns)
