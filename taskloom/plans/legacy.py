"""Jobs that migrate tasks from the legacy schema."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.defaults import EXPORT_TIME
from taskloom.domain import LEGACY_STATES, RETIRED_STATES, TASK_ID
from taskloom.functions.ids import time_prefix
from taskloom.operators.ingest import assign_ids
from taskloom.operators.migration import migrate_legacy, recode_column
from taskloom.operators.partitions import split_active_archive
from taskloom.sources.inputs import Inputs
from taskloom.sources.store import Store
from taskloom.sources.tables import MIGRATED_TASKS, REJECTED_LEGACY


def migrate_legacy_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Migrate legacy tasks, which store every state, to the schema that stores only terminal ones.

    Rows with an unknown type or state are quarantined with their rule violations. Returns the new
    table, which is partitioned by tenant and tier.
    """
    store = Store(spark, data_dir, out_dir)
    migrated, rejected = migrate_legacy(store.inputs.read("legacy_tasks"), as_of)
    store.replace(MIGRATED_TASKS, migrated)
    store.replace(REJECTED_LEGACY, rejected)
    store.publish()
    return split_active_archive(store.read(MIGRATED_TASKS), "inactive_since")


def rekey_legacy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map random legacy task ids to time-sortable ids, so that id order matches creation order."""
    legacy = Inputs(spark, data_dir).read("legacy_tasks")
    old_ids = legacy.select(
        "tenant",
        F.col("id").alias("old_id"),
        "created_at",
        time_prefix(F.col("created_at")).alias("time_prefix"),
    )
    return assign_ids(old_ids, "created_at", "old_id", name="new_id")


def recode_legacy_states(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "state",
    mapping: Mapping[str, str] = RETIRED_STATES,
    allowed: Collection[str] = LEGACY_STATES,
) -> DataFrame:
    """Remap the retired values of a legacy column, and flag values that are still not allowed."""
    legacy = Inputs(spark, data_dir).read("legacy_tasks")
    old_column = f"old_{column}"
    new_column = f"new_{column}"
    to_recode = legacy.select(
        *TASK_ID, F.col(column).alias(old_column), F.col(column).alias(new_column)
    )
    return recode_column(to_recode, new_column, allowed, mapping)
