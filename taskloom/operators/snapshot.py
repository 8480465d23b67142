"""The capped snapshot of task states used by list calls and admission."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.domain import SNAPSHOT_CAP, TASK_ID
from taskloom.functions.times import timestamp_literal
from taskloom.operators.changes import diff_rows
from taskloom.operators.constraints import check_unique
from taskloom.operators.joins import build_key_filter, add_exists_flag
from taskloom.operators.ordering import top_k
from taskloom.operators.states import (
    derive_current_states,
    filter_registered_tenants,
    derive_unique_states,
)
from taskloom.scratch import materialize


def cap_states(states: DataFrame, cap: int | None = SNAPSHOT_CAP) -> DataFrame:
    """Keep all `created` tasks (needed for admission) and each tenant's `cap` newest others."""
    if cap is None:
        return states
    is_created = F.col("state") == "created"
    newest = top_k(states.where(~is_created), ["tenant"], [F.desc("id")], cap)
    return states.where(is_created).unionByName(newest.drop("pos"))


def build_snapshot(
    tasks: DataFrame,
    queue: DataFrame,
    tenants: DataFrame,
    as_of: datetime,
    cap: int | None = SNAPSHOT_CAP,
) -> DataFrame:
    """Build the snapshot for all registered tenants.

    Tasks with duplicate ids are excluded because ids serve as pagination cursors.
    """
    return cap_states(
        derive_unique_states(filter_registered_tenants(tasks, tenants), queue, as_of),
        cap,
    )


def compute_snapshot_changes(
    previous: DataFrame,
    tasks: DataFrame,
    queue: DataFrame,
    tenants: DataFrame,
    as_of: datetime,
    cap: int | None = SNAPSHOT_CAP,
) -> DataFrame:
    """Return the changes needed to bring the `previous` snapshot up to date."""
    return diff_rows(
        previous, build_snapshot(tasks, queue, tenants, as_of, cap), TASK_ID
    )


def find_duplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Return all rows whose id is duplicated within their tenant.

    Duplicate ids are found first, so full rows are shuffled only when there are many of them.
    """
    return build_key_filter(check_unique(tasks, TASK_ID).dropna(), TASK_ID)(tasks)


def queue_as_of(queue: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the queue at an earlier time.

    Running flags have no stored history, so `is_running` is set to false on every row.
    """
    admitted = queue.where(F.col("queued_at") <= timestamp_literal(as_of))
    return admitted.withColumn("is_running", F.lit(False))


def compute_snapshot_coverage(
    tasks: DataFrame,
    queue: DataFrame,
    tenants: DataFrame,
    as_of: datetime,
    cap: int = SNAPSHOT_CAP,
) -> DataFrame:
    """Per tenant and state, count the tasks in the snapshot and those excluded, by reason."""
    states = derive_current_states(tasks, queue, as_of)
    states = add_exists_flag(
        states, materialize(check_unique(tasks, TASK_ID)), TASK_ID, "is_repeated"
    )
    states = add_exists_flag(states, tenants, ["tenant"], "is_registered")
    pre_cap_class = (
        F.when(~F.col("is_registered"), "unregistered")
        .when(F.col("is_repeated"), "repeated")
        .when(F.col("state") == "created", "listed")
    )

    within_cap = top_k(
        states.where(pre_cap_class.isNull()), ["tenant"], [F.desc("id")], cap
    )
    cutoffs = materialize(
        within_cap.groupBy("tenant").agg(F.min("id").alias("lowest_listed"))
    )
    task_class = pre_cap_class.when(F.col("id") >= F.col("lowest_listed"), "listed")
    classified = states.join(cutoffs, "tenant", "left").withColumn(
        "class", task_class.otherwise("capped")
    )
    return classified.groupBy("tenant", "state").agg(
        *(
            F.count_if(F.col("class") == name).alias(f"n_{name}")
            for name in ("unregistered", "repeated", "listed", "capped")
        ),
        F.max(F.when(F.col("class") == "capped", F.col("created_at"))).alias(
            "newest_capped_at"
        ),
    )
