"""Per-task history reconstructed from the audit log in log order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.domain import TASK_ID, TERMINAL_STATES
from taskloom.functions.times import format_rfc3339
from taskloom.functions.values import is_true
from taskloom.operators.audit_log import (
    IMAGE_FIELDS,
    LOG_ORDER,
    OPERATIONS,
    TIME_FIELDS,
    filter_log_entries,
    with_row_image,
)
from taskloom.operators.joins import build_key_filter
from taskloom.operators.ordering import (
    OrderedGroups,
    lead_struct,
    last_before,
    row_position,
    lag_struct,
    sum_before,
)


def _build_task_histories(
    audit: DataFrame, fields: tuple[str, ...] = IMAGE_FIELDS
) -> OrderedGroups:
    """Deduplicate each task's entries and add `image`, `entry_no` and `prior` (previous entry)."""
    entries = filter_log_entries(audit)
    grouped = entries.groupBy(*TASK_ID, *LOG_ORDER, "operation")
    deduplicated = grouped.agg(F.min("userid").alias("userid"))
    histories = OrderedGroups.of(
        with_row_image(deduplicated, fields), TASK_ID, LOG_ORDER, like=entries
    )
    return histories.scan(
        entry_no=row_position(), prior=lag_struct("operation", "image")
    )


def version_history(audit: DataFrame) -> DataFrame:
    """Return each task's versions with their validity intervals (SCD Type 2).

    An insert or update starts a new version unless it matches the current one. A version is valid
    until the next one starts or the row is deleted, so an interval may have zero length.
    """
    is_delete = F.col("operation") == "D"
    is_unchanged = (F.col("prior.operation") != "D") & (
        F.col("prior.image") == F.col("image")
    )
    version_boundaries = _build_task_histories(audit).where(
        is_delete | ~is_true(is_unchanged)
    )
    numbered = version_boundaries.scan(
        n_earlier=sum_before((~is_delete).cast("int")),
        successor=lead_struct("executed_at"),
    )
    return numbered.rows.where(~is_delete).select(
        *TASK_ID,
        (F.col("n_earlier") + 1).alias("version_no"),
        "image.*",
        F.col("executed_at").alias("valid_from"),
        F.col("successor.executed_at").alias("valid_to"),
    )


def field_changes(audit: DataFrame) -> DataFrame:
    """Return one row per field changed by an update, with the old and new values as strings."""

    def build_field_change(field: str) -> Column:
        old = F.col("prior.image")[field]
        new = F.col("image")[field]
        formatted = (
            (format_rfc3339(old), format_rfc3339(new))
            if field in TIME_FIELDS
            else (old, new)
        )
        change = F.struct(
            F.lit(field).alias("name"),
            formatted[0].alias("old"),
            formatted[1].alias("new"),
        )
        return F.when(~old.eqNullSafe(new), change)

    updates = _build_task_histories(audit).rows.where(
        (F.col("operation") == "U") & (F.col("entry_no") > 1)
    )
    changes = updates.withColumn(
        "change", F.explode(F.array(*map(build_field_change, IMAGE_FIELDS)))
    )
    return changes.where(F.col("change").isNotNull()).select(
        *TASK_ID,
        "entry_no",
        F.col("change.name").alias("field_name"),
        "executed_at",
        "userid",
        F.col("change.old").alias("old_value"),
        F.col("change.new").alias("new_value"),
    )


def illegal_transitions(audit: DataFrame) -> DataFrame:
    """Return entries that violate the task lifecycle, each with the first matching `finding`.

    no_insert          the task's first entry is not an insert
    double_insert      an insert of a row that already exists
    after_removal      an update or delete of a row that was already deleted
    terminal_changed   an update that changes a terminal state
    """
    operation = F.col("operation")
    follows_delete = F.col("prior.operation") == "D"
    from_state = F.col("prior.image.state")
    to_state = F.col("image.state")
    leaves_terminal_state = from_state.isin(*TERMINAL_STATES) & ~from_state.eqNullSafe(
        to_state
    )
    finding = (
        F.when((F.col("entry_no") == 1) & (operation != "I"), "no_insert")
        .when((operation == "I") & ~follows_delete, "double_insert")
        .when((operation != "I") & follows_delete, "after_removal")
        .when((operation == "U") & leaves_terminal_state, "terminal_changed")
    )
    transitions = _build_task_histories(audit, ("state",)).rows.select(
        *TASK_ID,
        "entry_no",
        "operation",
        "executed_at",
        finding.alias("finding"),
        from_state.alias("from_state"),
        to_state.alias("to_state"),
    )
    return transitions.where(F.col("finding").isNotNull())


def get_stored_state_as_of(calls: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the stored state of each call's task from the latest entry up to `received_at`.

    This is an as-of join: calls are unioned with the log and sorted after entries with the same
    timestamp, then the latest entry is forward-filled. A frequently polled task with a long log
    therefore costs calls + entries rather than calls * entries.
    """
    matching_entries = filter_log_entries(audit).transform(
        build_key_filter(calls, TASK_ID)
    )
    entries = matching_entries.select(*TASK_ID, *LOG_ORDER, "operation").distinct()
    call_events = calls.select(
        *TASK_ID,
        "request_key",
        F.col("received_at").alias("executed_at"),
        F.lit(len(OPERATIONS) + 1).alias("operation_rank"),
    )
    events = entries.unionByName(call_events, allowMissingColumns=True)
    is_entry = F.col("operation").isNotNull()
    latest_entry = last_before(
        F.when(is_entry, F.struct("executed_at", "operation", "row_data"))
    )
    input_tenants = audit.select("tenant").union(calls.select("tenant"))
    events_by_task = OrderedGroups.of_result(
        events, TASK_ID, [*LOG_ORDER, "request_key"], source=input_tenants
    )
    calls_with_entry = events_by_task.scan(entry=latest_entry).rows.where(~is_entry)

    is_present = F.col("entry.operation") != "D"
    outcome = (
        F.when(is_present, "present").when(~is_present, "removed").otherwise("no_entry")
    )
    calls_with_row_data = calls_with_entry.withColumn(
        "row_data", F.when(is_present, F.col("entry.row_data"))
    )
    return with_row_image(
        calls_with_row_data, ("typ", "state", "not_before", "inactive_since")
    ).select(
        "request_key",
        *TASK_ID,
        outcome.alias("outcome"),
        F.col("entry.executed_at").alias("as_of"),
        "image.*",
    )
