"""Parse calls that reference a task by id and build responses to fetch calls."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.domain import TASK_ID
from taskloom.functions.ids import is_valid_id, normalize_id
from taskloom.operators.joins import join_lookup
from taskloom.operators.states import get_earliest_tasks, with_derived_state
from taskloom.schemas import CALL_SCHEMA


def parse_id_requests(requests: DataFrame, method: str) -> DataFrame:
    """Return calls for one HTTP method with `id` normalized or null. Duplicates are not removed."""
    calls = requests.where(F.col("http_method") == method)
    return calls.select(*CALL_SCHEMA.names, normalize_id(F.col("raw_id")).alias("id"))


def filter_valid_id_calls(requests: DataFrame, method: str) -> DataFrame:
    """Like `parse_id_requests`, but drop calls with a malformed id."""
    return parse_id_requests(requests.where(is_valid_id(F.col("raw_id"))), method)


def get_tasks(
    calls: DataFrame, tasks: DataFrame, queue: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each call's task, with its derived state, and `outcome`: found, not_found or bad_id."""
    earliest_tasks = get_earliest_tasks(
        tasks, "typ", "state", "not_before", "inactive_since"
    )
    requested_tasks = earliest_tasks.join(
        calls.select(TASK_ID).distinct(), TASK_ID, "left_semi"
    )
    outcome = (
        F.when(F.col("id").isNull(), "bad_id")
        .when(F.col("created_at").isNull(), "not_found")
        .otherwise("found")
    )
    return join_lookup(
        calls, with_derived_state(requested_tasks, queue, as_of), TASK_ID
    ).select(
        *calls.columns,
        outcome.alias("outcome"),
        "typ",
        "state",
        "created_at",
        "not_before",
        "inactive_since",
    )
