"""Filtered task listings with cursor-based pagination, ordered by id descending.

Ids sort by creation time, so the newest tasks come first. A full page always returns its lowest id
as the cursor, even if no rows follow; the next page contains only ids strictly below the cursor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.domain import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    STATE_ALIASES,
    TASK_STATES,
    TASK_TYPES,
)
from taskloom.functions.ids import is_valid_id, normalize_id, normalize_id_argument
from taskloom.functions.times import floor_div
from taskloom.functions.values import is_true, map_value
from taskloom.operators.joins import build_key_filter, join_lookup
from taskloom.operators.ordering import (
    OrderedGroups,
    group_total,
    row_position,
    sum_before,
    top_k,
)
from taskloom.schemas import CALL_SCHEMA
from taskloom.scratch import materialize

# A listing is the result set for one combination of filters; `_WILDCARD` marks an unset filter.
_LISTING_KEY = ["tenant", "typ_filter", "state_filter"]
_WILDCARD = "*"


def filter_tasks(
    states: DataFrame,
    typ: str | None = None,
    state: str | None = None,
    anchor: str | None = None,
) -> DataFrame:
    """Return the tasks matching all given filters. Raise `ValueError` on unknown type or state."""
    if typ is not None:
        if typ not in TASK_TYPES:
            raise ValueError(
                f"unknown task type {typ!r}; use one of {', '.join(TASK_TYPES)}"
            )
        states = states.where(F.col("typ") == typ)
    if state is not None:
        state = STATE_ALIASES.get(state, state)
        if state not in TASK_STATES:
            raise ValueError(
                f"unknown task state {state!r}; use one of {', '.join(TASK_STATES)}"
            )
        states = states.where(F.col("state") == state)
    if anchor is not None:
        states = states.where(F.col("id") < normalize_id_argument(anchor))
    return states


def get_first_pages(states: DataFrame, per_page: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return each tenant's first page. Apply `filter_tasks` first to filter or get later pages."""
    page_size = min(max(per_page, 1), MAX_PAGE_SIZE)
    page = top_k(states, ["tenant"], [F.desc("id")], page_size)
    full_page_last_id = F.when(F.col("pos") == page_size, F.col("id"))
    cursor = F.max(full_page_last_id).over(Window.partitionBy("tenant"))
    return page.select(
        "tenant", "pos", "id", "typ", "state", cursor.alias("next_anchor")
    )


def get_single_tenant_page(
    states: DataFrame, per_page: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the same page as `get_first_pages` for single-tenant input, without a shuffle."""
    page_size = min(max(per_page, 1), MAX_PAGE_SIZE)
    return get_first_pages(
        states.orderBy(F.desc("id")).limit(page_size), page_size
    ).sort("pos")


def compute_page_bounds(
    states: DataFrame, page_size: int, source: DataFrame
) -> DataFrame:
    """Compute the page boundaries that cursor pagination would produce per tenant and state.

    `source` is the table that `states` was derived from.
    """
    listed_tasks = states.select("tenant", "state", "id")
    listings = OrderedGroups.of_result(
        listed_tasks, ["tenant", "state"], ["id"], source
    )
    ranked = listings.scan(
        from_oldest=row_position(), n_listed=group_total(F.lit(1))
    ).rows
    page_no = floor_div(F.col("n_listed") - F.col("from_oldest"), page_size) + 1
    pages = ranked.groupBy("tenant", "state", "n_listed", page_no.alias("page_no")).agg(
        F.count("*").cast("int").alias("n_tasks"),
        F.max("id").alias("first_id"),
        F.min("id").alias("last_id"),
    )

    # A full last page still returns a cursor, so add a trailing empty page after it.
    is_full_last_page = F.col("page_no") * page_size == F.col("n_listed")
    pages = pages.withColumn(
        "beyond", F.explode(F.sequence(F.lit(0), is_full_last_page.cast("int")))
    )
    has_tasks = F.col("beyond") == 0
    return pages.select(
        "tenant",
        "state",
        (F.col("page_no") + F.col("beyond")).alias("page_no"),
        F.when(has_tasks, F.col("n_tasks")).otherwise(0).alias("n_tasks"),
        F.when(has_tasks, F.col("first_id")).alias("first_id"),
        F.when(has_tasks, F.col("last_id")).alias("last_id"),
        F.when(has_tasks & (F.col("n_tasks") == page_size), F.col("last_id")).alias(
            "next_anchor"
        ),
    )


def parse_list_calls(requests: DataFrame) -> DataFrame:
    """Validate and normalize list call parameters. `page_size` is null for an invalid request."""
    state = F.coalesce(map_value(F.col("state"), STATE_ALIASES), F.col("state"))
    requested_size = F.col("per_page").try_cast("decimal(20, 0)")
    checks = {
        "typ": F.col("typ").isin(*TASK_TYPES),
        "state": state.isin(*TASK_STATES),
        "anchor": is_valid_id(F.col("anchor")),
        "per_page": F.col("per_page").rlike(r"\A[0-9]+\z")
        & (requested_size < F.expr(f"{2**64}BD")),
    }
    is_valid_request = F.lit(True)
    for parameter, is_valid in checks.items():
        is_valid_request &= F.col(parameter).isNull() | is_true(is_valid)
    size = F.coalesce(requested_size, F.lit(DEFAULT_PAGE_SIZE))
    clamped_size = F.least(F.greatest(size, F.lit(1)), F.lit(MAX_PAGE_SIZE)).cast("int")
    return requests.select(
        *CALL_SCHEMA.names,
        F.coalesce("typ", F.lit(_WILDCARD)).alias("typ_filter"),
        F.coalesce(state, F.lit(_WILDCARD)).alias("state_filter"),
        normalize_id(F.col("anchor")).alias("anchor"),
        F.when(is_valid_request, clamped_size).alias("page_size"),
    )


def matches_filter(filter_name: str, value: Column) -> Column:
    """Return whether `value` matches a parsed call's `typ_filter` or `state_filter`."""
    return (F.col(filter_name) == _WILDCARD) | (F.col(filter_name) == value)


def list_tasks(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return `outcome`, `page_size`, a `tasks` array and `next_anchor` for distinct list calls."""
    return build_list_responses(find_pages(parse_list_calls(requests), snapshot))


def find_pages(
    calls: DataFrame, snapshot: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a `tasks` array to parsed calls, using the snapshot rows that match on `extra_keys`.

    This avoids a range join between calls and all tasks below their anchor. Tasks and anchors are
    sorted together once per listing, which gives each task a rank and each call the rank at which
    its page starts. Each call is then joined to the single block of tasks that contains its page.
    """
    listing_key = [*_LISTING_KEY, *extra_keys]
    ranked = materialize(_rank_listings(calls, snapshot, listing_key))
    page_starts = ranked.where(~F.col("is_task")).withColumn(
        "top", F.col("n_below") - 1
    )
    page_starts = page_starts.withColumn(
        "block", floor_div(F.col("top"), MAX_PAGE_SIZE)
    )
    joined = join_lookup(
        page_starts,
        _blocks(ranked.where("is_task"), listing_key),
        [*listing_key, "block"],
    )

    page = F.slice(
        "block_tasks", F.col("block_top") - F.col("top") + 1, F.col("page_size")
    )
    return joined.select(
        *calls.drop("anchor").columns, F.coalesce(page, F.array()).alias("tasks")
    )


def build_list_responses(pages: DataFrame) -> DataFrame:
    """Build each call's response from its page, adding `outcome` and the next-page cursor."""
    return pages.select(
        *CALL_SCHEMA.names,
        F.when(F.col("page_size").isNull(), "bad_request")
        .otherwise("ok")
        .alias("outcome"),
        "page_size",
        "tasks",
        F.get("tasks", F.col("page_size") - 1)["id"].alias("next_anchor"),
    )


def _rank_listings(
    calls: DataFrame, snapshot: DataFrame, listing_key: list[str]
) -> DataFrame:
    """Union calls with listed tasks and add `n_below`, the number of lower ids in the listing."""

    def explode_matching_filters(
        column: str, allowed_values: tuple[str, ...]
    ) -> Column:
        filter_values = F.when(
            F.col(column).isin(*allowed_values), F.array(F.lit(_WILDCARD), column)
        )
        return F.explode(filter_values.otherwise(F.array(F.lit(_WILDCARD))))

    listed_tasks = (
        snapshot.withColumn("typ_filter", explode_matching_filters("typ", TASK_TYPES))
        .withColumn("state_filter", explode_matching_filters("state", TASK_STATES))
        .select(*listing_key, "id", "typ", "state", F.lit(True).alias("is_task"))
        .transform(
            build_key_filter(calls.where(F.col("page_size").isNotNull()), listing_key)
        )
    )
    anchors = calls.withColumnRenamed("anchor", "id").withColumn(
        "is_task", F.lit(False)
    )
    combined = listed_tasks.unionByName(anchors, allowMissingColumns=True)
    # Calls without an anchor sort after all tasks; an anchor sorts before the task with its id.
    combined = materialize(combined.withColumn("is_unbounded", F.col("id").isNull()))
    listings = OrderedGroups.of(
        combined, listing_key, ["is_unbounded", "id", "is_task", "request_key"]
    )
    return listings.scan(n_below=sum_before(F.col("is_task").cast("int"))).rows


def _blocks(ranked_tasks: DataFrame, listing_key: list[str]) -> DataFrame:
    """Group tasks into overlapping blocks of up to `2 * MAX_PAGE_SIZE` rows, by id descending.

    The overlap guarantees that every page is contained in a single block.
    """
    base_block = floor_div(F.col("n_below"), MAX_PAGE_SIZE)
    exploded = ranked_tasks.withColumn(
        "block", F.explode(F.array(base_block, base_block + 1))
    )
    return exploded.groupBy(*listing_key, "block").agg(
        F.max("n_below").alias("block_top"),
        F.sort_array(F.collect_list(F.struct("id", "typ", "state")), False).alias(
            "block_tasks"
        ),
    )
