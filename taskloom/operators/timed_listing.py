"""Point-in-time listing: answer each list call as of its minute, without building snapshots.

Time is indexed by a segment tree whose nodes (spans) are numbered as in a binary heap. An interval
decomposes into at most two spans per level, and a point falls in exactly one span per level.

A snapshot has two parts. The number of `created` tasks is unbounded, so each call merges one page
of them per tree level. The other tasks are capped, so a bucket of consecutive calls (a `stretch`)
can share one short candidate list. Each candidate carries its state transition times instead of
being duplicated for each state, filter or call.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.domain import SNAPSHOT_CAP, TASK_ID
from taskloom.functions.times import MICROS_PER_MINUTE, floor_div
from taskloom.operators.joins import build_key_filter, join_lookup
from taskloom.operators.listing import (
    build_list_responses,
    find_pages,
    parse_list_calls,
    matches_filter,
)
from taskloom.operators.ordering import OrderedGroups, row_position, top_k
from taskloom.schemas import CALL_SCHEMA
from taskloom.scratch import materialize

# Sentinel minute later than any valid timestamp.
_NEVER_MINUTE = 2**40

_PAGE_COLUMNS = [*CALL_SCHEMA.names, "page_size", "tasks"]
_CANDIDATE_COLUMNS = [
    "id",
    "typ",
    "state",
    "is_running",
    "due",
    "ended",
    "enters",
    "leaves",
]


@dataclass(frozen=True)
class _Timeline:
    """A segment tree over the minutes, or buckets, from `first` to `last` inclusive."""

    first: int
    last: int

    @property
    def height(self) -> int:
        return (self.last - self.first).bit_length()

    def _leaf(self, minute: Column) -> Column:
        """Return the leaf span for a minute.

        Minutes after `last` map to the end of the tree, so open-ended intervals use larger spans.
        """
        leaf_index = F.greatest(minute - self.first, F.lit(0)) + 2**self.height
        return F.when(minute > self.last, 2 ** (self.height + 1)).otherwise(leaf_index)

    def around(self, minute: Column) -> Column:
        """Return the spans that contain a minute, from leaf to root."""
        return F.array(
            *(F.shiftright(self._leaf(minute), n) for n in range(self.height + 1))
        )

    def cover(self, intervals: DataFrame) -> DataFrame:
        """Decompose each half-open interval [`since`, `until`) into one row per `span`."""
        leaves = intervals.withColumns(
            {bound: self._leaf(F.col(bound)) for bound in ("since", "until")}
        )
        # At each level, only the two outermost spans can have a sibling outside the interval.
        unpaired = "array_compact(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 0, high, NULL)))"
        return (
            leaves.where("since < until")
            .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(self.height))))
            .withColumn("low", F.expr("shiftright(since - 1, level) + 1"))
            .withColumn("high", F.expr("shiftright(until, level) - 1"))
            .where("low <= high")
            .select(
                *intervals.drop("since", "until").columns,
                F.expr(f"explode({unpaired}) AS span"),
            )
        )


def list_by_minute(
    requests: DataFrame, tasks: DataFrame, queue: DataFrame, cap: int = SNAPSHOT_CAP
) -> DataFrame:
    """Answer distinct list calls like `list_tasks`, each as of the start of the minute it arrived.

    `tasks` must have one row per id. Each minute reflects tasks created or ended strictly before
    it, and tasks admitted or due at or before it. The tables keep no history of running flags or
    stored states, so a flag applies from admission, and a stored state with no timestamp applies
    from creation.
    """
    calls = materialize(
        parse_list_calls(requests).withColumn("minute", _epoch_minute("received_at"))
    )
    first_minute, last_minute = calls.agg(F.min("minute"), F.max("minute")).first()
    timeline = _Timeline(first_minute or 0, last_minute or 0)
    lifecycles = materialize(
        _with_state_transitions(tasks, queue).where(F.col("born") <= timeline.last)
    )

    capped_pages = _find_capped_pages(
        calls, _prune_beyond_cap(lifecycles, timeline, cap), cap
    )
    pages = capped_pages.unionByName(_find_created_pages(calls, lifecycles, timeline))
    merged = F.sort_array(F.flatten(F.collect_list("tasks")), asc=False)
    page = F.slice(merged, 1, F.coalesce("page_size", F.lit(0)))
    return build_list_responses(
        pages.groupBy(*CALL_SCHEMA.names, "page_size").agg(page.alias("tasks"))
    )


def _epoch_minute(column: str, offset_micros: int = 0) -> Column:
    return floor_div(F.unix_micros(column) + offset_micros, MICROS_PER_MINUTE)


def _with_state_transitions(tasks: DataFrame, queue: DataFrame) -> DataFrame:
    """Return each task with the minutes of its state transitions.

    A task counts toward the cap during [`enters`, `leaves`). `leaves` is finite only for tasks
    whose stored state is `created`.
    """
    admissions = queue.groupBy("tenant", F.col("task_id").alias("id")).agg(
        F.bool_or("is_running").alias("is_running"),
        F.min("queued_at").alias("queued_at"),
    )
    created = _epoch_minute("created_at") + 1
    admitted = F.coalesce(_epoch_minute("queued_at", -1) + 1, F.lit(_NEVER_MINUTE))
    inactive_since = F.coalesce(
        _epoch_minute("inactive_since") + 1, F.lit(-_NEVER_MINUTE)
    )
    ended = F.when(F.col("state").isNull(), _NEVER_MINUTE).otherwise(inactive_since)
    transitions = {
        "born": created,
        "due": F.coalesce(_epoch_minute("not_before", -1) + 1, F.lit(-_NEVER_MINUTE)),
        "ended": ended,
        "enters": F.greatest(created, F.least(admitted, ended)),
        "leaves": F.when(
            F.col("state") == "created", F.greatest(created, ended)
        ).otherwise(_NEVER_MINUTE),
    }
    lifecycles = tasks.join(admissions, TASK_ID, "left").withColumns(transitions)
    return lifecycles.select("tenant", *_CANDIDATE_COLUMNS, "born")


def _find_created_pages(
    calls: DataFrame, lifecycles: DataFrame, timeline: _Timeline
) -> DataFrame:
    """For each call, return a page of `created` tasks per non-empty span containing its minute."""
    state = F.lit("created")
    intervals = F.array(
        F.struct(F.col("born").alias("since"), F.col("enters").alias("until")),
        F.struct(F.col("leaves").alias("since"), F.lit(_NEVER_MINUTE).alias("until")),
    )
    task_spans = timeline.cover(
        lifecycles.select(*TASK_ID, "typ", state.alias("state"), F.inline(intervals))
    )
    # Normalize the state filter so unfiltered calls share listings with calls for `created` tasks.
    matching_calls = calls.where(matches_filter("state_filter", state)).withColumn(
        "state_filter", state
    )
    matching_calls = matching_calls.withColumn(
        "span", F.explode(timeline.around(F.col("minute")))
    )
    filter_nonempty_spans = build_key_filter(task_spans, ["tenant", "span"])
    return find_pages(
        filter_nonempty_spans(matching_calls), task_spans, ["span"]
    ).select(_PAGE_COLUMNS)


def _prune_beyond_cap(
    lifecycles: DataFrame, timeline: _Timeline, cap: int
) -> DataFrame:
    """Keep tasks that count toward the cap at some point, pruning those always ranked beyond it."""
    enters, leaves = F.col("enters"), F.col("leaves")
    always_present = lifecycles.where(
        (enters <= timeline.first) & (leaves > timeline.last)
    ).select(TASK_ID)
    last_within_cap = top_k(always_present, ["tenant"], [F.desc("id")], cap).where(
        F.col("pos") == cap
    )
    cutoffs = materialize(last_within_cap.select("tenant", F.col("id").alias("lowest")))
    overlaps_timeline = F.greatest(enters, F.lit(timeline.first)) < F.least(
        leaves, F.lit(timeline.last + 1)
    )
    candidates = join_lookup(lifecycles.where(overlaps_timeline), cutoffs, ["tenant"])
    return candidates.where("lowest IS NULL OR id >= lowest").select(
        "tenant", *_CANDIDATE_COLUMNS
    )


def _find_capped_pages(calls: DataFrame, lifecycles: DataFrame, cap: int) -> DataFrame:
    """Return each call's page from the `cap` newest tasks that are not `created` at its minute."""
    minute = F.col("minute")

    def derive_state(task: Column) -> Column:
        return (
            F.when(task["ended"] <= minute, task["state"])
            .when(task["is_running"], "running")
            .when(task["due"] > minute, "deferred")
            .otherwise("pending")
        )

    def matches_call(task: Column) -> Column:
        is_past_cursor = F.col("anchor").isNull() | (task["id"] < F.col("anchor"))
        return (
            is_past_cursor
            & matches_filter("typ_filter", task["typ"])
            & matches_filter("state_filter", derive_state(task))
        )

    def to_page_entry(task: Column) -> Column:
        return F.struct(
            *(task[n].alias(n) for n in ("id", "typ")),
            derive_state(task).alias("state"),
        )

    events = _bucket_events(calls, lifecycles, cap)
    bucketed_calls = events.where("is_call").select(*calls.columns, "stretch")
    # Force a sort-merge join: the planner underestimates the arrays' size and would broadcast them.
    candidates = _find_cap_candidates(
        bucketed_calls, events.where("NOT is_call"), cap
    ).hint("merge")
    present = F.filter(
        "candidates", lambda t: (t["enters"] <= minute) & (minute < t["leaves"])
    )
    matching = F.filter(F.slice(present, 1, cap), matches_call)
    page = F.transform(F.slice(matching, 1, F.col("page_size")), to_page_entry)
    joined = bucketed_calls.join(candidates, ["tenant", "stretch"], "left")
    return joined.withColumn("tasks", F.coalesce(page, F.array())).select(_PAGE_COLUMNS)


def _bucket_events(
    calls: DataFrame, lifecycles: DataFrame, bucket_size: int
) -> DataFrame:
    """Split each tenant's calls, task entries and task exits into time-ordered buckets.

    Each bucket holds up to `bucket_size` events and is numbered in the `stretch` column.
    """
    event_minutes = F.array_remove(F.array("enters", "leaves"), _NEVER_MINUTE)
    task_events = lifecycles.select(
        "*", F.explode(event_minutes).alias("minute"), F.lit(False).alias("is_call")
    )
    events = task_events.unionByName(
        calls.withColumn("is_call", F.lit(True)), allowMissingColumns=True
    )
    sort_keys = ["minute", "is_call", "id", "request_key"]
    ranked = (
        OrderedGroups.of(materialize(events), ["tenant"], sort_keys)
        .scan(rank=row_position())
        .rows
    )
    bucket = floor_div(F.col("rank") - 1, bucket_size)
    return materialize(ranked.withColumn("stretch", bucket).drop("rank"))


def _find_cap_candidates(
    calls: DataFrame, task_events: DataFrame, cap: int
) -> DataFrame:
    """For each bucket with a call, return the tasks that may be within the cap, by descending id.

    At most `cap` tasks enter or leave during a bucket and the rest are present throughout, so
    `2 * cap` candidates are enough.
    """
    timeline = _Timeline(0, calls.agg(F.max("stretch")).first()[0] or 0)
    buckets = calls.select("tenant", "stretch").distinct()
    spans = buckets.withColumn("span", F.explode(timeline.around(F.col("stretch"))))
    exits = task_events.where("minute = leaves").select(
        *TASK_ID, F.col("stretch").alias("until")
    )
    task_ranges = task_events.where("minute = enters").join(
        materialize(exits), TASK_ID, "left"
    )
    since = F.col("stretch") + 1
    until = F.coalesce("until", F.lit(_NEVER_MINUTE))
    task_list = F.collect_list(F.struct(*_CANDIDATE_COLUMNS)).alias("tasks")

    intervals = task_ranges.select(
        "tenant", *_CANDIDATE_COLUMNS, since.alias("since"), until.alias("until")
    )
    task_spans = build_key_filter(spans, ["tenant", "span"])(timeline.cover(intervals))
    newest = top_k(task_spans, ["tenant", "span"], [F.desc("id")], cap)
    by_span = newest.groupBy("tenant", "span").agg(task_list).hint("merge")
    stable_tasks = spans.join(by_span, ["tenant", "span"]).drop("span")

    boundary_buckets = F.explode(
        F.array_distinct(F.array("stretch", F.coalesce("until", "stretch")))
    )
    boundary_tasks = task_ranges.select(
        "tenant",
        boundary_buckets.alias("stretch"),
        F.array(F.struct(*_CANDIDATE_COLUMNS)),
    )
    by_bucket = stable_tasks.union(boundary_tasks).groupBy("tenant", "stretch")
    merged = F.sort_array(F.flatten(F.collect_list("tasks")), asc=False)
    return by_bucket.agg(F.slice(merged, 1, 2 * cap).alias("candidates"))
