"""Skew-tolerant window functions: ranks, lag/lead and running aggregates.

A standard window sorts each group in a single Spark task, which fails on skewed data, such as when
one tenant or task id accounts for a third of a table. This module range-partitions large groups
into consecutive slices, evaluates the window per slice, and combines the result with a carry value
aggregated from the other slices. The output is identical to that of a standard window, and the
rows are still shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taskloom.functions.values import evaluate_once
from taskloom.operators.joins import join_null_safe
from taskloom.scratch import materialize

# Groups of up to this many rows are never split. The session config overrides the default.
MIN_SLICE_ROWS_SETTING = "spark.taskloom.minSliceRows"
MIN_SLICE_ROWS = 200_000

# Limits both broadcast tables: the slice boundaries and the carry values (at most twice as many).
MAX_SLICE_BOUNDARIES = 20_000
# A boundary does not have to match an actual row, so its strings are truncated to this length.
_BOUNDARY_TEXT_LENGTH = 256

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_TOP_K_FAN_IN = 128


@dataclass(frozen=True)
class WindowExpression:
    """A window function that can be evaluated per slice and then merged.

    `across` evaluates it over a window of rows or of per-slice aggregates. `summarize` aggregates
    a slice to one value, given the rows' sort key. `combine` merges the slice-local result with the
    carry value computed across slices.
    """

    value: Column | str
    across: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_over(value: Column | str, frame: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(frame), F.lit(0))


def sum_before(value: Column | str, start: int = 0) -> WindowExpression:
    """Return `start` plus the sum of `value` over the preceding rows."""
    return WindowExpression(
        value,
        lambda v, window: _sum_over(v, _preceding_frame(window)) + start,
        lambda v, _: F.sum(v),
        lambda local, carry: local + F.coalesce(carry - start, F.lit(0)),
    )


def row_position() -> WindowExpression:
    """Return the 1-based row number within the group."""
    return sum_before(F.lit(1), start=1)


def group_total(value: Column | str) -> WindowExpression:
    """Return the sum of `value` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowExpression(
        value,
        lambda v, window: _sum_over(v, window.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda local, carry: F.coalesce(carry, local),
    )


def max_before(value: Column | str) -> WindowExpression:
    """Return the maximum of `value` over the preceding rows."""
    return WindowExpression(
        value,
        lambda v, w: F.max(v).over(_preceding_frame(w)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def min_before(value: Column | str) -> WindowExpression:
    """Return the minimum of `value` over the preceding rows."""
    return WindowExpression(
        value,
        lambda v, w: F.min(v).over(_preceding_frame(w)),
        lambda v, _: F.min(v),
        F.least,
    )


def last_before(value: Column | str) -> WindowExpression:
    """Return the last non-null `value` among the preceding rows."""
    return WindowExpression(
        value,
        lambda v, window: F.last(v, ignorenulls=True).over(_preceding_frame(window)),
        lambda v, sort_key: F.max_by(v, F.when(F.isnotnull(v), sort_key)),
        F.coalesce,
    )


def lag_struct(*columns: Column | str) -> WindowExpression:
    """Return a struct of `columns` from the previous row, or null for the first row."""
    return WindowExpression(
        F.struct(*columns), lambda v, w: F.lag(v).over(w), F.max_by, F.coalesce
    )


def lead_struct(*columns: Column | str) -> WindowExpression:
    """Return a struct of `columns` from the next row, or null for the last row."""
    return WindowExpression(
        F.struct(*columns), lambda v, w: F.lead(v).over(w), F.min_by, F.coalesce
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `_by` and sorted ascending by `_order`, with large groups split into slices.

    Chained `scan` calls reuse the same shuffle.
    """

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group `df`, counting and sampling it first to decide whether and where to split groups.

        If `df` is expensive to compute, pass as `like` a cheap proxy with the same columns and
        roughly the same rows. The proxy is sampled instead, and `df` is materialized once if any
        group needs splitting. Slice boundaries affect only load balancing, never the result.
        """
        boundaries = _sample_slice_boundaries(
            df if like is None else like, group_cols, order_cols
        )
        if boundaries is None:
            return cls(df, group_cols, order_cols)
        sliced = _with_slice_index(df, boundaries, group_cols, order_cols)
        return cls(
            sliced if like is None else materialize(sliced), group_cols, order_cols
        )

    @classmethod
    def of_result(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        source: DataFrame,
    ) -> "OrderedGroups":
        """Group an expensive DataFrame that has no cheap proxy and no more rows than `source`.

        Unless `source` is too small to need splitting, `df` is materialized once and then sampled.
        """
        if source.count() <= _get_min_slice_rows(source):
            return cls(df, group_cols, order_cols)
        return cls.of(materialize(df), group_cols, order_cols)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; subsequent scans see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **expressions: WindowExpression) -> "OrderedGroups":
        """Add a column for each window expression, named after its keyword argument."""
        is_sliced = "_slice" in self._rows.columns
        # The last grouping column is the most selective, so putting it first speeds up the sort.
        partition_cols = [*reversed(self._by), *(["_slice"] if is_sliced else [])]
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {
                name: expr.across(expr.value, window)
                for name, expr in expressions.items()
            }
        )
        if is_sliced:
            combined_cols = {
                name: expr.combine(F.col(name), F.col("_carry")[name])
                for name, expr in expressions.items()
            }
            with_carry = _left_join_bounded(
                df, self._carries(expressions), partition_cols
            )
            df = with_carry.withColumns(combined_cols).drop("_carry")
        return replace(self, _rows=df)

    def _carries(self, expressions: dict[str, WindowExpression]) -> DataFrame:
        """Compute each slice's carry values by evaluating the expressions over slice aggregates."""
        sort_key = F.struct(*self._order)
        slice_aggregates = (
            self._rows.where(F.col("_slice").isNotNull())
            .groupBy(*self._by, "_slice")
            .agg(
                *(
                    e.summarize(e.value, sort_key).alias(name)
                    for name, e in expressions.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self._by).orderBy("_slice")
        carry = F.struct(
            *(
                e.across(name, slice_window).alias(name)
                for name, e in expressions.items()
            )
        )
        return slice_aggregates.select(*self._by, "_slice", carry.alias("_carry"))


def _get_min_slice_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))


def _sample_slice_boundaries(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame | None:
    """Return a sorted `_cuts` array of boundary keys per oversized group; None if there are none.

    As in range partitioning, boundaries are taken at even intervals from a sample of bounded size.
    """
    n_rows = df.count()
    if n_rows <= _get_min_slice_rows(df):
        return None
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(n_partitions * _SLICES_PER_PARTITION, MAX_SLICE_BOUNDARIES // 2)
    rows_per_slice = max(_get_min_slice_rows(df), n_rows // n_slices)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    string_cols = [
        name for name, dtype in df.dtypes if name in order_cols and dtype == "string"
    ]
    truncated = df.withColumns(
        {name: F.substring(name, 1, _BOUNDARY_TEXT_LENGTH) for name in string_cols}
    )
    sampled = truncated.select(*group_cols, F.struct(*order_cols).alias("_cut")).sample(
        stride / rows_per_slice, seed=0
    )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("_cut"))
    selected = (
        sampled.withColumn("_place", row_number)
        .where(F.col("_place") % stride == 0)
        .limit(MAX_SLICE_BOUNDARIES)
    )
    boundaries = materialize(
        selected.groupBy(*group_cols).agg(
            F.sort_array(F.collect_set("_cut")).alias("_cuts")
        )
    )
    return None if boundaries.isEmpty() else boundaries


def _with_slice_index(
    df: DataFrame,
    boundaries: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `_slice`, the count of group boundaries at or below the row; null in unsplit groups."""
    max_boundary_count = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    search_df = _left_join_bounded(df, boundaries, group_cols).withColumns(
        {
            "_sort_key": F.struct(*order_cols),
            "_passed": F.when(F.col("_cuts").isNotNull(), 0),
        }
    )
    # Unroll the binary search into one projection per step so it stays in whole-stage codegen.
    for power in reversed(range(max_boundary_count.bit_length())):
        reaches_boundary = F.get("_cuts", F.col("_passed") + (2**power - 1)) <= F.col(
            "_sort_key"
        )
        step = F.when(reaches_boundary, 2**power).otherwise(0)
        search_df = search_df.withColumn("_passed", F.col("_passed") + step)
    return evaluate_once(search_df, "_slice", F.col("_passed")).select(
        *df.columns, "_slice"
    )


def _left_join_bounded(
    df: DataFrame, small_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join a table whose size is bounded by `MAX_SLICE_BOUNDARIES`."""
    return join_null_safe(df, F.broadcast(small_df), join_keys, "left")


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group under a total order, with their rank as `pos`.

    Each input partition emits at most `k` rows per group. A salted stage reduces those in up to
    `_TOP_K_FAN_IN` Spark tasks per group, so the final stage receives a bounded number of rows
    regardless of the number of input partitions.
    """

    def take_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates.withColumn("pos", row_number).where(F.col("pos") <= k)

    salted = df.withColumn("_salt", F.spark_partition_id() % _TOP_K_FAN_IN)
    return take_top_k(
        take_top_k(salted, [*group_cols, "_salt"]).drop("_salt", "pos"), group_cols
    )
