"""Exact percentiles computed without collecting a group's values into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.operators.ordering import OrderedGroups, group_total, sum_before


def rank_histogram(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    source: DataFrame,
) -> DataFrame:
    """Add the cumulative and total counts that `nearest_rank_percentile` needs to a histogram.

    `histogram` is derived from `source` and has one row per group and value, with the value's
    frequency in `count_col`. Rows with a null value are kept but excluded from the counts.
    """
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    groups = OrderedGroups.of_result(histogram, group_cols, [value_col], source)
    return groups.scan(
        n_below=sum_before(non_null_count), n_values=group_total(non_null_count)
    ).rows


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the value at ascending rank ceil(n * percent / 100), or null if n is 0."""
    return F.max(
        F.when(F.col("n_below") * 100 < F.col("n_values") * percent, F.col(value_col))
    )
