"""General-purpose Column and DataFrame helpers."""

from collections.abc import Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_value(value: Column, mapping: Mapping) -> Column:
    """Look up `value` in `mapping`, returning null if the key is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), value
    )


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown inlines a derived column's expression at every reference in a filter.
    Wrapping it in a generator prevents this, as filters on generator output are not pushed down.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def union_with_label(
    dfs: Mapping[str, DataFrame], name: str = "table_name"
) -> DataFrame:
    """Union DataFrames by column name, prepending a column that labels each row's source."""
    labelled_dfs = (
        df.select(F.lit(label).alias(name), "*") for label, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
