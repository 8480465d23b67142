"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.scratch import materialize

# About 100 MB of tenant names and ids.
MAX_BROADCAST_KEYS = 1_000_000


def _key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_other_{key}" for key in keys}


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A lookup table grouped by the join keys does not: the join would reuse its
    partitioning and process the hot key in a single task. Adding a hash of the keys to the join
    condition forces a separate shuffle of the lookup table and gives the sort a cheap leading
    column.
    """
    aliases = _key_aliases(keys)
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*aliases.values())
    key_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    joined = df.join(
        lookup.withColumnsRenamed(aliases), [hash_condition, *key_conditions], how
    )
    return joined.drop(*aliases.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    aliases = _key_aliases(keys)
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), key_conditions, how).drop(
        *aliases.values()
    )


def add_exists_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a flag for whether each row's key exists in `lookup`, which must have unique keys."""
    joined = join_lookup(df, lookup.select(*keys, F.lit(True).alias(name)), keys)
    return joined.withColumn(name, F.col(name).isNotNull())


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, using null-safe equality."""
    return join_null_safe(left, right.select(*keys), keys, "left_anti")


@dataclass(frozen=True)
class KeyFilter:
    """Callable semi-join filter that keeps the rows of a large table whose key is in `keys`."""

    keys: DataFrame
    is_small: bool
    in_range: Column

    def __call__(self, df: DataFrame) -> DataFrame:
        keys = F.broadcast(self.keys) if self.is_small else self.keys
        return join_null_safe(df.where(self.in_range), keys, keys.columns, "left_semi")


def build_key_filter(df: DataFrame, key_columns: Sequence[str]) -> KeyFilter:
    """Build a filter for the distinct keys in `df`.

    The keys are counted eagerly. Up to `MAX_BROADCAST_KEYS` they are broadcast to avoid shuffling
    the filtered table; larger key sets use a shuffle join. The min/max range of each string column
    is pushed down to the scan. Ids sort by time and files are sorted by id, so a lookup of recent
    tasks skips older row groups.
    """
    keys = materialize(df.select(*key_columns).distinct())
    string_cols = [name for name, dtype in keys.dtypes if dtype == "string"]
    stats_exprs = (
        F.struct(F.count(name), F.min(name), F.max(name)) for name in string_cols
    )
    n_keys, *column_stats = keys.agg(F.count("*"), *stats_exprs).first()
    in_range = F.lit(n_keys > 0)
    for name, (n_non_null, min_value, max_value) in zip(
        string_cols, column_stats, strict=True
    ):
        # A range predicate would drop null keys, and invalid UTF-8 would not round-trip as a literal.
        if n_non_null == n_keys > 0 and (min_value + max_value).isascii():
            in_range &= F.col(name).between(min_value, max_value)
    return KeyFilter(keys, n_keys <= MAX_BROADCAST_KEYS, in_range)
