"""Compute and apply table diffs as inserts (I), updates (U) and deletes (D)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.operators.joins import anti_join_null_safe


def join_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two table versions, with non-key columns as structs `before` and `after`.

    `operation` is null for unchanged rows. The value comparison is null-safe.
    """
    values = F.struct(*(name for name in before.columns if name not in keys))
    joined = before.select(*keys, values.alias("before")).join(
        after.select(*keys, values.alias("after")), list(keys), "full"
    )
    operation = (
        F.when(F.col("before").isNull(), "I")
        .when(F.col("after").isNull(), "D")
        .when(F.col("before") != F.col("after"), "U")
    )
    return joined.withColumn("operation", operation)


def extract_changes(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each changed row as `operation` plus its new values, or old values for a delete."""
    changed = joined.where(F.col("operation").isNotNull())
    images = changed.withColumn("image", F.coalesce("after", "before"))
    return images.select("operation", *keys, "image.*")


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes that turn `before` into `after`."""
    return extract_changes(join_versions(before, after, keys), keys)


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to `target` idempotently. Expects at most one change per key."""
    upserts = changes.where(F.col("operation") != "D").select(target.columns)
    return anti_join_null_safe(target, changes, keys).unionByName(upserts)
