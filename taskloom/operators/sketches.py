"""Estimates from mergeable sketches, which shuffle a fixed-size summary per group and partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskloom.functions.times import micros_between, month_start

# Gives a relative rank error of at most 1 / 1000.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers, for a standard error of 0.8%.
_DISTINCT_PRECISION = 14
_MERGE_FAN_IN = 128
_ID_LENGTH = 36


def estimate_duration_quantiles(
    runs: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate run duration quantiles per tenant and month. Each is an observed duration."""
    duration = micros_between("started_at", "finished_at")
    quantiles = F.percentile_approx(
        duration, [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return (
        runs.where(F.col("finished_at") >= F.col("started_at"))
        .groupBy("tenant", month_start("started_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_runs"),
            *(quantiles[i].alias(f"p{p}_us") for i, p in enumerate(percents)),
        )
    )


def estimate_distinct_polled_ids(lookups: DataFrame, window_days: int) -> DataFrame:
    """Count lookups and estimate distinct ids per tenant over a rolling window of `window_days`.

    Returns one row per tenant and day with lookups, for the window ending on that day. Each lookup
    is added to one daily HyperLogLog sketch, and the daily sketches are merged over the window.
    """
    daily_sketches = lookups.groupBy(
        "tenant", F.to_date("received_at").alias("lookup_date")
    ).agg(
        F.count("*").alias("n_lookups"),
        F.hll_sketch_agg("id", _DISTINCT_PRECISION).alias("ids"),
    )
    date_window = Window.partitionBy("tenant").orderBy(F.unix_date("lookup_date"))
    rolling_window = date_window.rangeBetween(1 - window_days, Window.currentRow)
    return daily_sketches.select(
        "tenant",
        "lookup_date",
        F.sum("n_lookups").over(rolling_window).alias("n_lookups"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(rolling_window)).alias(
            "approx_tasks"
        ),
    )


def find_hot_tasks(lookups: DataFrame, min_share: float) -> DataFrame:
    """Return every task with at least `min_share` of all lookups, and none with under half of that.

    A frequent-items sketch with `m` counters has an error of at most 3.5 / m of the total count.
    The sketch is sized to keep the error below `min_share / 4`, and the threshold is set midway
    between the two bounds.
    """
    n_counters = int(16 / min_share)
    n_candidates = int(2 / min_share) + 1
    sketch = F.call_function(
        "approx_top_k_accumulate", F.concat("id", "tenant"), F.lit(n_counters)
    )
    # Merge in two stages so that no single Spark task receives the sketches of all partitions.
    partial_sketches = lookups.groupBy(F.spark_partition_id() % _MERGE_FAN_IN).agg(
        sketch.alias("sketch"), F.count("*").alias("n")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(n_counters)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(n_candidates)
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(top_items.alias("top"), F.sum("n").alias("n_total"))
        .select(F.inline("top"), "n_total")
        .where(F.col("count") >= 0.75 * min_share * F.col("n_total"))
        .select(
            F.substr("item", F.lit(_ID_LENGTH + 1)).alias("tenant"),
            F.substring("item", 1, _ID_LENGTH).alias("id"),
            F.col("count").alias("approx_lookups"),
            "n_total",
        )
    )
