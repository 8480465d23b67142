"""Check that splitting groups into slices gives the same results as sorting each whole group."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taskloom.operators import ordering
from taskloom.operators.ordering import OrderedGroups, top_k
from tests.compare import rows, values


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Return skewed rows: two hot keys (one null) and many ties and nulls in `major`."""
    rng = random.Random(1)
    return [
        {
            "group": rng.choice(["hot", "hot", None, f"cold{rng.randrange(200)}"]),
            "major": rng.choice([None, 0, 0, 0, rng.randrange(50)]),
            "minor": row_id,
            "value": rng.choice([None] * 30 + [rng.randrange(-99, 99)]),
        }
        for row_id in rng.sample(range(2000), 2000)
    ]


def sorted_groups(records: list[dict]) -> list[list[dict]]:
    def sort_key(row):
        return (
            str(row["group"]),
            -1 if row["major"] is None else row["major"],
            row["minor"],
        )

    return [
        list(g)
        for _, g in groupby(sorted(records, key=sort_key), lambda row: row["group"])
    ]


@pytest.mark.parametrize("min_slice_rows", [5, 10_000])
def test_window_columns_match_brute_force(spark, setting, records, min_slice_rows):
    setting(ordering.MIN_SLICE_ROWS_SETTING, min_slice_rows)
    df = spark.createDataFrame(pa.Table.from_pylist(records))
    scanned = OrderedGroups.of(df, ["group"], ["major", "minor"]).scan(
        place=ordering.row_position(),
        sum=ordering.sum_before("value"),
        total=ordering.group_total("value"),
        high=ordering.max_before("value"),
        low=ordering.min_before("value"),
        last=ordering.last_before("value"),
        before=ordering.lag_struct("value"),
        after=ordering.lead_struct("value"),
    )

    expected = {}
    for group in sorted_groups(records):
        for index, row in enumerate(group):
            preceding = [
                other["value"] for other in group[:index] if other["value"] is not None
            ]
            expected[row["minor"]] = row | {
                "place": index + 1,
                "sum": sum(preceding),
                "total": sum(other["value"] or 0 for other in group),
                "high": max(preceding, default=None),
                "low": min(preceding, default=None),
                "last": preceding[-1] if preceding else None,
                "before": {"value": group[index - 1]["value"]} if index else None,
                "after": (
                    {"value": group[index + 1]["value"]}
                    if row is not group[-1]
                    else None
                ),
            }
    assert {row["minor"]: row for row in rows(scanned.rows)} == expected


def test_scan_after_filter_uses_only_matching_rows(spark, tiny_slices):
    df = spark.range(1000).withColumn("group", F.lit("all"))
    first = OrderedGroups.of(df, ["group"], ["id"]).scan(place=ordering.row_position())
    second = first.where(F.col("place").isin(1, 2, 500, 1000)).scan(
        rank=ordering.row_position()
    )
    assert values(second.rows, "id", "rank") == [(0, 1), (1, 2), (499, 3), (999, 4)]


def test_skewed_group_is_split_across_partitions(spark, setting):
    setting(ordering.MIN_SLICE_ROWS_SETTING, 100)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_key = F.when(F.col("id") < 30_000, -1).otherwise(F.col("id"))
    df = spark.range(60_000).withColumn("group", group_key)
    ranked = (
        OrderedGroups.of(df, ["group"], ["id"]).scan(place=ordering.row_position()).rows
    )
    stats_df = ranked.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max("place")
    )
    partition_stats = rows(stats_df)
    assert max(stats["max(place)"] for stats in partition_stats) == 30_000
    assert max(stats["n"] for stats in partition_stats) < 6_000


def test_top_k_matches_brute_force(spark, records):
    df = spark.createDataFrame(pa.Table.from_pylist(records)).repartition(5)
    expected = [
        (row["minor"], rank)
        for group in sorted_groups(records)
        for rank, row in enumerate(group[:3], start=1)
    ]
    result = top_k(df, ["group"], ["major", "minor"], 3)
    assert values(result, "minor", "pos") == sorted(expected)
