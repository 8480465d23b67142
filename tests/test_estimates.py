"""Tests comparing sketches and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from taskloom import plans
from taskloom.operators import sketches
from taskloom.operators.audit_review import stratified_sample
from taskloom.plain_sql import load_plain_sql
from tests.build import MICRO, NOW
from tests.compare import assert_same_rows, rows, run_sql, values


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_duration_quantiles_are_observed_values_within_rank_error(spark, folder):
    durations = defaultdict(list)
    for run in rows(run_sql("FROM job_runs WHERE finished_at >= started_at", folder)):
        month = run["started_at"].date().replace(day=1)
        durations[run["tenant"], month].append(
            (run["finished_at"] - run["started_at"]) // MICRO
        )
    for row in rows(plans.approx_run_duration_quantiles(spark, folder)):
        exact = sorted(durations.pop((row["tenant"], row["month_start"])))
        assert row["n_runs"] == len(exact)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_us"]
            assert estimate in exact
            assert 100 * bisect_left(exact, estimate) <= (percentile + 1) * len(exact)
            assert 100 * bisect_right(exact, estimate) >= (percentile - 1) * len(exact)
    assert not durations


def test_polled_tasks_are_counted_over_trailing_week(spark, folder):
    daily_ids = defaultdict(list)
    for lookup in rows(run_sql(load_plain_sql("lookups"), folder)):
        daily_ids[lookup["tenant"], lookup["received_at"].date()].append(lookup["id"])
    estimates = rows(plans.approx_distinct_polled_tasks(spark, folder))
    assert sorted((row["tenant"], row["lookup_date"]) for row in estimates) == sorted(
        daily_ids
    )
    for row in estimates:
        days = (row["lookup_date"] - timedelta(days=offset) for offset in range(7))
        week_ids = [
            task_id for day in days for task_id in daily_ids[row["tenant"], day]
        ]
        assert row["n_lookups"] == len(week_ids)
        assert row["approx_tasks"] == pytest.approx(len(set(week_ids)), rel=0.05, abs=2)


def test_reports_all_hot_tasks_and_no_cold_tasks(spark, folder):
    lookups = rows(run_sql(load_plain_sql("lookups"), folder))
    exact = Counter((lookup["tenant"], lookup["id"]) for lookup in lookups)
    total = exact.total()
    estimates = rows(plans.approx_hot_tasks(spark, folder))
    reported = {(row["tenant"], row["id"]): row for row in estimates}
    assert reported.keys() >= {
        task_key for task_key, count in exact.items() if count >= 0.005 * total
    }
    for task_key, row in reported.items():
        assert row["n_total"] == total
        assert exact[task_key] >= 0.0025 * total
        assert abs(row["approx_lookups"] - exact[task_key]) <= 0.0025 * total


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    """Use 400,000 lookups: 2,000 for task 0, 999 for task 1, and one for every other task."""
    permuted_id = F.col("id") * 7919 % 400_000
    task_number = (
        F.when(permuted_id < 2000, 0).when(permuted_id < 2999, 1).otherwise(permuted_id)
    )
    lookups = spark.range(400_000).select(
        F.lit("acme").alias("tenant"),
        F.format_string("%036d", task_number).alias("id"),
        F.lit(NOW).alias("received_at"),
    )
    [(task_id, count)] = values(
        sketches.find_hot_tasks(lookups, 0.005), "id", "approx_lookups"
    )
    assert int(task_id) == 0 and abs(count - 2000) <= 1000
    [estimate] = values(
        sketches.estimate_distinct_polled_ids(lookups, 7), "approx_tasks"
    )
    assert estimate == pytest.approx(397_003, rel=0.05)


def test_samples_up_to_twenty_distinct_rows_per_stratum(spark, folder):
    strata = defaultdict(list)
    sample_numbers = defaultdict(list)
    for entry in rows(run_sql("SELECT DISTINCT * FROM task_audit", folder)):
        strata[entry["tenant"], entry["operation"]].append(entry)
    sizes = {stratum: len(entries) for stratum, entries in strata.items()}
    for row in rows(plans.sample_audit_entries(spark, folder)):
        stratum = row["tenant"], row["operation"]
        sample_numbers[stratum].append(row.pop("sample_no"))
        assert row.pop("stratum_size") == sizes[stratum]
        assert row.pop("sample_weight") == sizes[stratum] / min(sizes[stratum], 20)
        strata[stratum].remove(row)
    for stratum, size in sizes.items():
        assert sorted(sample_numbers[stratum]) == list(range(1, min(size, 20) + 1))


def test_sampling_is_uniform_and_ignores_row_order_and_duplicates(spark):
    df = spark.range(5000).selectExpr("id % 500 AS stratum", "id div 500 AS row")
    sample = stratified_sample(df, ["stratum"], 2, seed=0)
    sample_counts = Counter(values(sample, "row"))
    assert all(65 <= sample_counts[row] <= 135 for row in range(10))

    shuffled_df = df.union(df.where("row = 3")).repartition(7)
    assert_same_rows(stratified_sample(shuffled_df, ["stratum"], 2, seed=0), sample)
    assert not stratified_sample(df, ["stratum"], 2, seed=1).exceptAll(sample).isEmpty()
