"""Evaluate the models on held-out data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskloom import plans
from taskloom.defaults import FIRST_FORECAST_DAY, TRAINING_CUTOFF
from taskloom.models.anomalies import flag_anomalies
from taskloom.models.arrivals import forecast_arrivals
from taskloom.models.runs import predict_duration, predict_failure, with_failures_before
from taskloom.sources.inputs import Inputs
from tests.build import DAY, HOUR, MINUTE, NOW, run, task, utc
from tests.compare import assert_same_rows, rows, run_sql, values


@pytest.fixture(scope="module")
def inputs(spark, larger_dir) -> Inputs:
    return Inputs(spark, larger_dir)


@pytest.fixture(scope="module")
def past_runs(larger_dir) -> list[dict]:
    sql = "FROM job_runs WHERE started_at < '2024-01-01' AND finished_at < '2024-01-01'"
    return rows(run_sql(sql, larger_dir))


def test_failure_model_beats_base_rate_without_leakage(spark, inputs, past_runs):
    runs = inputs.read("job_runs")
    predicted = plans.predict_run_failure(spark, inputs.folder)
    assert (
        predicted.count() == runs.where(F.col("started_at") >= TRAINING_CUTOFF).count()
    )
    assert all(0 <= p_fail <= 1 for p_fail in values(predicted, "p_fail"))
    base_rate = fmean(
        r["state"] == "failed" for r in past_runs if r["state"] in ("failed", "done")
    )
    labelled = values(predicted.dropna(), "label", "p_fail")
    brier_score = fmean((p_fail - label) ** 2 for label, p_fail in labelled)
    assert brier_score < 0.8 * fmean((base_rate - label) ** 2 for label, _ in labelled)

    is_later = F.greatest("started_at", "finished_at") >= utc("2024-01-15")
    relabelled = runs.withColumn(
        "state", F.when(is_later, "failed").otherwise(F.col("state"))
    )
    repredicted = predict_failure(
        relabelled.repartition(3), inputs.read("tasks"), TRAINING_CUTOFF
    )
    is_earlier = F.col("started_at") <= utc("2024-01-15")
    assert_same_rows(
        *(df.where(is_earlier).drop("label") for df in (repredicted, predicted))
    )


def test_failures_before_counts_only_failures_finished_before_run_start(frame):
    intervals = [(0, 1), (1, 9), (2, 3), (5, 4), (6, 7)]
    runs = [
        run(run_id, 1, NOW + start * HOUR, finished_at=NOW + end * HOUR, state="failed")
        for run_id, (start, end) in enumerate(intervals)
    ]
    counts = values(
        with_failures_before(frame("job_runs", *runs)), "id", "failures_before"
    )
    assert [count for _, count in counts] == [0, 0, 1, 2, 3]


def test_duration_model_beats_global_mean_without_leakage(spark, inputs, past_runs):
    successes = [row for row in past_runs if row["state"] == "done"]
    durations = [
        (row["finished_at"] - row["started_at"]).total_seconds() for row in successes
    ]
    baseline = fmean(math.log(value) for value in durations if value > 0)
    predicted = plans.predict_run_duration(spark, inputs.folder)
    assert all(0 < value < math.inf for value in values(predicted, "predicted_seconds"))
    y_true, y_pred = np.log(
        values(predicted.dropna(), "actual_seconds", "predicted_seconds")
    ).T
    assert np.abs(y_pred - y_true).mean() < 0.4 * np.abs(baseline - y_true).mean()

    masked_end = F.when(F.col("finished_at") < TRAINING_CUTOFF, F.col("finished_at"))
    masked_runs = (
        inputs.read("job_runs").withColumn("finished_at", masked_end).repartition(3)
    )
    repredicted = predict_duration(masked_runs, inputs.read("tasks"), TRAINING_CUTOFF)
    assert_same_rows(
        repredicted.drop("actual_seconds"), predicted.drop("actual_seconds")
    )


@pytest.mark.parametrize("n_past_runs", [0, 1])
def test_predicts_for_new_tenants_with_minimal_training_data(spark, data, n_past_runs):
    start = utc("2023-12-01")
    history = [run(0, 0, start, finished_at=start + MINUTE, state="done", tenant="")][
        :n_past_runs
    ]
    data.add(job_runs=[*history, run(1, 1, NOW, tenant="newcomer")])
    [p_fail] = values(plans.predict_run_failure(spark, data.path), "p_fail")
    [seconds] = values(
        plans.predict_run_duration(spark, data.path), "predicted_seconds"
    )
    assert 0 <= p_fail <= 1 and 0 < seconds < math.inf


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, inputs):
    tasks = inputs.read("tasks")
    counts = Counter((row["tenant"], row["created_at"].date()) for row in rows(tasks))
    forecast = plans.forecast_task_arrivals(spark, inputs.folder)
    known_tenants = {tenant for tenant, day in counts if day < FIRST_FORECAST_DAY}
    assert forecast.count() == 14 * len(known_tenants)
    error = naive_error = 0
    for tenant, day, actual, predicted in values(forecast, *forecast.columns):
        assert actual == counts[tenant, day] and predicted >= 0
        same_weekday = date(2024, 1, 10 + (day.day - 10) % 7)
        error += (predicted - actual) ** 2
        naive_error += (counts[tenant, same_weekday] - actual) ** 2
    assert error < 0.8 * naive_error

    history = tasks.where(F.col("created_at") < utc("2024-01-17"))
    history_only_forecast = forecast_arrivals(history, FIRST_FORECAST_DAY, 14)
    assert_same_rows(history_only_forecast.drop("n_actual"), forecast.drop("n_actual"))


def test_forecast_uses_full_history(frame):
    def run_forecast(*ages_in_weeks: int) -> list[float]:
        timestamps = (utc("2024-01-16") - 7 * age * DAY for age in ages_in_weeks)
        tasks = frame(
            "tasks", *(task(n, created_at=ts) for n, ts in enumerate(timestamps))
        )
        return values(forecast_arrivals(tasks, FIRST_FORECAST_DAY, 1), "n_forecast")

    assert run_forecast(0, 20) != run_forecast(0, 13, 20)


def test_anomaly_scores_change_smoothly_with_history_length(spark):
    hourly_rows = [
        (n, "any", 5, 3.0 * (-1) ** hour) for n in range(6, 70) for hour in range(n)
    ]
    residuals = spark.createDataFrame(
        hourly_rows, ["tenant", "metric", "n_rows", "residual"]
    )
    max_scores = (
        flag_anomalies(residuals, 4)
        .groupBy("tenant")
        .agg(F.max("score").alias("score"))
    )
    deltas = np.diff([score for _, score in values(max_scores, "tenant", "score")])
    assert -0.1 < deltas.min() <= deltas.max() < 0


def test_tenants_are_assigned_to_nearest_centroid(spark, inputs):
    histograms = defaultdict(lambda: np.zeros(24))
    for tenant, created_at in values(inputs.read("tasks"), "tenant", "created_at"):
        histograms[tenant][created_at.hour] += 1
    result = plans.cluster_tenant_workloads(spark, inputs.folder)
    columns = zip(*values(result, *result.columns), strict=True)
    tenants, task_counts, labels, distances = map(np.array, columns)
    assert list(tenants) == sorted(
        tenant for tenant in histograms if histograms[tenant].sum() >= 10
    )
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]

    profiles = (
        np.array([histograms[tenant] for tenant in tenants]) / task_counts[:, None]
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(centroid_distances.argmin(axis=1)) == list(labels)
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert_same_rows(plans.cluster_tenant_workloads(spark, inputs.folder), result)


@pytest.mark.parametrize(
    ("peaks", "clusters"), [([5, 5], [0, 0]), ([9, 3, 9, 9, 1], [0, 1, 0, 0, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, data, peaks, clusters):
    tasks = [
        task(number, tenant=f"t{tenant}", created_at=NOW + peak * HOUR)
        for tenant, peak in enumerate(peaks)
        for number in range(10 + tenant)
    ]
    result = plans.cluster_tenant_workloads(spark, data.add(tasks=tasks))
    assert [label for _, label in values(result, "tenant", "cluster_no")] == clusters


def test_detects_injected_anomalies_with_few_false_positives(spark, data):
    """Inject four anomalous hours into four weeks of synthetic data with a daytime peak."""
    rng, start = random.Random(0), NOW - 28 * DAY
    surge, outage, failing, slow = (
        start + day * DAY + 12 * HOUR for day in (5, 10, 15, 20)
    )
    tasks, runs, log = [], [], []
    for hour in (start + n * HOUR for n in range(28 * 24)):
        baseline_count = rng.binomialvariate(
            1000, 0.03 if 8 <= hour.hour < 18 else 0.004
        )
        for _ in range({surge: 90, outage: 0}.get(hour, baseline_count)):
            has_failed = rng.random() < (0.9 if hour == failing else 0.1)
            latency = int(rng.lognormvariate(5 if hour == slow else 3, 0.5))
            tasks.append(task(len(tasks), created_at=hour))
            state = "failed" if has_failed else "done"
            runs.append(run(len(runs), 0, hour, finished_at=hour, state=state))
            line = {"tenant": "acme", "int_id": str(len(log)), "message": "response"}
            log.append(line | {"logged_at": hour, "latency_ms": latency})

    data.add(tasks=tasks, job_runs=runs, service_log=log)
    hourly_scores = plans.detect_workload_anomalies(spark, data.path)
    flagged = set(values(hourly_scores.where("is_anomaly"), "hour_start", "metric"))
    injected = {
        (surge, "task_volume"),
        (outage, "task_volume"),
        (failing, "failure_rate"),
    }
    assert flagged >= injected | {(slow, "latency_ms")}
    assert len(flagged) <= 6
