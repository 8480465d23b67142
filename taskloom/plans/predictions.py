"""Jobs that fit models to historical workload data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from taskloom.defaults import EXPORT_TIME, FIRST_FORECAST_DAY, TRAINING_CUTOFF
from taskloom.models import anomalies, arrivals, runs, workloads
from taskloom.sources.inputs import Inputs


def predict_run_failure(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each run from `cutoff` onward, training on earlier runs.

    Features use only data available at run start. The true `label` is included for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    return runs.predict_failure(inputs.read("job_runs"), inputs.read("tasks"), cutoff)


def predict_run_duration(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of each run from `cutoff` onward, training on earlier runs.

    Useful for setting timeouts per tenant and type. `actual_seconds` is included for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    return runs.predict_duration(inputs.read("job_runs"), inputs.read("tasks"), cutoff)


def forecast_task_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 14
) -> DataFrame:
    """Forecast each tenant's new tasks for `days` days from `first_day`, for capacity planning.

    Only earlier tasks are used for training. `n_actual` is the observed count for the day.
    """
    return arrivals.forecast_arrivals(
        Inputs(spark, data_dir).read("tasks"), first_day, days
    )


def cluster_tenant_workloads(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, min_tasks: int = 10
) -> DataFrame:
    """Cluster tenants by hourly load profile, so that those with different peaks can share workers.

    Tenants with fewer than `min_tasks` tasks have too little data to profile and are excluded.
    """
    profiles = workloads.hourly_profiles(
        Inputs(spark, data_dir).read("tasks"), min_tasks
    )
    return workloads.cluster_profiles(profiles, clusters)


def detect_workload_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORT_TIME,
    threshold: float = 4.0
) -> DataFrame:
    """Flag hours when a tenant's task volume, failure rate or latency deviates from its baseline.

    Returns one row per tenant, hour and metric, with the observed and expected values. `score` is
    the residual in standard deviations, and `is_anomaly` is true when it reaches `threshold`.
    """
    inputs = Inputs(spark, data_dir)
    residuals = (
        anomalies.volume_residuals(inputs.read("tasks"), as_of)
        .unionByName(anomalies.failure_residuals(inputs.read("job_runs"), as_of))
        .unionByName(anomalies.latency_residuals(inputs.read("service_log"), as_of))
    )
    return anomalies.flag_anomalies(residuals, threshold)
