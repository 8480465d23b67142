"""Detect hours in which a tenant's workload deviates from its baseline.

Each metric has a baseline `expected` value and a `residual` that is approximately standard normal
under sampling noise alone. Real data is overdispersed, because tasks arrive in bursts and retries
fail together, so residuals are then scaled by a per-tenant estimate of their standard deviation.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskloom.domain import RUN_RESULTS
from taskloom.functions.times import timestamp_literal
from taskloom.operators.traffic import get_response_lines

# Days on either side included in the moving average of daily volume.
_LEVEL_RADIUS_DAYS = 14
# Row count at which an hour gets half the maximum weight in the residual scale estimate.
_HALF_WEIGHT_ROWS = 3
# Prior weight, in hours, that shrinks the residual scale toward 1 for short histories.
_PRIOR_HOURS = 24
# Floor on the standard deviation of log latency, so that constant latency can still be scored.
_MIN_LATENCY_SPREAD = 0.1
# Interquartile range of the standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349


def _half_poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return half the Poisson deviance of a count."""
    log_ratio = F.when(observed > 0, F.log(observed / expected)).otherwise(0)
    return observed * log_ratio - observed + expected


def _deviance_residual(raw_residual: Column, half_deviance: Column) -> Column:
    return F.signum(raw_residual) * F.sqrt(F.greatest(2 * half_deviance, F.lit(0.0)))


def _select_metric(
    hourly_df: DataFrame,
    metric_name: str,
    observed: Column,
    expected: Column,
    residual: Column,
) -> DataFrame:
    return hourly_df.select(
        "tenant",
        "hour_start",
        F.lit(metric_name).alias("metric"),
        "n_rows",
        observed.cast("double").alias("observed"),
        expected.alias("expected"),
        residual.alias("residual"),
    )


def _aggregate_hourly(
    df: DataFrame, timestamp_col: str, as_of: datetime, *aggregates: Column
) -> DataFrame:
    """Aggregate by tenant and hour, including only hours completed by `as_of`."""
    history_df = df.where(
        F.col(timestamp_col) < F.date_trunc("hour", timestamp_literal(as_of))
    )
    grouped = history_df.groupBy(
        "tenant", F.date_trunc("hour", timestamp_col).alias("hour_start")
    )
    return grouped.agg(F.count("*").alias("n_rows"), *aggregates)


def _daily_volumes(tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Return the new task `total` and 24 hourly `counts` for every day since a tenant's first."""
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct(F.hour("hour_start"), "n_rows"))
    )
    active_days_df = (
        _aggregate_hourly(tasks, "created_at", as_of)
        .groupBy("tenant", F.to_date("hour_start").alias("day"))
        .agg(counts_by_hour.alias("by_hour"), F.sum("n_rows").alias("total"))
    )
    all_days = F.explode(
        F.sequence(
            F.min("day"), F.to_date(timestamp_literal(as_of) - timedelta(hours=1))
        )
    )
    calendar_df = active_days_df.groupBy("tenant").agg(all_days.alias("day"))
    counts = [
        F.coalesce(F.try_element_at("by_hour", F.lit(h)), F.lit(0)) for h in range(24)
    ]
    daily_df = calendar_df.join(active_days_df, ["tenant", "day"], "left").fillna(
        {"total": 0}
    )
    return daily_df.select("tenant", "day", "total", F.array(*counts).alias("counts"))


def _with_baseline_volume(daily_df: DataFrame) -> DataFrame:
    """Add each day's baseline volume (`usual_total`) and the tenant's 24 hour-of-day `shares`.

    Add-one smoothing keeps every expected value above zero.
    """
    tenant_window = Window.partitionBy("tenant")
    rolling_window = tenant_window.orderBy("day").rowsBetween(
        -_LEVEL_RADIUS_DAYS, _LEVEL_RADIUS_DAYS
    )
    smoothed_total = F.sum("total").over(tenant_window) + 24
    shares = [
        (F.sum(F.col("counts")[h]).over(tenant_window) + 1) / smoothed_total
        for h in range(24)
    ]
    baseline_df = daily_df.withColumns(
        {
            "level": (F.sum("total").over(rolling_window) + 1)
            / F.count("*").over(rolling_window),
            "mean": F.avg("total").over(tenant_window),
            "shares": F.array(*shares),
        }
    )
    weekday_window = Window.partitionBy("tenant", F.weekday("day"))
    expected_total = F.count("*").over(weekday_window) * F.col("mean")
    weekday_factor = (F.sum("total").over(weekday_window) + 1) / (expected_total + 1)
    return baseline_df.withColumn("usual_total", F.col("level") * weekday_factor)


def volume_residuals(tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Return task volume residuals for every hour since a tenant's first day, even empty hours.

    The expected count is the centered moving average of daily volume, multiplied by the tenant's
    day-of-week factor and hour-of-day share.
    """
    hourly_df = (
        _with_baseline_volume(_daily_volumes(tasks, as_of))
        .select("*", F.posexplode("counts").alias("hour", "n_rows"))
        .withColumn(
            "hour_start",
            F.timestamp_add("HOUR", "hour", F.col("day").cast("timestamp")),
        )
        .where(F.col("hour_start") < F.date_trunc("hour", timestamp_literal(as_of)))
    )
    observed = F.col("n_rows")
    expected = F.col("usual_total") * F.get("shares", F.col("hour"))
    residual = _deviance_residual(
        observed - expected, _half_poisson_deviance(observed, expected)
    )
    return _select_metric(hourly_df, "task_volume", observed, expected, residual)


def failure_residuals(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Compare the failure rate of runs finished in each hour with the tenant's overall rate."""
    finished_runs = runs.where(F.col("state").isin(*RUN_RESULTS))
    n_failed = F.count_if(F.col("state") == "failed")
    hourly_df = _aggregate_hourly(
        finished_runs, "finished_at", as_of, n_failed.alias("bad")
    )
    n = F.col("n_rows")
    failures = F.col("bad")
    rate = F.col("rate")
    tenant_window = Window.partitionBy("tenant")
    hourly_df = hourly_df.withColumn(
        "rate",
        (F.sum(failures).over(tenant_window) + 1) / (F.sum(n).over(tenant_window) + 2),
    )
    half_deviance = _half_poisson_deviance(failures, n * rate) + _half_poisson_deviance(
        n - failures, n * (1 - rate)
    )
    return _select_metric(
        hourly_df,
        "failure_rate",
        failures / n,
        rate,
        _deviance_residual(failures - n * rate, half_deviance),
    )


def latency_residuals(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each hour's geometric mean latency (ms) with the tenant's overall geometric mean."""
    responses_df = get_response_lines(log_df).where(F.col("latency_ms") >= 0)
    # Use decimals so that the sums do not depend on row order.
    log_ms = F.log1p("latency_ms").cast("decimal(8, 6)")
    sums = F.sum(log_ms).alias("total"), F.sum(log_ms * log_ms).alias("squares")
    hourly_df = _aggregate_hourly(responses_df, "logged_at", as_of, *sums)

    def tenant_mean(sum_col: str) -> Column:
        tenant_window = Window.partitionBy("tenant")
        return F.sum(sum_col).over(tenant_window).cast("double") / F.sum("n_rows").over(
            tenant_window
        )

    variance = F.greatest(
        tenant_mean("squares") - tenant_mean("total") ** 2,
        F.lit(_MIN_LATENCY_SPREAD**2),
    )
    hourly_df = hourly_df.withColumns(
        {"usual": tenant_mean("total"), "variance": variance}
    )
    hourly_mean = F.col("total").cast("double") / F.col("n_rows")
    residual = (hourly_mean - F.col("usual")) * F.sqrt(
        F.col("n_rows") / F.col("variance")
    )
    return _select_metric(
        hourly_df, "latency_ms", F.expm1(hourly_mean), F.expm1("usual"), residual
    )


def flag_anomalies(residuals: DataFrame, threshold: float) -> DataFrame:
    """Add `score` and `is_anomaly`. Hours with no rows are kept only if they are anomalous.

    Residuals are scaled by a standard deviation estimated from the interquartile range of all
    hours, weighted by row count, which is robust to outliers. The scale is floored at 1, the value
    expected from sampling noise alone.
    """
    residual = F.col("residual")
    is_active = F.col("n_rows") > 0
    candidates = residuals.where(is_active | (F.abs(residual) >= threshold))
    metric_window = Window.partitionBy("tenant", "metric")
    weight = F.col("n_rows") / (F.col("n_rows") + _HALF_WEIGHT_ROWS)
    quartiles = F.percentile(residual, [0.25, 0.75], F.ceil(100 * weight)).over(
        metric_window
    )
    shrinkage_factor = F.sum(weight).over(metric_window) / (
        F.sum(weight).over(metric_window) + _PRIOR_HOURS
    )
    scale = 1 + shrinkage_factor * (
        (quartiles[1] - quartiles[0]) / _STANDARD_NORMAL_IQR - 1
    )
    scored_df = candidates.withColumn("score", residual / F.greatest(scale, F.lit(1.0)))
    flagged_df = scored_df.withColumn("is_anomaly", F.abs("score") >= threshold).drop(
        "residual"
    )
    return flagged_df.where(is_active | F.col("is_anomaly"))
