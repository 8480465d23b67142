"""Forecast daily task arrivals per tenant."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.functions.times import floor_div

# Exponential decay factor: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.75
# Pseudo-count added to each weekday, smoothing the weekly seasonality of low-volume tenants.
_WEEKDAY_PRIOR = 3.0


def forecast_arrivals(
    tasks: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Return `n_forecast` and `n_actual` per tenant for `horizon_days` days from `first_day`.

    The forecast uses only tasks created before `first_day`. It fits an exponentially weighted
    linear trend to all of the tenant's weekly totals, then distributes it by day-of-week share.
    """
    daily_df = tasks.groupBy(
        "tenant", F.to_date("created_at").alias("forecast_date")
    ).agg(F.count("*").alias("n_actual"))
    horizon = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1))
    )
    forecast_df = _fit_trend(daily_df, first_day).withColumn(
        "forecast_date", F.explode(horizon)
    )

    # Week -1 is the last observed week, centered four days before `first_day`.
    week = (F.datediff("forecast_date", F.lit(first_day)) - 3) / 7
    weekly_total = F.col("level") + F.col("slope") * (week - F.col("mid_week"))
    share = F.get("weekday_shares", F.weekday("forecast_date"))
    return forecast_df.join(daily_df, ["tenant", "forecast_date"], "left").select(
        "tenant",
        "forecast_date",
        F.coalesce("n_actual", F.lit(0)).alias("n_actual"),
        F.round(F.greatest(weekly_total, F.lit(0.0)) * share, 6).alias("n_forecast"),
    )


def _weekly_history(daily_df: DataFrame, first_day: date) -> DataFrame:
    """Return `total` and `by_weekday` counts for every week from a tenant's first to week -1."""
    week = floor_div(F.datediff("forecast_date", F.lit(first_day)), 7)
    history_df = daily_df.withColumn("week", week).where(F.col("week") < 0)
    weeks = F.sequence(F.min("week"), F.lit(-1))
    calendar_df = history_df.groupBy("tenant").agg(F.explode(weeks).alias("week"))
    count = F.coalesce("n_actual", F.lit(0))
    weekday = F.weekday("forecast_date")
    weekday_counts = [
        F.sum(F.when(weekday == day, count).otherwise(0)) for day in range(7)
    ]
    return (
        calendar_df.join(history_df, ["tenant", "week"], "left")
        .groupBy("tenant", "week")
        .agg(F.sum(count).alias("total"), F.array(*weekday_counts).alias("by_weekday"))
    )


def _fit_trend(daily_df: DataFrame, first_day: date) -> DataFrame:
    """Fit each tenant's weekly `level` at `mid_week`, trend `slope` and `weekday_shares`."""
    week, total = F.col("week"), F.col("total")
    weight = F.pow(F.lit(_WEEKLY_DECAY), -1 - week)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    week_variance = weighted_mean(week * week) - weighted_mean(week) ** 2
    slope = F.try_divide(
        weighted_mean(week * total) - weighted_mean(week) * weighted_mean(total),
        week_variance,
    )
    # Assume Poisson noise (variance near the mean) and shrink noisy slopes toward zero.
    slope_variance = F.try_divide(weighted_mean(total), week_variance * F.sum(weight))
    shrinkage_factor = F.try_divide(slope**2, slope**2 + slope_variance)
    smoothed_total = F.sum(weight * total) + 7 * _WEEKDAY_PRIOR
    weekday_totals = [
        F.sum(weight * F.col("by_weekday")[day]) + _WEEKDAY_PRIOR for day in range(7)
    ]
    shares = [weekday_total / smoothed_total for weekday_total in weekday_totals]
    return (
        _weekly_history(daily_df, first_day)
        .groupBy("tenant")
        .agg(
            weighted_mean(total).alias("level"),
            weighted_mean(week).alias("mid_week"),
            F.coalesce(slope * shrinkage_factor, F.lit(0.0)).alias("slope"),
            F.array(*shares).alias("weekday_shares"),
        )
    )
