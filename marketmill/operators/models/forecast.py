"""Forecast daily revenue using a linear trend with multiplicative weekly and yearly seasonality.

Sales are pre-aggregated to one row per day, so every window is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.columns import alias_columns
from marketmill.functions.numbers import MONEY

# Prior standard deviation of the seasonal factors around 1. Noisier data needs more observations to shift a factor.
SEASONAL_SPREAD = 0.15


def forecast_revenue(
    daily: DataFrame, horizon: int = 30, test_percent: int = 20
) -> DataFrame:
    """Forecast `revenue_daily` for a trailing holdout period (`test` split) and the next days (`future` split).

    Each split has its own model, fitted only on the days before it. Days without sales count as 0.
    """
    test_days = F.expr(f"history_days * {test_percent} div 100")
    is_test = F.col("split") == "test"
    index = F.col("index")
    is_train = index < F.col("history_days") - F.when(is_test, test_days).otherwise(0)
    split_window = Window.partitionBy("split")
    observed = F.col("seen")

    days = (
        _build_calendar(daily.dropna(), horizon)
        .withColumn("split", F.explode(F.lit(["test", "future"])))
        .where(~is_test | (index < F.col("history_days")))
        .withColumn("seen", F.when(is_train, F.col("actual_revenue").cast("double")))
        .withColumn("level", F.avg(observed).over(split_window))
    )
    trend = (
        F.regr_intercept(observed, index).over(split_window)
        + F.regr_slope(observed, index).over(split_window) * index
    )
    days = days.withColumn("trend", F.greatest(F.coalesce(trend, "level"), F.lit(0.0)))
    residual_variance = F.avg((observed - F.col("trend")) ** 2).over(split_window)
    days = days.withColumn(
        "prior", F.try_divide(residual_variance, F.col("level") * SEASONAL_SPREAD**2)
    )

    def seasonal_factor(*season_keys: Column) -> Column:
        season_window = Window.partitionBy("split", *season_keys)
        prior = F.col("prior")
        expected = F.sum(F.when(is_train, F.col("trend"))).over(season_window)
        return F.coalesce(
            F.try_divide(F.sum(observed).over(season_window) + prior, expected + prior),
            F.lit(1.0),
        )

    weekly = seasonal_factor(F.dayofweek("forecast_date"))
    yearly = seasonal_factor(
        F.month("forecast_date"), F.ceil(F.dayofmonth("forecast_date") / 7)
    )
    return (
        days.withColumn(
            "forecast_revenue", F.greatest(F.col("trend") * weekly * yearly, F.lit(0.0))
        )
        .where(~is_train)
        .select("forecast_date", "split", "actual_revenue", "forecast_revenue")
    )


def _build_calendar(daily: DataFrame, horizon: int) -> DataFrame:
    """Build a date spine from the first sale to `horizon` days after the last, with a zero-based `index`."""
    day = F.col("purchase_date")
    global_window = Window.partitionBy()
    days_to_next = F.coalesce(
        F.datediff(F.lead(day).over(Window.orderBy(day)), day), F.lit(horizon + 1)
    )
    spans = daily.withColumns(
        {
            "first_day": F.min(day).over(global_window),
            "last_day": F.max(day).over(global_window),
            "span": days_to_next,
        }
    )
    date = F.date_add(day, "step")
    revenue = F.when(F.col("step") == 0, F.col("daily_revenue")).when(
        date < F.col("last_day"), 0
    )
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        *alias_columns(
            forecast_date=date,
            actual_revenue=revenue.cast(MONEY),
            index=F.datediff(date, "first_day"),
            history_days=F.datediff("last_day", "first_day") + 1,
        )
    )


def build_backtest_report(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the forecast and of a baseline that predicts the training mean."""
    test_df = forecast.where(F.col("split") == "test")
    cutoff = F.lit(test_df.agg(F.min("forecast_date")).first()[0]).cast("date")
    train_df = daily.dropna().where(F.col("purchase_date") < cutoff)
    baseline = train_df.agg(
        F.sum("daily_revenue").cast("double")
        / F.datediff(cutoff, F.min("purchase_date"))
    ).first()[0]

    def rmse(predicted: Column) -> Column:
        return F.sqrt(F.avg((predicted - F.col("actual_revenue").cast("double")) ** 2))

    return test_df.agg(
        *alias_columns(
            test_days=F.count("*"),
            rmse=rmse(F.col("forecast_revenue")),
            baseline_rmse=rmse(F.lit(baseline)),
        )
    )
