"""Forecast daily demand per department as a linear trend with multiplicative weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    percentile,
    pmod,
    zeroifnull,
)

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 120
# A day is downweighted if it exceeds the local level by more than SPIKE_FACTOR * level +
# SPIKE_ITEMS. A sustained increase raises the level itself, so it keeps its full weight.
SPIKE_FACTOR = 2
SPIKE_ITEMS = 10
# Prior strength: shop-wide seasonality dominates until a department has more items than this.
PATTERN_PRIOR_ITEMS = 2000
# Regularizes the trend for short histories: the slope is halved when t has this standard deviation.
TREND_PRIOR_DAYS = 28


def forecast_demand(
    demand: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast demand from the `items` per `department_id` and `day` before `start_date`.

    Missing days count as 0. Returns `item_forecast` per `forecast_day`, along with `flat_mean`,
    the unweighted historical daily mean.
    """
    # t is the offset in days from `start_date`, so it is negative for historical data.
    history = (
        demand.withColumn("t", datediff("day", lit(start_date)))
        .filter("t < 0")
        .drop("day")
    )
    fitted = _fit_trend(
        _with_weekday_factor(_aggregate_by_weekday(_fill_missing_dates(history)))
    )
    forecast_sql = (
        "greatest(level + slope * t, 0) * nvl(try_element_at(pattern, pmod(t, 7)), 1)"
    )
    day_offsets = explode(lit(list(range(horizon_days))).cast("array<int>"))
    return fitted.withColumn("t", day_offsets).select(
        "department_id",
        date_add(lit(start_date), "t").alias("forecast_day"),
        expr(forecast_sql).alias("item_forecast"),
        "flat_mean",
    )


def _fill_missing_dates(history: DataFrame) -> DataFrame:
    """Zero-fill each department from the earliest date overall, adding value `y` and weight `w`."""
    return (
        history.select("department_id")
        .distinct()
        .withColumn("first", history.agg(F.min("t")).scalar())
        .withColumn("t", expr("explode(sequence(first, -1))"))
        .join(history, ["department_id", "t"], "left")
        .withColumn("y", zeroifnull("items"))
        .withColumn("w", F.pow(2, col("t") / HALF_LIFE_DAYS) * _outlier_weight())
    )


def _outlier_weight() -> Column:
    """Return 1 for a normal day, and downweight an isolated spike by the square of its excess.

    The local level is the greater of two rolling medians: over the surrounding week, and over the
    same weekday in the surrounding weeks.
    """
    week_window = Window.partitionBy("department_id").orderBy("t").rowsBetween(-3, 3)
    weekday_window = (
        Window.partitionBy("department_id", pmod("t", 7))
        .orderBy("t")
        .rowsBetween(-3, 3)
    )
    level = greatest(
        *(percentile("y", 0.5).over(window) for window in (week_window, weekday_window))
    )
    threshold = SPIKE_FACTOR * level + SPIKE_ITEMS
    return (threshold / greatest(col("y") - level, threshold)) ** 2


def _aggregate_by_weekday(daily_demand: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for weighted least squares per department and weekday."""
    return daily_demand.groupBy("department_id", expr("pmod(t, 7) AS weekday")).agg(
        expr("sum(y) AS items"),
        expr("count(*) AS days"),
        expr("sum(w) AS w"),
        expr("sum(w * t) AS wt"),
        expr("sum(w * t * t) AS wtt"),
        expr("sum(w * y) AS wy"),
        expr("sum(w * t * y) AS wty"),
    )


def _with_weekday_factor(weekday_stats: DataFrame) -> DataFrame:
    """Add `factor`, a weekday's demand relative to the department's daily mean."""
    department_window = Window.partitionBy("department_id")
    daily_mean = F.sum("wy").over(department_window) / F.sum("w").over(
        department_window
    )
    weekday_stats = weekday_stats.withColumn("expected", col("w") * daily_mean)
    shop_factor = expr("nvl(try_divide(sum(wy), sum(expected)), 1) AS shop")
    shop_seasonality = weekday_stats.groupBy("weekday").agg(shop_factor)
    prior_weight = PATTERN_PRIOR_ITEMS / 7
    factor = (col("wy") + prior_weight * col("shop")) / (col("expected") + prior_weight)
    return weekday_stats.join(shop_seasonality, "weekday").withColumn("factor", factor)


def _fit_trend(weekday_stats: DataFrame) -> DataFrame:
    """Fit items = (level + slope * t) * factor by weighted least squares, one row per department."""
    return (
        weekday_stats.groupBy("department_id")
        .agg(
            expr("sum(items) / sum(days) AS flat_mean"),
            expr("map_from_entries(collect_list((weekday, factor))) AS pattern"),
            expr("sum(factor * wt) / sum(factor * w) AS mean_t"),
            expr("sum(factor * wtt) / sum(factor * w) AS mean_tt"),
            expr("sum(wy) / sum(factor * w) AS mean_y"),
            expr("sum(wty) / sum(factor * w) AS mean_ty"),
        )
        .withColumn(
            "spread", expr(f"mean_tt - mean_t * mean_t + {TREND_PRIOR_DAYS**2}")
        )
        .withColumn("slope", expr("(mean_ty - mean_t * mean_y) / spread"))
        .withColumn("level", expr("mean_y - slope * mean_t"))
    )
