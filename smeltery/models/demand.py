"""Forecast monthly demand per product category with a linear trend and multiplicative seasonality.

Seasonal factors are pooled across categories, because a small category's monthly data is mostly
noise. All months are used, with weights that decay exponentially with age. The fit is robust: it is
initialized from rolling medians and iteratively reweighted to downweight outliers, such as months
with a mistyped quantity. After the first aggregation, data size depends only on the number of
categories and months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    median,
    nullif,
    percentile,
    pmod,
    sequence,
    try_divide,
)

from smeltery.functions.dates import month_number, month_start
from smeltery.functions.numbers import zero_if_null, total
from smeltery.functions.text import match_key
from smeltery.storage.scratch import materialize

# Half-lives, in months, of the observation weights in the trend and seasonality fits.
TREND_HALF_LIFE = 9
SEASON_HALF_LIFE = 36

_FIT_ITERATIONS = 2
# A month's weight is halved when its residual is this multiple of the category's typical monthly
# units, or of the expected units if those are larger.
_OUTLIER_ERROR_SCALE = 1.5


def forecast_category_demand(
    sales: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Return forecast and actual units for `horizon_months` months starting at `first_month`.

    `sales` is the denormalized sales table. The model is fit only on rows before `first_month`.
    """
    month = col("month")
    totals = sales.groupBy(
        match_key("category").alias("category"),
        (month_number("order_date") - month_number(lit(first_month))).alias("month"),
    ).agg(total("quantity").alias("units"))
    totals = materialize(totals.dropna(), "demand")
    fit_df = _initialize_fit(_fill_missing_months(totals.where(month < 0)))
    for _ in range(_FIT_ITERATIONS):
        fit_df = _fit_trends(_fit_seasonality(fit_df))
    fit_df = materialize(fit_df, "demand")

    trends = fit_df.select("category", "level", "slope").distinct()
    future_df = trends.withColumn(
        "month", explode(sequence(lit(0), lit(horizon_months - 1)))
    )
    forecast = (col("level") + col("slope") * month) * coalesce("factor", lit(1.0))
    return (
        future_df.withColumn("season", _month_of_year())
        .join(
            fit_df.select(_month_of_year().alias("season"), "factor").distinct(),
            "season",
            "left",
        )
        .join(totals, ["category", "month"], "left")
        .select(
            "category",
            add_months(month_start(lit(first_month)), month).alias("forecast_month"),
            zero_if_null("units").alias("actual_units"),
            F.round(greatest(forecast, lit(0.0)), 3).alias("forecast_units"),
        )
    )


def _fill_missing_months(totals: DataFrame) -> DataFrame:
    """Zero-fill the months without sales after each category's first sale.

    Once no category has had a sale for a year, further months count as missing data rather than
    zero demand. A placeholder date therefore adds a few zero months instead of a century of them.
    """
    next_12_months = sequence("month", least(col("month") + 11, lit(-1)))
    covered_months = totals.select(explode(next_12_months).alias("month")).distinct()
    month_ranges = totals.groupBy("category").agg(
        sequence(F.min("month"), lit(-1)).alias("months")
    )
    calendar = month_ranges.select("category", explode("months").alias("month")).join(
        covered_months, "month"
    )
    filled_df = calendar.join(totals, ["category", "month"], "left")
    return filled_df.withColumn("units", zero_if_null("units").cast("double"))


def _initialize_fit(history: DataFrame) -> DataFrame:
    category_window = Window.partitionBy("category")
    rolling_window = category_window.orderBy("month").rangeBetween(-6, 6)
    median_units = median(F.abs(nullif("units", lit(0.0)))).over(category_window)
    return history.withColumns(
        {
            "usual": coalesce(median_units, lit(1.0)),
            "trend": greatest(percentile("units", 0.5).over(rolling_window), lit(0.0)),
            "factor": lit(1.0),
        }
    )


def _fit_seasonality(fit_df: DataFrame) -> DataFrame:
    """Estimate each calendar month's seasonal factor as the weighted ratio of units to trend."""
    season_window = _full_partition_window(
        Window.partitionBy(_month_of_year()).orderBy("category", "month")
    )
    weight = _observation_weight(SEASON_HALF_LIFE)
    actual, expected = (
        F.sum(weight * col(name)).over(season_window) for name in ("units", "trend")
    )
    factor = coalesce(try_divide(actual, expected), lit(1.0))
    return fit_df.withColumn("factor", greatest(factor, lit(0.0)))


def _fit_trends(fit_df: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line to each category's deseasonalized monthly units."""
    category_window = _full_partition_window(
        Window.partitionBy("category").orderBy("month")
    )
    x = col("month")
    y = zero_if_null(try_divide("units", "factor"))
    weight = col("weight")
    means = {
        name: try_divide(
            F.sum(weight * term).over(category_window),
            F.sum(weight).over(category_window),
        )
        for name, term in {"x": x, "y": y, "xx": x * x, "xy": x * y}.items()
    }
    weighted_df = fit_df.withColumn(
        "weight", _observation_weight(TREND_HALF_LIFE) * col("factor")
    )
    return (
        weighted_df.withColumns(means)
        # The + 1 regularizes the slope toward zero when there are only a month or two of data.
        .withColumn("slope", expr("coalesce((xy - x * y) / (xx - x * x + 1), 0)"))
        .withColumn("level", expr("coalesce(y - slope * x, 0)"))
        .withColumn("trend", expr("greatest(level + slope * month, 0)"))
        .drop("weight", *means)
    )


def _observation_weight(half_life: int) -> Column:
    expected = col("trend") * col("factor")
    scaled_residual = (col("units") - expected) / (
        _OUTLIER_ERROR_SCALE * greatest(expected, "usual")
    )
    return F.pow(2.0, col("month") / half_life) / (1 + F.pow(scaled_residual, 4))


def _month_of_year() -> Column:
    return pmod("month", lit(12))


def _full_partition_window(ordered_window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition. The fixed order keeps float sums deterministic."""
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
