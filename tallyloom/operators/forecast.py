"""Daily demand forecast per package: linear trend plus day-of-week offsets.

For every package the daily mean seats in use ``y`` on calendar day ``t``
is fitted by ordinary least squares, ``y = a + b * t``, from the grouped
sums n, Σt, Σy, Σt², Σty (one aggregation, so any number of packages and
days fit in parallel).  The mean residual per weekday gives a weekly
offset.  The forecast for each of the ``horizon`` days after a package's
last observed day is ``a + b * t + offset(weekday)``, floored at zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = F.lit("1970-01-01").cast("date")


def daily_in_use(dated_samples: DataFrame) -> DataFrame:
    """Mean seats in use per (package, log_date) from dated samples."""
    in_use = F.col("total").cast("long") - F.col("available").cast("long")
    return dated_samples.groupBy("package", "log_date").agg(F.avg(in_use).alias("in_use"))


def fit_trend(daily: DataFrame) -> DataFrame:
    """Per package: ``n_days, intercept, slope, last_date`` of the least-squares line."""
    t = F.datediff("log_date", EPOCH).cast("double")
    y = F.col("in_use")
    sums = daily.groupBy("package").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"),
        F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"),
        F.sum(t * y).alias("sty"),
        F.max("log_date").alias("last_date"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
    slope = F.coalesce(slope, F.lit(0.0))
    return sums.select(
        "package",
        F.col("n").cast("long").alias("n_days"),
        ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"),
        slope.alias("slope"),
        "last_date",
    )


def weekday_offsets(daily: DataFrame, trend: DataFrame) -> DataFrame:
    """Mean residual of the trend per (package, weekday)."""
    t = F.datediff("log_date", EPOCH).cast("double")
    fitted = F.col("intercept") + F.col("slope") * t
    return (
        daily.join(trend.select("package", "intercept", "slope"), "package")
        .groupBy("package", F.dayofweek("log_date").alias("weekday"))
        .agg(F.avg(F.col("in_use") - fitted).alias("offset"))
    )


def forecast(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """``package, forecast_date, predicted_in_use`` for ``horizon`` days after the history."""
    trend = fit_trend(daily)
    offsets = weekday_offsets(daily, trend)
    days = trend.select(
        "package",
        "intercept",
        "slope",
        F.explode(
            F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))
        ).alias("forecast_date"),
    )
    t = F.datediff("forecast_date", EPOCH).cast("double")
    joined = days.join(
        offsets,
        (days.package == offsets.package) & (F.dayofweek(days.forecast_date) == offsets.weekday),
        "left",
    ).drop(offsets.package)
    predicted = F.col("intercept") + F.col("slope") * t + F.coalesce(F.col("offset"), F.lit(0.0))
    return joined.select(
        "package",
        "forecast_date",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_in_use"),
    )
