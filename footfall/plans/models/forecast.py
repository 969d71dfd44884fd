"""Forecast a week of hourly views per country, scaling each country's hourly averages by a day-of-week factor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from footfall.functions.times import at_hour
from footfall.jobs import job
from footfall.plans.traffic.breakdowns import count_hourly_views, fill_missing_hours
from footfall.schemas import EVENTS
from footfall.site import MODEL_CUTOFF
from footfall.sources.scratch import materialize
from footfall.sources.tables import read_table

# Winsorize historical counts at these quantiles per country and hour, so outages and spikes do not bias the forecast.
PREDICTION_INTERVAL_QUANTILES = (0.05, 0.95)


def forecast_views(views: DataFrame, cutoff: str, hours: int) -> DataFrame:
    """Return forecast and actual views for ``hours`` hours from the ``cutoff`` date, per country seen before it."""
    hourly_views = materialize(count_hourly_views(views))
    cutoff_date = lit(cutoff).cast("date")
    lower_bound, upper_bound = (
        percentile("views", quantile).over(Window.partitionBy("country", "hour"))
        for quantile in PREDICTION_INTERVAL_QUANTILES
    )
    history = fill_missing_hours(hourly_views.filter(col("view_date") < cutoff_date))
    history = materialize(
        history.withColumn("views", greatest(lower_bound, least("views", upper_bound)))
    )

    hourly_baseline = history.groupBy("country", "hour").agg(
        avg("views").alias("usual")
    )
    weekday_averages = history.groupBy(weekday("view_date").alias("weekday")).agg(
        avg("views").alias("on_weekday")
    )
    weekday_factor = coalesce(
        try_divide("on_weekday", history.agg(avg("views")).scalar()), lit(1.0)
    )

    forecast_dates = sequence(cutoff_date, date_add(cutoff_date, hours // 24))
    forecast_hours = (
        hourly_baseline.withColumn("view_date", explode(forecast_dates))
        .withColumns(
            {
                "weekday": weekday("view_date"),
                "hour_start": at_hour(col("view_date"), col("hour")),
            }
        )
        .filter(col("hour_start") < at_hour(cutoff_date, lit(hours)))
        .join(weekday_averages, "weekday", "left")
        .join(hourly_views, ["country", "view_date", "hour"], "left")
    )
    return forecast_hours.select(
        "country",
        "hour_start",
        (col("usual") * weekday_factor).alias("forecast_views"),
        zeroifnull("views").alias("actual_views"),
    )


@job
def forecast_hourly_views(
    spark: SparkSession, data_dir: str, *, cutoff: str = MODEL_CUTOFF, hours: int = 168
) -> DataFrame:
    """Forecast hourly views per country from ``cutoff`` (one week by default), alongside the actual counts."""
    return forecast_views(read_table(spark, data_dir, EVENTS), cutoff, hours)
