"""Hourly pickup forecasts per zone from a seasonal weekly profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_hour_counts(clean: DataFrame) -> DataFrame:
    """Valid pickups per (zone, date, hour)."""
    return (
        clean.filter(F.col("pickup_datetime").isNotNull())
        .groupBy("PULocationID", "pickup_date", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def zone_hour_demand_forecast(
    counts: DataFrame, month_start: str = "2025-04-01", month_end: str = "2025-05-01", weeks: int = 8
) -> DataFrame:
    """Forecast pickups per zone and hour of ``[month_start, month_end)`` from earlier weeks.

    ``counts`` are those of :func:`zone_hour_counts`, which are read four times: store them first.

    The forecast for a zone, weekday and hour is the mean count of that zone
    at the same weekday and hour over the ``weeks`` whole weeks before
    ``month_start``; only pickups before ``month_start`` inform it.  Each row
    also carries the actual count and the naive forecast (the count seven days
    earlier).  Rows cover every zone with a valid pickup before
    ``month_start`` and every hour of the month, generated by exploding the
    hours of each zone row.
    """
    start = F.lit(month_start).cast("date")
    history_start = (dt.date.fromisoformat(month_start) - dt.timedelta(days=7 * weeks)).isoformat()
    history = counts.filter((F.col("pickup_date") >= F.lit(history_start).cast("date")) & (F.col("pickup_date") < start))
    profile = history.groupBy(
        "PULocationID", F.weekday("pickup_date").alias("weekday"), "pickup_hour"
    ).agg((F.sum("trips") / F.lit(float(weeks))).alias("forecast"))

    zones = counts.filter(F.col("pickup_date") < start).select("PULocationID").distinct()
    hours = F.sequence(
        F.lit(month_start).cast("timestamp_ntz"),
        F.lit(month_end).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"),
        F.expr("INTERVAL 1 HOUR"),
    )
    grid = zones.select("PULocationID", F.explode(hours).alias("ts")).select(
        "PULocationID",
        F.col("ts").cast("date").alias("pickup_date"),
        F.hour("ts").cast("int").alias("pickup_hour"),
    )
    actual = counts.select("PULocationID", "pickup_date", "pickup_hour", F.col("trips").alias("actual"))
    naive = counts.select(
        "PULocationID",
        F.date_add("pickup_date", 7).alias("pickup_date"),
        "pickup_hour",
        F.col("trips").alias("naive"),
    )
    return (
        grid.withColumn("weekday", F.weekday("pickup_date"))
        .join(actual, ["PULocationID", "pickup_date", "pickup_hour"], "left")
        .join(naive, ["PULocationID", "pickup_date", "pickup_hour"], "left")
        .join(profile, ["PULocationID", "weekday", "pickup_hour"], "left")
        .select(
            "PULocationID",
            "pickup_date",
            "pickup_hour",
            F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
            F.coalesce(F.col("naive"), F.lit(0)).cast("bigint").alias("naive"),
            F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"),
        )
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Sum of squared errors of the forecast and of the naive forecast, and their ratio."""
    return forecast.agg(
        F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("model_sse"),
        F.sum(F.pow(F.col("naive") - F.col("actual"), 2)).cast("double").alias("naive_sse"),
    ).withColumn("ratio", F.try_divide(F.col("model_sse"), F.col("naive_sse")))
