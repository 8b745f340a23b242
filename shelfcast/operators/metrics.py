"""Aggregate published ensemble error metrics for monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LENGTH = "5 minutes"


def _windowed_readings(metrics_df: DataFrame) -> DataFrame:
    readings_df = metrics_df.filter(F.col("metric_value").isNotNull())
    return readings_df.withColumn("window", F.window("published_at", WINDOW_LENGTH))


def five_minute_maxima(metrics_df: DataFrame) -> DataFrame:
    """Return the reading count and maximum per environment and window. Supports streaming."""
    aggregates = (
        F.count("*").alias("n_points"),
        F.max("metric_value").alias("max_value"),
    )
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    windows_df = (
        _windowed_readings(metrics_df).groupBy("environment", "window").agg(*aggregates)
    )
    return windows_df.select("environment", *bounds, "n_points", "max_value")


def latest_readings(metrics_df: DataFrame) -> DataFrame:
    """Return each environment's latest reading and the maximum in that reading's window."""
    latest = F.max(
        F.struct("published_at", F.col("metric_value").alias("latest_value"))
    )
    window_max = F.max(
        F.struct("window.start", F.col("metric_value").alias("window_max"))
    )
    return (
        _windowed_readings(metrics_df)
        .groupBy("environment")
        .agg(latest.alias("latest"), window_max.alias("highest"))
        .select("environment", "latest.*", "highest.window_max")
    )
