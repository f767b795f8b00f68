"""Cluster pages by their hour-of-day traffic profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_where
from pagetide.models.kmeans import with_clusters
from pagetide.operators.rollups import PAGE_KEY


def daily_profiles(hourly: DataFrame, min_hours: int = 72) -> DataFrame:
    """Return the share of views per UTC hour for each page with at least `min_hours` of data."""
    total_views = F.sum("pageviews").alias("pageviews")
    views_by_hour = [
        sum_where(F.col("hour") == hour, "pageviews") for hour in range(24)
    ]
    return (
        hourly.withColumn("hour", F.hour("period_start"))
        .groupBy(*PAGE_KEY)
        .agg(
            total_views,
            F.count("*").alias("hours"),
            F.array(*views_by_hour).alias("by_hour"),
        )
        .filter((F.col("hours") >= min_hours) & (F.col("pageviews") > 0))
        .withColumn(
            "profile", F.transform("by_hour", lambda views: views / F.col("pageviews"))
        )
        .drop("hours", "by_hour")
    )


def cluster_daily_profiles(
    hourly: DataFrame, clusters: int = 4, min_hours: int = 72
) -> DataFrame:
    """Cluster regularly viewed pages by daily `profile`, and add each page's `cluster_id`."""
    return with_clusters(
        daily_profiles(hourly, min_hours), "profile", PAGE_KEY, clusters
    )
