"""Project-level traffic queries."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import projects
from pagetide.operators.rollups import project_hours
from pagetide.plans.inputs import read_counts
from pagetide.sources.tables import read_table


def project_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's daily pages, views, bytes and share, with language and site family."""
    project_codes = read_table(spark, data_dir, "project_codes")
    return projects.daily_shares(read_counts(spark, data_dir), project_codes)


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's baseline traffic by local weekday and hour."""
    project_codes = read_table(spark, data_dir, "project_codes")
    return projects.weekly_profiles(
        project_hours(read_counts(spark, data_dir)), project_codes
    )


def project_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect floods and outages as large deviations from a project's hour-of-day baseline."""
    return projects.detect_anomalies(project_hours(read_counts(spark, data_dir)))


def estimate_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each project's views in outage hours from daily volume and its hour-of-day profile."""
    return projects.estimate_outage_views(project_hours(read_counts(spark, data_dir)))
