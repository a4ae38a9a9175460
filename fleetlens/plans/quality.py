"""Data-quality and time-series queries over bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import distributions, quality, silver, timeline
from fleetlens.plans.layers import bronze, late_bronze, silver_table


def silver_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: bronze rows, kept rows and the rows failing each silver rule."""
    return quality.rejection_counts(bronze(spark, root))


def duplicate_reading_groups(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows stored more than once, identical in every column, with their copy counts."""
    return quality.duplicate_groups(bronze(spark, root))


def redelivered_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings stored several times with different ingest times: at-least-once delivery at work."""
    return quality.redelivered(bronze(spark, root))


def ingestion_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date: how long readings took from the agent to the bronze table."""
    return quality.ingestion_lag(silver_table(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late readings per event date over both deliveries, marking rows of the later one."""
    first = silver.silver_readings(bronze(spark, root)).withColumn("from_late_delivery", F.lit(False))
    late = silver.silver_readings(late_bronze(spark, root)).withColumn("from_late_delivery", F.lit(True))
    return quality.late_arrivals(first.unionByName(late))


def negative_delay_servers(spark: SparkSession, root: str) -> DataFrame:
    """Servers whose clocks run ahead: readings stamped after they were ingested."""
    return quality.negative_delay_servers(silver_table(spark, root))


def server_identity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Servers seen under several names, types or locations, with when each identity was used."""
    return timeline.identity_changes(silver_table(spark, root))


def server_latest_identity(spark: SparkSession, root: str) -> DataFrame:
    """Current inventory: each server's identity at its latest valid reading."""
    return timeline.latest_identity(silver_table(spark, root))


def silent_servers(spark: SparkSession, root: str) -> DataFrame:
    """Servers with no reading in the last hour before the fleet's latest reading."""
    return timeline.silent_servers(silver_table(spark, root))


def reading_gap_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch over ten minutes in which a server sent no valid reading."""
    return timeline.reading_gaps(silver_table(spark, root))


def server_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per server and day: the share of ten-minute slots in which it sent a valid reading."""
    return timeline.daily_availability(silver_table(spark, root))


def true_high_utilization_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per identity and day: flagged readings beside the distinct minutes that had one."""
    return timeline.flagged_minutes(silver_table(spark, root))


def high_utilization_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts: every unbroken run of flagged readings per server, with its peaks."""
    return timeline.high_utilization_episodes(silver_table(spark, root))


def sliding_cpu_averages(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute moving CPU averages per server, advancing every minute."""
    return timeline.sliding_cpu(silver_table(spark, root))


def fleet_hour_of_day_profile_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Typical load per location and hour of day over all dates, weighted by readings."""
    return distributions.hour_of_day_profile(silver_table(spark, root), "location")


def peak_hour_per_location(spark: SparkSession, root: str) -> DataFrame:
    """For each location and day, the hour with the highest mean CPU."""
    return distributions.peak_hour(silver_table(spark, root), "location")


def cpu_histogram_by_type(spark: SparkSession, root: str) -> DataFrame:
    """CPU readings in ten-point buckets per server type and day."""
    return distributions.cpu_histogram(silver_table(spark, root), "server_type")


def processing_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingest delay per day."""
    return distributions.delay_percentiles(silver_table(spark, root))


def cpu_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate CPU median and 90th percentile per server type and day."""
    return distributions.cpu_quantiles(silver_table(spark, root), "server_type")


def approx_distinct_servers_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of distinct servers per location, type and day."""
    return distributions.approx_distinct_servers(silver_table(spark, root))


def reading_count_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Servers sending at least one percent of all readings, with their counts."""
    return distributions.heavy_hitters(silver_table(spark, root))


def cpu_outlier_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from their own server's mean CPU."""
    return distributions.cpu_outliers(silver_table(spark, root))


def health_score_trends(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each identity's daily health score."""
    from fleetlens.operators.gold import health_summary

    return distributions.score_trends(health_summary(silver_table(spark, root)))


def dimension_spelling_map(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of server types and locations, each with the most used one that means the same."""
    return quality.spelling_map(silver_table(spark, root))


def gap_free_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Complete hourly CPU and memory series per server, with missing hours filled and marked."""
    return timeline.hourly_series(silver_table(spark, root))
