"""Report queries over the health table across dates and over stored dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import gold, history, reports, silver
from fleetlens.operators import requests as req
from fleetlens.operators.scale import materialize
from fleetlens.plans.layers import late_bronze, silver_table
from fleetlens.plans.layers import requests as read_requests


def worst_servers_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The 20 least healthy identities of every date."""
    return history.worst_by_date(gold.health_summary(silver_table(spark, root)))


def top_network_talkers_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten identities sending the most traffic each day."""
    return history.top_talkers(gold.health_summary(silver_table(spark, root)))


def server_health_rank_in_location(spark: SparkSession, root: str) -> DataFrame:
    """Each identity's daily health rank within its location, worst first."""
    return history.rank_in_location(gold.health_summary(silver_table(spark, root)))


def day_over_day_health_change(spark: SparkSession, root: str) -> DataFrame:
    """Each identity's score change since its previous reported day."""
    return history.day_over_day(gold.health_summary(silver_table(spark, root)))


def daily_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per day: servers, readings, flagged readings and identities per health band."""
    return history.daily_fleet(gold.health_summary(silver_table(spark, root)))


def location_health_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per location and day: how health scores spread across the identities there."""
    return history.location_health_spread(gold.health_summary(silver_table(spark, root)))


def _stored_health(spark: SparkSession, root: str) -> DataFrame:
    """The health table written once to the shared folder, so each request step reads it cheaply."""
    return materialize(gold.health_summary(silver_table(spark, root)))


def worst_servers_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The 20 least healthy identities for every stored dashboard request."""
    return req.worst_per_request(read_requests(spark, root), _stored_health(spark, root))


def health_kpis_per_request(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs over every stored request's worst-20 list."""
    return req.kpis_per_request(read_requests(spark, root), _stored_health(spark, root))


def report_request_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each stored request's report date and slice size, exposing requests that match nothing."""
    return req.resolution(read_requests(spark, root), _stored_health(spark, root))


def hourly_profile_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The hourly load-by-type profile for every stored request."""
    sil = silver_table(spark, root)
    hourly = materialize(gold.hourly_rollup(sil))
    return req.hourly_profile_per_request(read_requests(spark, root), hourly, reports.latest_date(hourly))


def location_profile_per_request(spark: SparkSession, root: str) -> DataFrame:
    """The location-by-type profile for every stored request."""
    sil = silver_table(spark, root)
    loc = materialize(gold.location_rollup(sil))
    return req.location_profile_per_request(read_requests(spark, root), loc, reports.latest_date(loc))


def report_changes_since_request(spark: SparkSession, root: str) -> DataFrame:
    """Each stored request's slice as known when it was asked for, beside the same slice now."""
    both = silver_table(spark, root).unionByName(silver.silver_readings(late_bronze(spark, root)))
    return req.changes_since_request(read_requests(spark, root), both)
