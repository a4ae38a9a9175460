"""Dashboard reports over the stored gold tables of a tables root.

The refresh jobs write gold partitioned by ``metric_date``; these reports read only the
partitions a selection needs (the date filter prunes whole folders), so a dashboard load
costs a few small scans however much history is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import reports
from fleetlens.plans.dashboard import dashboard_panels
from fleetlens.plans.layers import bronze
from fleetlens.plans.layers import requests as read_requests
from fleetlens.plans.refresh import rebuild_layers
from fleetlens.session import new_work_dir, use_utc
from fleetlens.sources.tables import read_table


def _gold(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_root, name)


def _day(spark: SparkSession, tables_root: str, date: dt.date | None):
    """The requested date, or the latest stored one (resolved from partition values)."""
    if date is not None:
        return F.lit(date)
    return reports.latest_date(_gold(spark, tables_root, schemas.HEALTH_TABLE).select("metric_date"))


def filter_options(spark: SparkSession, tables_root: str, column: str) -> DataFrame:
    """Sorted distinct values of a column of the stored health table."""
    return reports.filter_options(_gold(spark, tables_root, schemas.HEALTH_TABLE), column)


def recent_dates(spark: SparkSession, tables_root: str, n: int = 10) -> DataFrame:
    """The ``n`` latest stored report dates, newest first."""
    return reports.recent_dates(_gold(spark, tables_root, schemas.HEALTH_TABLE), n)


def worst_servers(
    spark: SparkSession,
    tables_root: str,
    date: dt.date | None = None,
    types: Sequence[str] = (),
    locations: Sequence[str] = (),
    k: int = 20,
) -> DataFrame:
    """The ``k`` least healthy identities of a selection, from the stored health table."""
    health = _gold(spark, tables_root, schemas.HEALTH_TABLE)
    return reports.worst_servers(health, _day(spark, tables_root, date), types, locations, k)


def health_kpis(spark: SparkSession, tables_root: str, date=None, types=(), locations=()) -> DataFrame:
    """KPIs over a selection's worst list, from the stored health table."""
    health = _gold(spark, tables_root, schemas.HEALTH_TABLE)
    return reports.health_kpis(reports.rank_worst(health, _day(spark, tables_root, date), types, locations))


def hourly_profile(spark: SparkSession, tables_root: str, date=None, types=(), locations=()) -> DataFrame:
    """Load by type and hour for a selection, from the stored hourly table."""
    hourly = _gold(spark, tables_root, schemas.HOURLY_TABLE)
    sliced = reports.slice_filter(hourly, types, locations, _day(spark, tables_root, date))
    return reports.hourly_profile(sliced).orderBy("server_type", "hour_of_day")


def network_traffic(spark: SparkSession, tables_root: str, date=None, types=(), locations=()) -> DataFrame:
    """A selection's hourly network totals in long form."""
    return reports.network_traffic_long(hourly_profile(spark, tables_root, date, types, locations))


def location_profile(spark: SparkSession, tables_root: str, date=None, types=(), locations=()) -> DataFrame:
    """The location-by-type profile of a selection, from the stored location table."""
    location = _gold(spark, tables_root, schemas.LOCATION_TABLE)
    sliced = reports.slice_filter(location, types, locations, _day(spark, tables_root, date))
    return reports.location_profile(sliced).orderBy("location", "server_type")


def cpu_matrix(spark: SparkSession, tables_root: str, date=None, types=(), locations=()) -> DataFrame:
    """A selection's mean CPU as a location-by-type matrix."""
    return reports.cpu_matrix(location_profile(spark, tables_root, date, types, locations))


def dashboard(spark: SparkSession, tables_root: str, requests: DataFrame) -> DataFrame:
    """Every dashboard panel for the latest of ``requests``, as (panel, position, content JSON).

    Only the filter lists read more than the chosen day, and of other days only the column they list.
    """
    names = (schemas.HEALTH_TABLE, schemas.HOURLY_TABLE, schemas.LOCATION_TABLE)
    return dashboard_panels(requests, *(_gold(spark, tables_root, name) for name in names))


def stored_dashboard_load(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored tables from the bronze table under ``root``, then answer one dashboard load from them."""
    tables_root = new_work_dir(spark, "dashboard")
    rebuild_layers(bronze(spark, root), tables_root)
    return dashboard(spark, tables_root, read_requests(spark, root))
