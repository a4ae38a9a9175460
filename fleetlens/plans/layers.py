"""The bronze, silver and gold layers as queries over a data root, plus the dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.operators import gold, reports, silver
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_bronze, read_table


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table under ``root`` with its declared schema."""
    use_utc(spark)
    return read_bronze(spark, root)


def late_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The later bronze delivery under ``root`` with its declared schema."""
    use_utc(spark)
    return read_bronze(spark, root, schemas.LATE_BRONZE_TABLE)


def requests(spark: SparkSession, root: str) -> DataFrame:
    """The stored dashboard requests under ``root``."""
    return read_table(spark, root, schemas.REQUESTS_TABLE)


def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings computed from the bronze table under ``root``."""
    return silver.silver_readings(bronze(spark, root))


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly gold rollup computed from silver."""
    return gold.hourly_rollup(silver_table(spark, root))


def health_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily health gold table (with scores) computed from silver."""
    return gold.health_summary(silver_table(spark, root))


def location_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-location gold rollup computed from silver."""
    return gold.location_rollup(silver_table(spark, root))


# Queries named after the tables and reports they produce.


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze reading validated and enriched into silver."""
    return silver_table(spark, root)


def gold_hourly_server_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per server identity, date and hour: counts, means, peaks, network totals and flagged readings."""
    return hourly_table(spark, root)


def gold_server_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per server identity and date: daily figures and the 0-100 health score."""
    return health_table(spark, root)


def gold_location_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per location, server type and date: distinct servers, means, totals and flagged share."""
    return location_table(spark, root)


def null_out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze reading with each out-of-range measure blanked out."""
    return silver.null_out_of_range(bronze(spark, root))


def server_type_options(spark: SparkSession, root: str) -> DataFrame:
    """Server types a user can filter on: sorted distinct values of the health table, null first."""
    return reports.filter_options(health_table(spark, root), "server_type")


def location_options(spark: SparkSession, root: str) -> DataFrame:
    """Locations a user can filter on: sorted distinct values of the health table, null first."""
    return reports.filter_options(health_table(spark, root), "location")


def recent_metric_dates(spark: SparkSession, root: str) -> DataFrame:
    """The ten latest report dates, newest first; the first is the default date."""
    return reports.recent_dates(health_table(spark, root))


def _ranked_worst_latest(spark: SparkSession, root: str) -> DataFrame:
    health = health_table(spark, root)
    return reports.rank_worst(health, reports.latest_date(health))


def worst_servers_latest_date(spark: SparkSession, root: str) -> DataFrame:
    """The 20 least healthy server identities on the latest report date."""
    return _ranked_worst_latest(spark, root).orderBy("rank").select(*reports.WORST_COLUMNS)


def worst_servers_display_order(spark: SparkSession, root: str) -> DataFrame:
    """The worst-20 list numbered for display, null scores moved to the end."""
    return reports.order_by_score(_ranked_worst_latest(spark, root))


def health_kpis_latest(spark: SparkSession, root: str) -> DataFrame:
    """Mean score, CPU and memory over the latest date's worst-20 list (no row when it is empty)."""
    return reports.health_kpis(_ranked_worst_latest(spark, root))


def health_status_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every health row's score, CPU and memory as red, orange or green."""
    return reports.status_bands(health_table(spark, root))


def hourly_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Load by type and hour on the latest date of the health table."""
    sil = silver_table(spark, root)
    hourly = gold.hourly_rollup(sil)
    day = reports.latest_date(sil)
    return reports.hourly_profile(reports.slice_filter(hourly, date=day)).orderBy(
        "server_type", "hour_of_day"
    )


def network_traffic_long(spark: SparkSession, root: str) -> DataFrame:
    """The hourly profile's two network totals in long form for charting."""
    return reports.network_traffic_long(hourly_type_profile(spark, root))


def location_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """CPU, memory and high-utilisation figures per location and type on the latest date."""
    sil = silver_table(spark, root)
    loc = gold.location_rollup(sil)
    day = reports.latest_date(sil)
    return reports.location_profile(reports.slice_filter(loc, date=day)).orderBy("location", "server_type")


def cpu_location_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean CPU of the latest date as a location-by-type matrix."""
    return reports.cpu_matrix(location_type_profile(spark, root))


def location_type_profile_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """The location-by-type profile over all dates, each date weighing the same."""
    return reports.location_profile(location_table(spark, root)).orderBy("location", "server_type")
