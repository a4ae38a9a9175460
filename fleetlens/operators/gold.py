"""Silver to gold: the hourly, daily-health and per-location rollups.

Each rollup is one ``groupBy`` with partial (map-side) aggregation, so a server that sends
a large share of all readings is combined inside each task before the shuffle. Grouping
compares text exactly and treats null as its own value; repeated readings all count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.operators.silver import run_time
from fleetlens.schemas import IDENTITY


def _flagged():
    return F.count_if(F.col("is_high_utilization"))


def hourly_rollup(silver: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per server identity, date and hour: counts, means, peaks and network totals."""
    return silver.groupBy(*IDENTITY, "metric_date", "hour_of_day").agg(
        F.count(F.lit(1)).alias("num_metrics"),
        F.avg("cpu_usage").alias("avg_cpu_usage"),
        F.max("cpu_usage").alias("max_cpu_usage"),
        F.avg("memory_usage").alias("avg_memory_usage"),
        F.max("memory_usage").alias("max_memory_usage"),
        F.avg("disk_io").alias("avg_disk_io"),
        F.sum("network_in").alias("total_network_in"),
        F.sum("network_out").alias("total_network_out"),
        _flagged().alias("high_utilization_count"),
        run_time(now).alias("gold_processing_timestamp"),
    )


def daily_server_summary(silver: DataFrame) -> DataFrame:
    """Per server identity and date; ``high_utilization_minutes`` counts flagged readings."""
    return silver.groupBy(*IDENTITY, "metric_date").agg(
        F.avg("cpu_usage").alias("avg_daily_cpu"),
        F.avg("memory_usage").alias("avg_daily_memory"),
        F.max("cpu_usage").alias("peak_cpu"),
        F.max("memory_usage").alias("peak_memory"),
        F.count(F.lit(1)).alias("total_metrics"),
        _flagged().alias("high_utilization_minutes"),
        (_flagged() / F.count(F.lit(1)) * 100).alias("high_utilization_percentage"),
        F.sum("network_in").alias("daily_network_in"),
        F.sum("network_out").alias("daily_network_out"),
    )


def server_health_score(daily: DataFrame, now: dt.datetime | None = None, weights=rules.HEALTH_WEIGHTS) -> DataFrame:
    """Add the 0-100 score (100 is healthiest); null when a mean is null; not clamped."""
    return daily.select(
        *daily.columns,
        run_time(now).alias("gold_processing_timestamp"),
        rules.health_score(
            F.col("avg_daily_cpu"), F.col("avg_daily_memory"), F.col("high_utilization_percentage"), weights
        ).alias("server_health_score"),
    )


def health_summary(silver: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The health gold table: the daily summary plus its score, in one aggregation."""
    return server_health_score(daily_server_summary(silver), now)


def location_rollup(silver: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Per location, server type and date; means weigh every reading equally.

    The exact distinct server count is planned by Spark as a two-level aggregation
    (first by the group keys plus ``server_id``), which also absorbs hot servers.
    """
    return silver.groupBy("location", "server_type", "metric_date").agg(
        F.count_distinct("server_id").alias("num_servers"),
        F.avg("cpu_usage").alias("avg_cpu_usage"),
        F.avg("memory_usage").alias("avg_memory_usage"),
        F.avg("disk_io").alias("avg_disk_io"),
        F.sum("network_in").alias("total_network_in"),
        F.sum("network_out").alias("total_network_out"),
        _flagged().alias("high_utilization_count"),
        (_flagged() / F.count(F.lit(1)) * 100).alias("high_utilization_percentage"),
        run_time(now).alias("gold_processing_timestamp"),
    )


# Partial rollup: one pass over silver from which all three gold tables follow.
PARTIAL_SUMS = ("rows", "flagged", "sum_cpu", "n_cpu", "sum_mem", "n_mem", "sum_disk", "n_disk", "net_in", "net_out")


def partial_rollup(silver: DataFrame, *more_keys: str) -> DataFrame:
    """Per server identity, date and hour: sums, non-null counts and maxima of the measures.

    Every gold figure is a sum, a count, a maximum or a ratio of those, so the three gold
    tables can be finished from this much smaller table instead of scanning silver three
    times.
    """
    measures = {"cpu": "cpu_usage", "mem": "memory_usage", "disk": "disk_io"}
    aggs = [F.count(F.lit(1)).alias("rows"), _flagged().alias("flagged")]
    for short, col in measures.items():
        aggs += [F.sum(col).alias(f"sum_{short}"), F.count(col).alias(f"n_{short}")]
    aggs += [
        F.max("cpu_usage").alias("max_cpu"),
        F.max("memory_usage").alias("max_mem"),
        F.sum("network_in").alias("net_in"),
        F.sum("network_out").alias("net_out"),
    ]
    return silver.groupBy(*IDENTITY, "metric_date", "hour_of_day", *more_keys).agg(*aggs)


def combine_partials(partials: DataFrame) -> DataFrame:
    """One partial rollup from several, such as those of different deliveries."""
    peaks = {"max_cpu", "max_mem"}
    figures = [c for c in partials.columns if c in peaks or c in PARTIAL_SUMS]
    return partials.groupBy(*IDENTITY, "metric_date", "hour_of_day").agg(
        *[(F.max(c) if c in peaks else F.sum(c)).alias(c) for c in figures]
    )


def _mean(short: str):
    return F.when(F.sum(f"n_{short}") > 0, F.sum(f"sum_{short}") / F.sum(f"n_{short}"))


def _share(flagged, rows):
    return flagged / rows * 100


def hourly_from_partial(partial: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The hourly gold table from the partial rollup (same grain, so no shuffle)."""
    def mean(short: str):
        return F.when(F.col(f"n_{short}") > 0, F.col(f"sum_{short}") / F.col(f"n_{short}"))

    return partial.select(
        *IDENTITY,
        "metric_date",
        "hour_of_day",
        F.col("rows").alias("num_metrics"),
        mean("cpu").alias("avg_cpu_usage"),
        F.col("max_cpu").alias("max_cpu_usage"),
        mean("mem").alias("avg_memory_usage"),
        F.col("max_mem").alias("max_memory_usage"),
        mean("disk").alias("avg_disk_io"),
        F.col("net_in").alias("total_network_in"),
        F.col("net_out").alias("total_network_out"),
        F.col("flagged").alias("high_utilization_count"),
        run_time(now).alias("gold_processing_timestamp"),
    )


def health_from_partial(partial: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The health gold table from the partial rollup."""
    daily = partial.groupBy(*IDENTITY, "metric_date").agg(
        _mean("cpu").alias("avg_daily_cpu"),
        _mean("mem").alias("avg_daily_memory"),
        F.max("max_cpu").alias("peak_cpu"),
        F.max("max_mem").alias("peak_memory"),
        F.sum("rows").cast("long").alias("total_metrics"),
        F.sum("flagged").cast("long").alias("high_utilization_minutes"),
        _share(F.sum("flagged"), F.sum("rows")).alias("high_utilization_percentage"),
        F.sum("net_in").alias("daily_network_in"),
        F.sum("net_out").alias("daily_network_out"),
    )
    return server_health_score(daily, now)


def location_from_partial(partial: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The location gold table from the partial rollup (distinct servers stay exact)."""
    return partial.groupBy("location", "server_type", "metric_date").agg(
        F.count_distinct("server_id").alias("num_servers"),
        _mean("cpu").alias("avg_cpu_usage"),
        _mean("mem").alias("avg_memory_usage"),
        _mean("disk").alias("avg_disk_io"),
        F.sum("net_in").alias("total_network_in"),
        F.sum("net_out").alias("total_network_out"),
        F.sum("flagged").cast("long").alias("high_utilization_count"),
        _share(F.sum("flagged"), F.sum("rows")).alias("high_utilization_percentage"),
        run_time(now).alias("gold_processing_timestamp"),
    )
