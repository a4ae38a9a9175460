"""Dashboard reports over the gold tables.

Each report is a lazy DataFrame: filter options, recent dates, the least healthy servers,
headline KPIs, status bands, the hourly and location profiles and their reshapes. The
only values resolved eagerly are none: the default date is a scalar subquery that Spark
evaluates once inside the plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.operators.scale import number_rows
from fleetlens.schemas import IDENTITY

WORST_COLUMNS = [
    "server_name",
    "server_type",
    "location",
    "server_health_score",
    "avg_daily_cpu",
    "avg_daily_memory",
    "high_utilization_percentage",
]

# Server types shown as columns of the CPU matrix, in display order.
MATRIX_TYPES = ("web", "database", "application", "cache", "file")


def latest_date(df: DataFrame, column: str = "metric_date") -> Column:
    """The greatest date of ``df`` as a scalar-subquery Column (null when ``df`` is empty)."""
    return df.select(F.max(column)).scalar()


def slice_filter(
    df: DataFrame,
    types: Sequence[str] = (),
    locations: Sequence[str] = (),
    date: dt.date | Column | None = None,
) -> DataFrame:
    """Restrict to a date and to type and location lists; an empty list means no restriction."""
    out = df
    if date is not None:
        out = out.where(F.col("metric_date") == (date if isinstance(date, Column) else F.lit(date)))
    if types:
        out = out.where(F.col("server_type").isin(list(types)))
    if locations:
        out = out.where(F.col("location").isin(list(locations)))
    return out


def filter_options(health: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a column, null first; case and space variants stay apart."""
    return health.select(column).distinct().orderBy(F.asc_nulls_first(column))


def recent_dates(health: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest report dates, newest first."""
    return health.select("metric_date").where(F.col("metric_date").isNotNull()).distinct().orderBy(
        F.desc("metric_date")
    ).limit(n)


def worst_order() -> list[Column]:
    """Lowest score first, null scores first, ties broken by the identity columns."""
    return [F.asc_nulls_first("server_health_score")] + [F.asc_nulls_first(c) for c in IDENTITY]


def rank_worst(health: DataFrame, date=None, types=(), locations=(), k: int = 20) -> DataFrame:
    """The ``k`` least healthy identities of a slice with their ``rank`` (1 = worst).

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once (TakeOrderedAndProject);
    numbering then runs on at most ``k`` rows.
    """
    if date is None:
        date = latest_date(health)
    top = slice_filter(health, types, locations, date).orderBy(*worst_order()).limit(k)
    return number_rows(top, worst_order(), "rank")


def worst_servers(health: DataFrame, date=None, types=(), locations=(), k: int = 20) -> DataFrame:
    """The ``k`` least healthy server identities of a slice, in ranking order."""
    return rank_worst(health, date, types, locations, k).orderBy("rank").select(*WORST_COLUMNS)


def order_by_score(ranked: DataFrame) -> DataFrame:
    """Number a ranked worst list for display: score ascending, nulls last.

    Equal scores keep their ranking order. The input is bounded by the list length.
    """
    order = [F.asc_nulls_last("server_health_score"), F.asc("rank")]
    numbered = number_rows(ranked, order, "position")
    return numbered.select("position", *WORST_COLUMNS).orderBy("position")


def health_kpis(worst: DataFrame) -> DataFrame:
    """Mean score, CPU and memory over a worst list; no row when the list is empty."""
    return (
        worst.agg(
            F.avg("server_health_score").alias("avg_health_score"),
            F.avg("avg_daily_cpu").alias("avg_cpu"),
            F.avg("avg_daily_memory").alias("avg_memory"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .where(F.col("_rows") > 0)
        .drop("_rows")
    )


def status_bands(health: DataFrame) -> DataFrame:
    """Score, CPU and memory of every health row as red, orange or green."""
    return health.select(
        *IDENTITY,
        "metric_date",
        "server_health_score",
        rules.status_band(F.col("server_health_score"), higher_is_better=True).alias("score_band"),
        rules.status_band(F.col("avg_daily_cpu"), higher_is_better=False).alias("cpu_band"),
        rules.status_band(F.col("avg_daily_memory"), higher_is_better=False).alias("memory_band"),
    )


def hourly_profile(hourly: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """By server type and hour: unweighted means of per-server means and summed traffic."""
    return hourly.groupBy(*extra_keys, "server_type", "hour_of_day").agg(
        F.avg("avg_cpu_usage").alias("avg_cpu"),
        F.avg("avg_memory_usage").alias("avg_memory"),
        F.avg("avg_disk_io").alias("avg_disk_io"),
        F.sum("total_network_in").alias("total_net_in"),
        F.sum("total_network_out").alias("total_net_out"),
    )


def location_profile(location: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """By location and server type: means of the gold means, summed flagged counts."""
    return location.groupBy(*extra_keys, "location", "server_type").agg(
        F.avg("avg_cpu_usage").alias("avg_cpu"),
        F.avg("avg_memory_usage").alias("avg_memory"),
        F.sum("high_utilization_count").cast("long").alias("high_util_count"),
        F.avg("high_utilization_percentage").alias("high_util_pct"),
    )


def network_traffic_long(profile: DataFrame) -> DataFrame:
    """Unpivot the two network totals into (traffic_type, traffic_volume); nulls are kept."""
    return profile.unpivot(
        ["server_type", "hour_of_day"], ["total_net_in", "total_net_out"], "traffic_type", "traffic_volume"
    )


def cpu_matrix(profile: DataFrame, types: Sequence[str] = MATRIX_TYPES) -> DataFrame:
    """One row per non-null location, one column per listed type holding its mean CPU.

    The type list is fixed up front so the pivot needs no discovery job and the schema is
    stable; a null type never becomes a column.
    """
    return (
        profile.where(F.col("location").isNotNull())
        .groupBy("location")
        .pivot("server_type", list(types))
        .agg(F.first("avg_cpu"))
        .select("location", *[F.col(f"`{t}`").cast("double").alias(t) for t in types])
    )
