"""Reports over the health table across dates: rankings, changes and fleet summaries.

The health table has one row per server identity and day, so a group per date or per
location-day is bounded by the fleet size, not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.reports import worst_order
from fleetlens.operators.scale import top_k_per_group
from fleetlens.schemas import IDENTITY


def worst_by_date(health: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` least healthy identities of every date, ranked 1..k."""
    ranked = top_k_per_group(health, ["metric_date"], worst_order(), k)
    return ranked.select(
        "metric_date",
        "rank",
        *IDENTITY,
        "server_health_score",
        "avg_daily_cpu",
        "avg_daily_memory",
        "high_utilization_percentage",
    )


def top_talkers(health: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` identities with the most outbound traffic per date."""
    order = [F.desc("daily_network_out")] + [F.asc_nulls_first(c) for c in IDENTITY]
    ranked = top_k_per_group(health.where(F.col("daily_network_out").isNotNull()), ["metric_date"], order, k)
    return ranked.select("metric_date", "rank", *IDENTITY, "daily_network_out", "daily_network_in")


def rank_in_location(health: DataFrame) -> DataFrame:
    """Rank each identity's daily score within its location, worst first; null scores rank last."""
    group = Window.partitionBy("metric_date", "location")
    ordered = group.orderBy(F.asc_nulls_last("server_health_score"))
    return health.select(
        *IDENTITY,
        "metric_date",
        "server_health_score",
        F.rank().over(ordered).cast("long").alias("rank_in_location"),
        F.count(F.lit(1)).over(group).alias("location_rows"),
    )


def day_over_day(health: DataFrame) -> DataFrame:
    """Each identity's score change since its previous reported day."""
    w = Window.partitionBy(*IDENTITY).orderBy("metric_date")
    with_prev = health.select(
        *IDENTITY,
        "metric_date",
        "server_health_score",
        F.lag("metric_date").over(w).alias("previous_date"),
        F.lag("server_health_score").over(w).alias("previous_score"),
    )
    return with_prev.where(F.col("previous_date").isNotNull()).withColumn(
        "score_change", F.col("server_health_score") - F.col("previous_score")
    )


def daily_fleet(health: DataFrame) -> DataFrame:
    """One line per date: servers, identities, readings, flagged readings and band counts."""
    s = F.col("server_health_score")
    return health.groupBy("metric_date").agg(
        F.count_distinct("server_id").alias("servers"),
        F.count(F.lit(1)).alias("health_rows"),
        F.sum("total_metrics").cast("long").alias("readings"),
        F.sum("high_utilization_minutes").cast("long").alias("flagged"),
        F.avg(s).alias("avg_score"),
        F.count_if(s < 50).alias("red"),
        F.count_if((s >= 50) & (s < 80)).alias("orange"),
        F.count_if(s >= 80).alias("green"),
        F.count_if(s.isNull()).alias("null_scores"),
    )


def location_health_spread(health: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per location and date: how health scores spread across the identities there.

    Minimum, approximate quartiles and maximum of the non-null scores, with the counts of
    identities, scored identities and distinct servers. Quartiles come from a mergeable
    sketch, so a location holding most of the fleet is still summarised in one pass.
    """
    s = F.col("server_health_score")
    q = F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy)
    return (
        health.groupBy("location", "metric_date")
        .agg(
            F.count(F.lit(1)).alias("health_rows"),
            F.count(s).alias("scored_rows"),
            F.count_distinct("server_id").alias("servers"),
            F.min(s).alias("min_score"),
            q.alias("_q"),
            F.max(s).alias("max_score"),
        )
        .select(
            "location",
            "metric_date",
            "health_rows",
            "scored_rows",
            "servers",
            "min_score",
            F.col("_q")[0].alias("q1_score"),
            F.col("_q")[1].alias("median_score"),
            F.col("_q")[2].alias("q3_score"),
            "max_score",
        )
    )
