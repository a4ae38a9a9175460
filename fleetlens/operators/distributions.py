"""Distribution reports: profiles, peaks, histograms, quantiles, sketches, outliers, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.scale import join_small, materialize
from fleetlens.schemas import IDENTITY

# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000


def hour_of_day_profile(silver: DataFrame, by: str = "location") -> DataFrame:
    """Load per ``by`` and hour of day over all dates, weighted by readings."""
    return silver.groupBy(by, "hour_of_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("cpu_usage").alias("avg_cpu"),
        F.avg("memory_usage").alias("avg_memory"),
        F.sum("network_in").alias("total_network_in"),
        F.sum("network_out").alias("total_network_out"),
        F.count_if(F.col("is_high_utilization")).alias("flagged"),
    )


def peak_hour(silver: DataFrame, by: str = "location") -> DataFrame:
    """Per ``by`` and date, the hour with the greatest mean CPU (earliest hour on ties)."""
    hours = silver.groupBy(by, "metric_date", "hour_of_day").agg(
        F.avg("cpu_usage").alias("_avg"), F.count(F.lit(1)).alias("_rows")
    )
    best = (
        hours.where(F.col("_avg").isNotNull())
        .groupBy(by, "metric_date")
        .agg(F.max(F.struct(F.col("_avg"), (-F.col("hour_of_day")).alias("_neg_hour"), F.col("_rows"))).alias("_best"))
    )
    return best.select(
        by,
        "metric_date",
        (-F.col("_best._neg_hour")).alias("peak_hour"),
        F.col("_best._avg").alias("peak_avg_cpu"),
        F.col("_best._rows").alias("readings_in_hour"),
    )


def cpu_histogram(silver: DataFrame, by: str = "server_type", width: float = 10.0, buckets: int = 10) -> DataFrame:
    """Counts of CPU readings in ``width``-point buckets; the top edge (100) joins the last bucket."""
    bucket = F.least(F.floor(F.col("cpu_usage") / width), F.lit(buckets - 1)).cast("long")
    return (
        silver.where(F.col("cpu_usage").isNotNull())
        .groupBy(by, "metric_date", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def delay_percentiles(silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingest delay per date (one pass, mergeable)."""
    d = F.col("processing_delay_ms")
    q = F.percentile_approx(d, [0.5, 0.95, 0.99], accuracy)
    return (
        silver.where(d.isNotNull())
        .groupBy("metric_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "metric_date",
            "n",
            F.col("_q")[0].cast("long").alias("p50_ms"),
            F.col("_q")[1].cast("long").alias("p95_ms"),
            F.col("_q")[2].cast("long").alias("p99_ms"),
        )
    )


def cpu_quantiles(silver: DataFrame, by: str = "server_type", accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate CPU median and 90th percentile per ``by`` and date."""
    q = F.percentile_approx(F.col("cpu_usage"), [0.5, 0.9], accuracy)
    return (
        silver.where(F.col("cpu_usage").isNotNull())
        .groupBy(by, "metric_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(by, "metric_date", "n", F.col("_q")[0].alias("median_cpu"), F.col("_q")[1].alias("p90_cpu"))
    )


def approx_distinct_servers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct servers per location, type and date."""
    return silver.groupBy("location", "server_type", "metric_date").agg(
        F.approx_count_distinct("server_id", rsd).cast("long").alias("approx_servers")
    )


def heavy_hitters(silver: DataFrame, support: float = 0.01) -> DataFrame:
    """Servers sending at least ``support`` of all readings, with their counts.

    Counting per server is one pass with map-side combining, so each task forwards one
    partial count per server it saw; the per-server table is then materialised once and
    the total and threshold are taken from it. The counts are exact, which is within any
    approximation bound.
    """
    counts = materialize(silver.groupBy("server_id").agg(F.count(F.lit(1)).alias("approx_readings")))
    total = counts.select(F.sum("approx_readings")).scalar()
    return counts.where(F.col("approx_readings") >= total * F.lit(support))


def cpu_outliers(silver: DataFrame, sigmas: float = 3.0, min_values: int = 10) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their server's mean CPU.

    Per-server statistics are one aggregation; that table has one row per server and is
    broadcast to the readings only when its checked size allows.
    """
    stats = (
        silver.where(F.col("cpu_usage").isNotNull())
        .groupBy("server_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("cpu_usage").alias("server_mean"),
            F.stddev_pop("cpu_usage").alias("server_std"),
        )
        .where((F.col("_n") >= min_values) & (F.col("server_std") > 0))
        .drop("_n")
    )
    readings = silver.where(F.col("cpu_usage").isNotNull()).select("server_id", "timestamp", "cpu_usage")
    joined = join_small(readings, stats, "server_id")
    z = (F.col("cpu_usage") - F.col("server_mean")) / F.col("server_std")
    return joined.where(F.abs(F.col("cpu_usage") - F.col("server_mean")) > sigmas * F.col("server_std")).select(
        "server_id", "timestamp", "cpu_usage", "server_mean", "server_std", z.alias("z")
    )


def score_trends(health: DataFrame) -> DataFrame:
    """Least-squares line of each identity's daily score against days since 1970-01-01."""
    x = F.unix_date("metric_date").cast("double")
    y = F.col("server_health_score")
    return (
        health.where(y.isNotNull())
        .groupBy(*IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.regr_slope(y, x).alias("slope_per_day"),
            F.regr_intercept(y, x).alias("intercept"),
            F.min("metric_date").alias("first_date"),
            F.max("metric_date").alias("last_date"),
        )
        .where(F.col("days") >= 2)
    )
