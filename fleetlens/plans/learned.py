"""Queries backed by learned models: load clusters, CPU forecasts, anomaly scores and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import gold, models
from fleetlens.plans.layers import silver_table


def server_load_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Servers grouped into five load profiles by mean CPU and memory (a k-means fixed point)."""
    return models.load_clusters(silver_table(spark, root))


def cpu_forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Each server's hourly mean CPU on the latest day, forecast from earlier days, beside the actual value."""
    return models.cpu_forecast(silver_table(spark, root))


def learned_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every silver reading scored by its distance from its server type's normal five-measure profile."""
    return models.anomaly_scores(silver_table(spark, root))


def high_utilization_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """For the latest day, each identity's probability of spending much of tomorrow flagged."""
    return models.risk_model(gold.health_summary(silver_table(spark, root)))


def high_utilization_risk_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Held-out quality of the utilisation risk model on the last pair of days."""
    return models.risk_model_holdout(gold.health_summary(silver_table(spark, root)))
