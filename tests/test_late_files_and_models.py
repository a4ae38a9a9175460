"""Files with old dates are streamed, and the learned reports cope with constant and tied values."""

import os
import time

from pyspark.sql import functions as F

from fleetlens.operators import models


def test_constant_measure_is_left_out_of_the_distance(spark):
    measures = {m: F.rand(n) * 50 for n, m in enumerate(models.MEASURES)}
    rows = spark.range(200).selectExpr("id AS server_id", "now() AS timestamp", "'cache' AS server_type").withColumns(measures)
    scored = models.anomaly_scores(rows.withColumn(models.MEASURES[2], F.lit(0.0)))
    low, mean, missing = scored.agg(
        F.min("anomaly_score"), F.avg("anomaly_score"), F.count_if(F.col("anomaly_score").isNull())
    ).first()
    assert missing == 0 and low >= 0
    assert 3.5 < mean < 4.5  # four measures are left, each adds one on average


def test_area_under_roc_counts_ties_half(spark):
    tied = spark.createDataFrame([(0.3, 1), (0.3, 0), (0.3, 0), (0.3, 1)], "risk_probability double, label int")
    assert models.area_under_roc(tied) == 0.5
    mixed = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "risk_probability double, label int")
    assert abs(models.area_under_roc(mixed) - 0.875) < 1e-12
