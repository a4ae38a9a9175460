"""Laws that hold across the layers, whatever the data and its partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import gold, silver
from fleetlens.plans.layers import bronze


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    sil = silver.silver_readings(bronze(spark, f"{data_dir}/odd")).cache()
    return sil, gold.hourly_rollup(sil), gold.health_summary(sil), gold.location_rollup(sil)


def test_counts_agree_across_layers(layers):
    sil, hourly, health, location = layers
    n = sil.count()
    assert hourly.agg(F.sum("num_metrics")).first()[0] == n
    assert health.agg(F.sum("total_metrics")).first()[0] == n
    assert hourly.agg(F.sum("high_utilization_count")).first()[0] == health.agg(F.sum("high_utilization_minutes")).first()[0]
    assert location.agg(F.sum("high_utilization_count")).first()[0] == sil.where("is_high_utilization").count()


def test_silver_never_exceeds_bronze_and_flags_are_never_null(spark, data_dir, layers):
    sil = layers[0]
    assert sil.count() <= bronze(spark, f"{data_dir}/odd").count()
    assert sil.where(F.col("is_high_utilization").isNull()).count() == 0
    assert sil.where((F.col("hour_of_day") < 0) | (F.col("hour_of_day") > 23)).count() == 0


def test_scores_lie_in_range(layers):
    health = layers[2]
    bad = health.where(
        F.col("server_health_score").isNotNull() & ((F.col("server_health_score") < 0) | (F.col("server_health_score") > 100))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, layers):
    sil = layers[0]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = gold.health_summary(sil.repartition(1)).drop("gold_processing_timestamp").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = gold.health_summary(sil.repartition(7)).drop("gold_processing_timestamp").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)

    def key(r):
        return tuple(repr(v) for v in r[:5])

    a = {key(r): r for r in one}
    b = {key(r): r for r in many}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) and isinstance(y, float) and math.isfinite(x):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(x))
            else:
                assert x == y
