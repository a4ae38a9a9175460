"""Physical plans have the shape the engine relies on at scale."""

import contextlib
import io

from pyspark.sql import functions as F

from fleetlens.operators import gold, reports, silver
from fleetlens.plans import layers, quality, reports_history
from fleetlens.sources import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def plan_tree(df) -> str:
    """Only the operator tree of a formatted plan (one line per node)."""
    return plan_text(df).split("\n\n")[0]


def test_silver_is_one_narrow_stage_with_pushed_filters(spark, data_dir):
    text = plan_text(layers.bronze_to_silver(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan_tree(layers.bronze_to_silver(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(server_id), IsNotNull(timestamp)]" in text
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_gold_rollup_combines_map_side(spark, data_dir):
    text = plan_tree(layers.gold_server_health_summary(spark, data_dir + "/sf0.001"))
    assert text.count("HashAggregate") == 2 and text.count("Exchange") == 1
    assert "Python" not in text


def test_report_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(quality.silver_rejection_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<server_id:string,timestamp:timestamp,cpu_usage:double" in text
    assert "server_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_limits_rows_before_the_shuffle(spark, data_dir):
    text = plan_tree(reports_history.worst_servers_by_date(spark, f"{data_dir}/sf0.001"))
    assert text.count("WindowGroupLimit") == 2


def test_single_slice_top_k_is_take_ordered(spark, data_dir):
    health = layers.health_table(spark, f"{data_dir}/sf0.001")
    text = plan_text(reports.worst_servers(health))
    assert "TakeOrderedAndProject" in text


def test_readings_of_few_days_are_written_where_they_are(spark, data_dir, monkeypatch):
    readings = silver.silver_readings(tables.read_bronze(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan_tree(tables.by_day(readings))
    monkeypatch.setattr(tables, "FEW_DAYS", 2)
    assert "Exchange" in plan_tree(tables.by_day(readings))


def test_figures_of_a_servers_day_lie_together(spark, data_dir):
    readings = silver.silver_readings(tables.read_bronze(spark, f"{data_dir}/sf0.001"))
    dealt = tables.in_date_order(gold.partial_rollup(readings)).withColumn("part", F.spark_partition_id())
    parts = dealt.groupBy("metric_date", "server_id").agg(F.count_distinct("part").alias("n"))
    assert parts.where("n > 1").isEmpty()
