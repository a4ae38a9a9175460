"""Data-quality reports on bronze and silver: rejections, repeats, redeliveries and delays."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.functions.timecols import utc_date
from fleetlens.schemas import BRONZE_COLUMNS

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def rejection_counts(bronze: DataFrame) -> DataFrame:
    """Per UTC event date (null for a null timestamp): rows, kept rows and each rule's failures.

    Rules are counted independently, so one row may fail several.
    """
    rule_counts = [
        F.count_if(F.col("server_id").isNull()).alias("null_server_id"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(rules.measure_rejected("cpu_usage")).alias("bad_cpu"),
        F.count_if(rules.measure_rejected("memory_usage")).alias("bad_memory"),
        F.count_if(rules.measure_rejected("disk_io")).alias("bad_disk"),
        F.count_if(rules.measure_rejected("network_in")).alias("bad_network_in"),
        F.count_if(rules.measure_rejected("network_out")).alias("bad_network_out"),
    ]
    return bronze.groupBy(utc_date("timestamp").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(rules.silver_keep()).alias("kept_rows"),
        *rule_counts,
    )


def duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Rows stored at least twice, equal in all eleven columns (null equals null, NaN equals NaN)."""
    return (
        bronze.groupBy(*BRONZE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered(bronze: DataFrame) -> DataFrame:
    """Readings stored with at least two different ingest times: the at-least-once footprint.

    Two distinct non-null ingest times exist exactly when the least and greatest differ,
    which avoids a distinct aggregation.
    """
    keys = [c for c in BRONZE_COLUMNS if c != "ingest_timestamp"]
    return (
        bronze.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingest_timestamp").alias("first_ingest"),
            F.max("ingest_timestamp").alias("last_ingest"),
        )
        .where(F.col("first_ingest") < F.col("last_ingest"))
    )


def ingestion_lag(silver: DataFrame) -> DataFrame:
    """Per date: how long readings took from the agent to bronze."""
    d = F.col("processing_delay_ms")
    return silver.groupBy("metric_date").agg(
        F.count(d).alias("rows_with_delay"),
        F.min(d).alias("min_delay_ms"),
        F.max(d).alias("max_delay_ms"),
        F.avg(d).alias("avg_delay_ms"),
        F.count_if(d < 0).alias("negative_delay_rows"),
        F.count_if(d > 60_000).alias("over_one_minute_rows"),
    )


def late_arrivals(silver_with_source: DataFrame) -> DataFrame:
    """Per date: readings, readings over an hour or a day late, and those from the late delivery.

    Expects a boolean ``from_late_delivery`` column marking rows of the later delivery.
    """
    d = F.col("processing_delay_ms")
    return silver_with_source.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(d > MS_PER_HOUR).alias("late_hour_rows"),
        F.count_if(d > MS_PER_DAY).alias("late_day_rows"),
        F.max(d).alias("max_delay_ms"),
        F.count_if(F.col("from_late_delivery")).alias("from_late_delivery"),
    )


def negative_delay_servers(silver: DataFrame) -> DataFrame:
    """Servers whose readings were stamped after they were ingested (clocks running ahead)."""
    d = F.col("processing_delay_ms")
    return (
        silver.groupBy("server_id")
        .agg(
            F.count_if(d < 0).alias("negative_rows"),
            F.count(F.lit(1)).alias("readings"),
            F.min(d).alias("min_delay_ms"),
        )
        .where(F.col("negative_rows") > 0)
        .withColumn("negative_share", F.col("negative_rows") / F.col("readings"))
    )



def one_per_reading(bronze: DataFrame, *more: str) -> DataFrame:
    """Every reading once: rows that agree in all reading columns are copies, whenever they were ingested.

    The earliest ingest time stays, and the least value of each column in ``more``. Hash
    aggregation combines copies within each task first.
    """
    own = [c for c in BRONZE_COLUMNS if c != "ingest_timestamp"]
    return bronze.groupBy(*own).agg(*[F.min(c).alias(c) for c in ("ingest_timestamp", *more)])


UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase


def spelling_map(silver: DataFrame, columns: tuple[str, ...] = ("server_type", "location")) -> DataFrame:
    """Every spelling in ``columns`` with the most used spelling that means the same.

    Spaces around a value and the case of A-Z carry no meaning. Readings are counted per
    spelling first; only the different spellings are then compared.
    """
    values = silver.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])))
    used = values.where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(F.count("*").alias("readings"))
    meaning = F.translate(F.trim("spelling"), UPPER, LOWER)
    alike = Window.partitionBy("column_name", meaning).orderBy(F.desc("readings"), "spelling")
    return used.withColumn("preferred", F.first("spelling").over(alike))
