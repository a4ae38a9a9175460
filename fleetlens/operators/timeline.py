"""Per-server time-series reports: identities over time, silence, gaps, episodes, windows.

A server may send a large share of all readings, so nothing here puts one server's whole
history in a single window partition. Per-timestamp facts are first aggregated with
map-side combining; orderings are then taken inside bounded time chunks and stitched
across chunks through a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    seconds_between,
    utc_date,
    utc_floor,
    utc_minute,
    whole_units_between,
)
from fleetlens.operators.scale import ordered_prefix_sum
from fleetlens.schemas import IDENTITY

SLOTS_AT_ONCE = 150_000  # sums per minute that one task spreads over their windows


def identity_usage(silver: DataFrame) -> DataFrame:
    """Per server_id and identity (name, type, location): first and last use and reading count."""
    return silver.groupBy(*IDENTITY).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
    )


def identity_changes(silver: DataFrame) -> DataFrame:
    """Identities of servers seen under at least two (name, type, location) combinations."""
    usage = identity_usage(silver)
    # One row per identity, so the per-server window holds only a server's few identities.
    counted = usage.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("server_id")))
    return counted.where(F.col("_n") >= 2).drop("_n")


def latest_identity(silver: DataFrame) -> DataFrame:
    """Each server's identity at its latest reading, with its identity and reading counts.

    On ties at the latest instant the greatest (name, type, location) wins, null lowest,
    which is the ordering of ``max`` over a struct.
    """
    usage = silver.groupBy(*IDENTITY).agg(
        F.max(F.struct("timestamp", "server_name", "server_type", "location")).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_server = usage.groupBy("server_id").agg(
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("identities"),
        F.sum("_rows").alias("readings"),
    )
    return per_server.select(
        "server_id",
        F.col("_last.server_name").alias("server_name"),
        F.col("_last.server_type").alias("server_type"),
        F.col("_last.location").alias("location"),
        F.col("_last.timestamp").alias("last_seen"),
        "identities",
        F.col("readings").cast("long").alias("readings"),
    )


def silent_servers(silver: DataFrame, limit_minutes: int = 60) -> DataFrame:
    """Servers whose last reading is more than ``limit_minutes`` before the fleet's latest."""
    latest = silver.select(F.max("timestamp")).scalar()
    last = silver.groupBy("server_id").agg(F.max("timestamp").alias("last_seen"))
    return last.where(
        F.unix_micros(latest) - F.unix_micros(F.col("last_seen")) > limit_minutes * MICROS_PER_MINUTE
    ).select("server_id", "last_seen", whole_units_between(F.col("last_seen"), latest, MICROS_PER_MINUTE).alias("silent_minutes"))


def reading_gaps(silver: DataFrame, limit_minutes: int = 10) -> DataFrame:
    """Every stretch longer than ``limit_minutes`` between consecutive distinct readings of a server.

    Timestamps are bucketed into chunks exactly ``limit_minutes`` long. Two readings in the
    same chunk are less than the limit apart, so a longer gap always runs from the last
    reading of one non-empty chunk to the first of the next. Only the per-chunk minimum and
    maximum are needed, and the ordered scan runs over that small chunk table.
    """
    chunk_micros = limit_minutes * MICROS_PER_MINUTE
    chunks = silver.groupBy("server_id", utc_floor("timestamp", chunk_micros).alias("_chunk")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    w = Window.partitionBy("server_id").orderBy("_chunk")
    paired = chunks.withColumn("gap_start", F.lag("_last").over(w)).withColumn("gap_end", F.col("_first"))
    return (
        paired.where(F.col("gap_start").isNotNull())
        .where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > chunk_micros)
        .select("server_id", "gap_start", "gap_end", seconds_between(F.col("gap_start"), F.col("gap_end")).alias("gap_seconds"))
    )


def high_utilization_episodes(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged timestamps per server, with their peaks.

    A timestamp is flagged when any reading at it is. Numbering every timestamp by the count
    of unflagged timestamps up to it gives one shared number to each run of flagged ones;
    the count is a chunked prefix sum, so no server's history sits in one partition.
    """
    per_ts = silver.groupBy("server_id", "timestamp").agg(
        F.max(F.col("is_high_utilization").cast("int")).alias("_flag"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("cpu_usage").alias("_peak_cpu"),
        F.max("memory_usage").alias("_peak_memory"),
    )
    numbered = ordered_prefix_sum(
        per_ts,
        "server_id",
        "timestamp",
        (1 - F.col("_flag")).cast("long"),
        utc_floor("timestamp", MICROS_PER_HOUR),
        "_run_id",
    )
    return (
        numbered.where(F.col("_flag") == 1)
        .groupBy("server_id", "_run_id")
        .agg(
            F.min("timestamp").alias("episode_start"),
            F.max("timestamp").alias("episode_end"),
            F.sum("_rows").cast("long").alias("readings"),
            F.max("_peak_cpu").alias("peak_cpu"),
            F.max("_peak_memory").alias("peak_memory"),
        )
        .drop("_run_id")
    )


def flagged_minutes(silver: DataFrame) -> DataFrame:
    """Per identity and day: flagged readings and the distinct minutes that had one."""
    keys = [*IDENTITY, "metric_date"]
    per_minute = silver.groupBy(*keys, utc_minute("timestamp").alias("_minute")).agg(
        F.count_if(F.col("is_high_utilization")).alias("_flagged")
    )
    return per_minute.groupBy(*keys).agg(
        F.sum("_flagged").cast("long").alias("flagged_readings"),
        F.count_if(F.col("_flagged") > 0).alias("flagged_minutes"),
    )


def cpu_by_slot(silver: DataFrame, slot_minutes: int = 1) -> DataFrame:
    """``(server_id, slot, readings, sum_cpu)``: CPU readings summed per server and time slot."""
    return (
        silver.where(F.col("cpu_usage").isNotNull())
        .groupBy("server_id", utc_floor("timestamp", slot_minutes * MICROS_PER_MINUTE).alias("slot"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("cpu_usage").alias("sum_cpu"))
    )


def averages_by_window(slots: DataFrame, rows: int, window_minutes: int = 5) -> DataFrame:
    """Moving averages and their UTC ``metric_date`` from about ``rows`` sums per minute, in one or more parts.

    The sums are gathered by day and server, and each then feeds the windows that contain it. So
    they are shuffled once, not once for every window, and a file of the result holds few days.
    """
    reach = window_minutes - 1
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(reach)), lambda k: F.timestamp_micros(F.unix_micros("slot") - k * F.lit(MICROS_PER_MINUTE))
    )
    earliest = F.timestamp_micros(F.unix_micros("slot") - reach * MICROS_PER_MINUTE)
    days = F.explode(F.sequence(utc_date(earliest), utc_date("slot"))).alias("metric_date")
    return (
        slots.select("server_id", "slot", "readings", "sum_cpu", days)
        .repartitionByRange(1 + rows // SLOTS_AT_ONCE, "metric_date", "server_id")
        .select("server_id", "metric_date", "readings", "sum_cpu", F.explode(starts).alias("window_start"))
        .where(utc_date("window_start") == F.col("metric_date"))
        .groupBy("server_id", "metric_date", "window_start")
        .agg(F.sum("readings").cast("long").alias("readings"), F.sum("sum_cpu").alias("_sum"))
        .select(
            "server_id",
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + window_minutes * MICROS_PER_MINUTE).alias("window_end"),
            "readings",
            (F.col("_sum") / F.col("readings")).alias("avg_cpu"),
            "metric_date",
        )
    )


def sliding_cpu(silver: DataFrame, window_minutes: int = 5, slide_minutes: int = 1) -> DataFrame:
    """Moving CPU average per server over ``window_minutes`` windows advancing every ``slide_minutes``.

    Readings are first summed per server and minute; each minute then feeds the windows
    that contain it, so the expansion happens on the already-combined rows. Works on
    batch and streaming DataFrames.
    """
    if window_minutes % slide_minutes:
        raise ValueError("window length must be a multiple of the slide")
    steps = window_minutes // slide_minutes
    expanded = cpu_by_slot(silver, slide_minutes).withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))).withColumn(
        "window_start", F.timestamp_micros(F.unix_micros("slot") - F.col("_k") * (slide_minutes * MICROS_PER_MINUTE))
    )
    return (
        expanded.groupBy("server_id", "window_start")
        .agg(F.sum("readings").cast("long").alias("readings"), F.sum("sum_cpu").alias("_sum"))
        .select(
            "server_id",
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + window_minutes * MICROS_PER_MINUTE).alias("window_end"),
            "readings",
            (F.col("_sum") / F.col("readings")).alias("avg_cpu"),
        )
    )


def daily_availability(silver: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Per server and day: the share of ``slot_minutes`` slots holding at least one valid reading.

    Readings are first reduced to (server, day, slot) map-side, so a hot server costs one
    row per slot; the share is out of the slots in a whole UTC day.
    """
    slots_per_day = 24 * 60 // slot_minutes
    per_slot = silver.groupBy(
        "server_id", "metric_date", utc_floor("timestamp", slot_minutes * MICROS_PER_MINUTE).alias("_slot")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    return per_slot.groupBy("server_id", "metric_date").agg(
        F.count(F.lit(1)).alias("reporting_slots"),
        F.sum("_rows").cast("long").alias("readings"),
        (F.count(F.lit(1)) / slots_per_day * 100).alias("availability_pct"),
    )


def hourly_series(silver: DataFrame) -> DataFrame:
    """Complete hourly load per server, from its first to its last date, with missing hours filled.

    An hour without CPU (or memory) values takes the mean of the server's latest earlier hour
    that has some, and is marked. Dates on which no server reported are left out, so one unset
    clock adds no empty decades. Readings are combined per hour first; the ordered scan holds one
    row per hour of a server's time, however many readings it sends.
    """
    hours = silver.groupBy("server_id", "metric_date", "hour_of_day").agg(
        F.count("*").alias("_n"), F.avg("cpu_usage").alias("_cpu"), F.avg("memory_usage").alias("_memory")
    )
    days = silver.select(F.sort_array(F.collect_set("metric_date"))).scalar()
    spans = silver.groupBy("server_id").agg(F.min("metric_date").alias("_first"), F.max("metric_date").alias("_last"))
    own_days = F.filter(F.col("_days"), lambda day: day.between(F.col("_first"), F.col("_last")))
    grid = (
        spans.withColumn("_days", days)
        .select("server_id", F.explode(own_days).alias("metric_date"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour_of_day"))
    )
    so_far = Window.partitionBy("server_id").orderBy("metric_date", "hour_of_day")

    def filled(name: str):
        return F.last(name, ignorenulls=True).over(so_far)

    return grid.join(hours, ["server_id", "metric_date", "hour_of_day"], "left").select(
        "server_id",
        "metric_date",
        "hour_of_day",
        F.coalesce("_n", F.lit(0).cast("long")).alias("readings"),
        filled("_cpu").alias("avg_cpu"),
        (F.col("_cpu").isNull() & filled("_cpu").isNotNull()).alias("cpu_filled"),
        filled("_memory").alias("avg_memory"),
        (F.col("_memory").isNull() & filled("_memory").isNotNull()).alias("memory_filled"),
    )
