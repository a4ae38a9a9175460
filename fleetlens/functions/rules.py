"""Validation rules and derived flags of the silver layer, as Column expressions.

The ranges and the utilisation threshold are the pipeline's published rules:
CPU and memory must lie in [0, 100]; disk throughput and both network counters
must be >= 0 (+Infinity passes); NaN never passes. A reading is "high
utilisation" when CPU or memory is strictly above 90 percent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_UTILIZATION_THRESHOLD = 90.0

# Valid range per measure: (lower bound, upper bound or None for open-ended).
MEASURE_RANGES = {
    "cpu_usage": (0.0, 100.0),
    "memory_usage": (0.0, 100.0),
    "disk_io": (0.0, None),
    "network_in": (0.0, None),
    "network_out": (0.0, None),
}

# Health-score weights: 100 - (0.4 * mean CPU + 0.4 * mean memory + 0.2 * flagged %).
HEALTH_WEIGHTS = (0.4, 0.4, 0.2)

# Status bands on a 0-100 scale: below 50, from 50 to below 80, from 80 up.
BAND_LIMITS = (50.0, 80.0)


def in_range(c: Column, low: float, high: float | None) -> Column:
    """True when a non-null value lies in its range; NaN is never in range.

    ``NaN >= 0`` is true in Spark, so NaN is excluded explicitly.
    """
    cond = (c >= F.lit(low)) & ~F.isnan(c)
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return cond


def measure_in_range(name: str) -> Column:
    low, high = MEASURE_RANGES[name]
    return in_range(F.col(name), low, high)


def measure_acceptable(name: str) -> Column:
    """A measure passes silver when it is null or in range."""
    return F.col(name).isNull() | F.coalesce(measure_in_range(name), F.lit(False))


def measure_rejected(name: str) -> Column:
    """A non-null measure that is out of range or NaN; never null."""
    return F.col(name).isNotNull() & ~F.coalesce(measure_in_range(name), F.lit(False))


def keys_present() -> Column:
    return F.col("server_id").isNotNull() & F.col("timestamp").isNotNull()


def silver_keep() -> Column:
    """The whole silver predicate: both keys present and every measure null or in range."""
    cond = keys_present()
    for name in MEASURE_RANGES:
        cond = cond & measure_acceptable(name)
    return cond


def null_if_out_of_range(name: str) -> Column:
    return F.when(measure_in_range(name), F.col(name)).alias(name)


def high_utilization(cpu="cpu_usage", memory="memory_usage", threshold: float = HIGH_UTILIZATION_THRESHOLD) -> Column:
    """Strictly above the threshold on CPU or memory; false (never null) otherwise."""
    c = F.col(cpu) if isinstance(cpu, str) else cpu
    m = F.col(memory) if isinstance(memory, str) else memory
    return F.coalesce(c > threshold, F.lit(False)) | F.coalesce(m > threshold, F.lit(False))


def processing_delay_ms(event="timestamp", ingest="ingest_timestamp") -> Column:
    """Whole milliseconds from event to ingest time, truncated toward zero."""
    return F.timestamp_diff("MILLISECOND", F.col(event), F.col(ingest)).cast("long")


def health_score(avg_cpu: Column, avg_memory: Column, flagged_pct: Column, weights=HEALTH_WEIGHTS) -> Column:
    w_cpu, w_mem, w_flag = weights
    return F.lit(100.0) - (avg_cpu * w_cpu + avg_memory * w_mem + flagged_pct * w_flag)


def status_band(value: Column, higher_is_better: bool, limits=BAND_LIMITS) -> Column:
    """red / orange / green at the band limits; null stays null."""
    low, high = limits
    worst, best = ("red", "green") if higher_is_better else ("green", "red")
    return F.when(value < low, worst).when(value < high, "orange").when(value >= high, best)
