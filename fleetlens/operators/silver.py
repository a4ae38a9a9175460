"""Bronze to silver: validate and enrich readings.

Silver keeps a bronze row when both keys (``server_id`` and ``timestamp``) are present and
every measure is null or inside its range. One bad measure drops the whole row; a null
measure is kept. Nothing is deduplicated, trimmed or case-folded. The transformation is
row-wise, so it runs as one narrow stage in batch and unchanged on a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import rules
from fleetlens.functions.timecols import utc_date, utc_hour
from fleetlens.schemas import BRONZE_COLUMNS, MEASURES, SILVER_COLUMNS


def run_time(now: dt.datetime | None = None) -> Column:
    """The audit stamp: the query's start time, or a pinned instant for reproducible runs."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def require_keys(df: DataFrame) -> DataFrame:
    """Drop rows without ``timestamp`` or ``server_id``; empty strings pass."""
    return df.where(rules.keys_present())


def filter_valid_ranges(df: DataFrame) -> DataFrame:
    """Keep rows whose every measure is null or in range (NaN fails)."""
    cond = F.lit(True)
    for name in MEASURES:
        cond = cond & rules.measure_acceptable(name)
    return df.where(cond)


def null_out_of_range(df: DataFrame) -> DataFrame:
    """Keep every row, replacing each out-of-range or NaN measure with null."""
    return df.select(*[rules.null_if_out_of_range(c) if c in MEASURES else F.col(c) for c in df.columns])


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Coerce event and ingest time to timestamps; text that does not parse becomes null."""
    out = df
    for c in ("timestamp", "ingest_timestamp"):
        if c in df.columns and dict(df.dtypes)[c] == "string":
            out = out.withColumn(c, F.try_to_timestamp(F.col(c)))
        elif c in df.columns and dict(df.dtypes)[c] != "timestamp":
            out = out.withColumn(c, F.col(c).cast("timestamp"))
    return out


def processing_delay(df: DataFrame) -> DataFrame:
    """Add ``processing_delay_ms``: whole milliseconds from event to ingest time (may be negative)."""
    return df.withColumn("processing_delay_ms", rules.processing_delay_ms())


def flag_high_utilization(df: DataFrame, threshold: float = rules.HIGH_UTILIZATION_THRESHOLD) -> DataFrame:
    """Add ``is_high_utilization``: CPU or memory strictly above ``threshold``; never null."""
    return df.withColumn("is_high_utilization", rules.high_utilization(threshold=threshold))


def calendar_parts(df: DataFrame) -> DataFrame:
    """Add the UTC ``metric_date`` and ``hour_of_day`` (0-23) of the event time."""
    return df.withColumns({"metric_date": utc_date("timestamp"), "hour_of_day": utc_hour("timestamp")})


def audit_stamp(df: DataFrame, column: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the build time (one value for the whole query) under ``column``."""
    return df.withColumn(column, run_time(now))


def enrich(df: DataFrame, now: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add delay, utilisation flag, UTC date and hour, and the audit stamp in silver order, then ``keep``."""
    out = audit_stamp(calendar_parts(flag_high_utilization(processing_delay(df))), "silver_processing_timestamp", now)
    return out.select(*SILVER_COLUMNS, *keep)


def silver_readings(bronze: DataFrame, now: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The whole silver table from bronze rows: one filter and one projection, no shuffle.

    ``keep`` names further columns to carry along, such as the delivery a row came with.
    """
    bronze = normalize_timestamps(bronze.select(*BRONZE_COLUMNS, *keep))
    return enrich(filter_valid_ranges(require_keys(bronze)), now, keep)
