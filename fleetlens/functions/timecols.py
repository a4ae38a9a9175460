"""UTC calendar arithmetic on timestamps that does not depend on the session time zone.

Spark's ``to_date``, ``hour`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
Reports in this engine are defined in UTC, so the helpers below work on epoch
microseconds instead, which keeps them exact, zone-independent and inside codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, as a long."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("long")


def utc_floor(ts, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole multiple of ``unit_micros`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_minute(ts) -> Column:
    return utc_floor(ts, MICROS_PER_MINUTE)


def utc_hour_start(ts) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def whole_units_between(start, end, unit_micros: int) -> Column:
    """Whole units from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(diff >= 0, F.floor(diff / unit_micros)).otherwise(-F.floor(-diff / unit_micros)).cast("long")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with the microsecond fraction."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / float(MICROS_PER_SECOND)
