"""Silver rules on generated readings, against a plain-Python statement of the same rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens import schemas
from fleetlens.operators import silver

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

measure = st.one_of(
    st.none(),
    st.sampled_from([0.0, 90.0, 100.0, -0.0, -0.01, 100.01, math.nan, math.inf, -math.inf]),
    st.floats(min_value=-50, max_value=150, allow_nan=False),
)
row = st.tuples(
    st.sampled_from(["s1", "", None]),
    st.one_of(st.none(), st.integers(min_value=-10**9, max_value=10**9)),
    measure,
    measure,
    measure,
    measure,
    measure,
    st.one_of(st.none(), st.integers(min_value=-10**9, max_value=10**9)),
)


def ok(v, high):
    return v is None or (not math.isnan(v) and v >= 0 and (high is None or v <= high))


def expected(r):
    sid, offset_s, cpu, mem, disk, net_in, net_out, lag_us = r
    if sid is None or offset_s is None:
        return None
    if not all(ok(v, h) for v, h in ((cpu, 100), (mem, 100), (disk, None), (net_in, None), (net_out, None))):
        return None
    high = (cpu is not None and cpu > 90) or (mem is not None and mem > 90)
    delay = None if lag_us is None else int(lag_us / 1000)
    return high, delay


def to_bronze(r):
    sid, offset_s, cpu, mem, disk, net_in, net_out, lag_us = r
    ts = None if offset_s is None else T0 + dt.timedelta(seconds=offset_s)
    ingest = None if ts is None or lag_us is None else ts + dt.timedelta(microseconds=lag_us)
    return (sid, "n", "t", "l", ts, cpu, mem, disk, net_in, net_out, ingest)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=60))
def test_silver_rules_match_python(spark, rows):
    keyed = [(i, r) for i, r in enumerate(rows)]
    # The row index rides along in server_name so each output row can be matched back.
    bronze = [to_bronze(r)[:1] + (str(i),) + to_bronze(r)[2:] for i, r in keyed]
    out = silver.silver_readings(spark.createDataFrame(bronze, schemas.BRONZE)).collect()
    got = {int(r.server_name): (r.is_high_utilization, r.processing_delay_ms) for r in out}
    want = {i: expected(r) for i, r in keyed if expected(r) is not None}
    assert got == want
    for r in out:
        assert r.hour_of_day == r.timestamp.hour and r.metric_date == r.timestamp.date()
