"""Hand-computed cases for the silver, gold and report semantics.

Three servers: A (web, us-east), B (cache, europe) and C (web, us-east); the readings are
made up for the test and exercise boundaries, nulls, repeats and rejected rows.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.rules import status_band
from fleetlens.operators import gold, reports, silver

A = ("srv-000", "web-server-000", "web", "us-east")
B = ("srv-001", "cache-server-001", "cache", "europe")
C = ("srv-002", "web-server-002", "web", "us-east")
NAN = float("nan")
DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def at(h, m=0, s=0, us=0, day=DAY):
    return day.replace(hour=h, minute=m, second=s, microsecond=us)


def reading(ident, ts, cpu, mem, disk, net_in, net_out, lag_us):
    ingest = None if ts is None or lag_us is None else ts + dt.timedelta(microseconds=lag_us)
    return (*ident, ts, cpu, mem, disk, net_in, net_out, ingest)


ROWS = [
    reading(A, at(10), 90.0, 90.0, 100.0, 10.0, 20.0, 250000),
    reading(A, at(10, 59, 59, 999900), 100.0, 0.0, 0.0, 0.0, 0.0, 200),
    reading(A, at(11), None, 96.0, None, None, 5.0, -1500),
    reading(A, at(11, 30), 20.0, None, 50.0, None, 15.0, None),
    reading(A, at(0, day=DAY + dt.timedelta(days=1)), 10.0, 10.0, 1.0, 1.0, 1.0, 1000000),
    reading(C, at(10, 15), 40.0, 60.0, 30.0, 4.0, 6.0, 1000000),
    reading(B, at(10), None, 50.0, 10.0, 1.0, 2.0, 1000000),
    reading(B, at(10), None, 50.0, 10.0, 1.0, 2.0, 1000000),
    reading(A, at(12), 100.01, 1.0, 1.0, 1.0, 1.0, 0),
    reading(A, at(12), 1.0, -0.01, 1.0, 1.0, 1.0, 0),
    reading(A, at(12), 1.0, 1.0, -1.0, 1.0, 1.0, 0),
    reading(A, at(12), 1.0, 1.0, 1.0, NAN, 1.0, 0),
    reading(A, at(12), 1.0, 1.0, 1.0, 1.0, -1.0, 0),
    reading((None, *A[1:]), at(12), 1.0, 1.0, 1.0, 1.0, 1.0, 0),
    reading(A, None, 1.0, 1.0, 1.0, 1.0, 1.0, None),
]


@pytest.fixture(scope="module")
def layers(spark):
    bronze = spark.createDataFrame(ROWS, schemas.BRONZE)
    sil = silver.silver_readings(bronze, NOW).cache()
    return {
        "silver": sil,
        "hourly": gold.hourly_rollup(sil, NOW),
        "health": gold.health_summary(sil, NOW),
        "location": gold.location_rollup(sil, NOW),
    }


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_silver_keeps_rules(layers):
    rows = layers["silver"].orderBy("timestamp", "server_id").collect()
    assert len(rows) == 8
    assert layers["silver"].columns == schemas.SILVER_COLUMNS
    by_key = {(r.server_id, r.timestamp): r for r in rows}
    r1 = by_key[(A[0], at(10).replace(tzinfo=None))]
    assert r1.is_high_utilization is False and r1.processing_delay_ms == 250
    r2 = by_key[(A[0], at(10, 59, 59, 999900).replace(tzinfo=None))]
    assert r2.is_high_utilization is True and r2.processing_delay_ms == 0
    r3 = by_key[(A[0], at(11).replace(tzinfo=None))]
    assert r3.is_high_utilization is True and r3.processing_delay_ms == -1
    r4 = by_key[(A[0], at(11, 30).replace(tzinfo=None))]
    assert r4.is_high_utilization is False and r4.processing_delay_ms is None
    assert {r.silver_processing_timestamp for r in rows} == {NOW.replace(tzinfo=None)}
    assert {r.hour_of_day for r in rows if r.server_id == B[0]} == {10}


def test_hourly_rollup(layers):
    got = {
        (r.server_id, r.hour_of_day): r
        for r in layers["hourly"].where("metric_date = date'2024-05-01'").collect()
    }
    expect = {
        (A[0], 10): (2, 95, 100, 45, 90, 50, 10, 20, 1),
        (A[0], 11): (2, 20, 20, 96, 96, 50, None, 20, 1),
        (B[0], 10): (2, None, None, 50, 50, 10, 2, 4, 0),
        (C[0], 10): (1, 40, 40, 60, 60, 30, 4, 6, 0),
    }
    assert set(got) == set(expect)
    for key, values in expect.items():
        r = got[key]
        actual = (
            r.num_metrics,
            r.avg_cpu_usage,
            r.max_cpu_usage,
            r.avg_memory_usage,
            r.max_memory_usage,
            r.avg_disk_io,
            r.total_network_in,
            r.total_network_out,
            r.high_utilization_count,
        )
        assert all(close(a, b) for a, b in zip(actual, values)), (key, actual)


def test_health_scores(layers):
    got = {r.server_id: r for r in layers["health"].where("metric_date = date'2024-05-01'").collect()}
    assert got[A[0]].total_metrics == 4 and close(got[A[0]].avg_daily_cpu, 70) and close(got[A[0]].avg_daily_memory, 62)
    assert got[A[0]].high_utilization_minutes == 2 and close(got[A[0]].high_utilization_percentage, 50)
    assert close(got[A[0]].server_health_score, 37.2)
    assert got[B[0]].server_health_score is None and got[B[0]].total_metrics == 2
    assert close(got[C[0]].server_health_score, 60)
    assert layers["health"].columns == schemas.HEALTH.fieldNames()


def test_location_rollup(layers):
    got = {(r.location, r.server_type): r for r in layers["location"].where("metric_date = date'2024-05-01'").collect()}
    eu = got[("europe", "cache")]
    assert eu.num_servers == 1 and eu.avg_cpu_usage is None and close(eu.avg_memory_usage, 50)
    us = got[("us-east", "web")]
    assert us.num_servers == 2 and close(us.avg_cpu_usage, 62.5) and close(us.avg_memory_usage, 61.5)
    assert close(us.avg_disk_io, 45) and close(us.total_network_in, 14) and close(us.total_network_out, 46)
    assert us.high_utilization_count == 2 and close(us.high_utilization_percentage, 40)


def test_reports(layers):
    health, hourly, location = layers["health"], layers["hourly"], layers["location"]
    dates = [r.metric_date for r in reports.recent_dates(health).collect()]
    assert dates == [dt.date(2024, 5, 2), dt.date(2024, 5, 1)]
    day = dt.date(2024, 5, 1)
    ranked = reports.rank_worst(health, day)
    worst = [r.server_name for r in ranked.orderBy("rank").collect()]
    assert worst == [B[1], A[1], C[1]]
    display = [r.server_name for r in reports.order_by_score(ranked).collect()]
    assert display == [A[1], C[1], B[1]]
    kpi = reports.health_kpis(ranked).first()
    assert close(kpi.avg_health_score, 48.6) and close(kpi.avg_cpu, 55) and close(kpi.avg_memory, 172 / 3)
    profile = reports.hourly_profile(reports.slice_filter(hourly, date=day))
    web10 = profile.where("server_type = 'web' AND hour_of_day = 10").first()
    assert close(web10.avg_cpu, 67.5)
    long = reports.network_traffic_long(profile).collect()
    assert len(long) == 6
    assert [(r.server_type, r.hour_of_day, r.traffic_type) for r in long if r.traffic_volume is None] == [
        ("web", 11, "total_net_in")
    ]
    matrix = reports.cpu_matrix(reports.location_profile(reports.slice_filter(location, date=day))).collect()
    cells = [(r.location, t, r[t]) for r in matrix for t in reports.MATRIX_TYPES if r[t] is not None]
    assert cells == [("us-east", "web", 62.5)]
    assert {r.location for r in matrix} == {"us-east", "europe"}


def test_empty_worst_list_has_no_kpi_row(layers):
    ranked = reports.rank_worst(layers["health"], dt.date(2020, 1, 1))
    assert ranked.count() == 0
    assert reports.health_kpis(ranked).count() == 0


def test_status_bands(spark):
    df = spark.createDataFrame(
        [(i, float(v) if v is not None else None) for i, v in enumerate([0, 49.99, 50, 79.99, 80, 100, None])],
        "i int, v double",
    ).withColumnRenamed("v", "server_health_score")

    rows = df.select("i", status_band(F.col("server_health_score"), True).alias("b"),
                     status_band(F.col("server_health_score"), False).alias("c")).orderBy("i").collect()
    assert [r.b for r in rows] == ["red", "red", "orange", "orange", "green", "green", None]
    assert [r.c for r in rows] == ["green", "green", "orange", "orange", "red", "red", None]


def test_null_out_of_range_is_idempotent(spark):
    bronze = spark.createDataFrame(ROWS, schemas.BRONZE)
    once = silver.null_out_of_range(bronze)
    twice = silver.null_out_of_range(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.count() == len(ROWS)


def test_cpu_matrix_keeps_locations_without_listed_types(spark):
    # Profile rows made up for the test: one location has only an unlisted type and a
    # case variant, another a null location that must not become a row.
    profile = spark.createDataFrame(
        [
            ("asia", "gpu", 50.0, 1.0, 0, 0.0),
            ("asia", "Web", 40.0, 1.0, 0, 0.0),
            ("europe", "web", 30.0, 1.0, 0, 0.0),
            ("europe", "cache", None, 1.0, 0, 0.0),
            (None, "web", 10.0, 1.0, 0, 0.0),
        ],
        "location string, server_type string, avg_cpu double, avg_memory double, high_util_count long, high_util_pct double",
    )
    rows = {r.location: r for r in reports.cpu_matrix(profile).collect()}
    assert set(rows) == {"asia", "europe"}
    assert all(rows["asia"][t] is None for t in reports.MATRIX_TYPES)
    assert rows["europe"].web == 30.0 and rows["europe"].cache is None


def test_rank_in_location_ties_and_nulls(spark):
    from fleetlens.operators.history import rank_in_location

    day = dt.date(2024, 5, 1)
    # Health rows made up for the test: a tie, two null scores and a null location.
    health = spark.createDataFrame(
        [
            ("a", "n", "t", "eu", day, 40.0),
            ("b", "n", "t", "eu", day, 40.0),
            ("c", "n", "t", "eu", day, 70.0),
            ("d", "n", "t", "eu", day, None),
            ("e", "n", "t", "eu", day, None),
            ("f", "n", "t", None, day, 90.0),
        ],
        "server_id string, server_name string, server_type string, location string, metric_date date, "
        "server_health_score double",
    )
    got = {r.server_id: (r.rank_in_location, r.location_rows) for r in rank_in_location(health).collect()}
    assert got == {"a": (1, 5), "b": (1, 5), "c": (3, 5), "d": (4, 5), "e": (4, 5), "f": (1, 1)}
