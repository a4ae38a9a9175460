"""Gaps and high-utilisation episodes on built rows, against brute-force Python.

The readings are made up for the test: they sit on chunk boundaries, repeat timestamps
with mixed flags, and include gaps of exactly the limit.
"""

import datetime as dt
import random

import pytest

from fleetlens import schemas
from fleetlens.operators import silver, timeline

T0 = dt.datetime(2026, 3, 2, 9, 55, tzinfo=dt.timezone.utc)


def build_rows(seed=7, n=400):
    rng = random.Random(seed)
    rows = []
    for server in ("s1", "s2", "s3"):
        t = T0
        for _ in range(n):
            step = rng.choice([0, 1, 30, 59, 600, 600, 601, 3599, 3600, 7200])
            t = t + dt.timedelta(seconds=step, microseconds=rng.choice([0, 0, 1, 999999]))
            cpu = rng.choice([10.0, 90.0, 90.01, 95.0, None])
            mem = rng.choice([20.0, 91.0, None])
            rows.append((server, "name", "web", "eu", t, cpu, mem, 1.0, 1.0, 1.0, t))
            if rng.random() < 0.1:
                rows.append((server, "name", "web", "eu", t, 99.0 if cpu is None else cpu, mem, 1.0, 1.0, 1.0, t))
    return rows


@pytest.fixture(scope="module")
def silver_rows(spark):
    rows = build_rows()
    return rows, silver.silver_readings(spark.createDataFrame(rows, schemas.BRONZE)).cache()


def brute_gaps(rows, limit_s=600):
    out = set()
    for server in {r[0] for r in rows}:
        ts = sorted({r[4] for r in rows if r[0] == server})
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > limit_s:
                out.add((server, a.replace(tzinfo=None), b.replace(tzinfo=None), round((b - a).total_seconds(), 6)))
    return out


def brute_episodes(rows):
    out = set()
    for server in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == server]
        ts = sorted({r[4] for r in mine})
        flagged = {t: any((r[5] or 0) > 90 or (r[6] or 0) > 90 for r in mine if r[4] == t) for t in ts}
        run = []
        for t in ts + [None]:
            if t is not None and flagged[t]:
                run.append(t)
                continue
            if run:
                members = [r for r in mine if r[4] in set(run)]
                cpus = [r[5] for r in members if r[5] is not None]
                mems = [r[6] for r in members if r[6] is not None]
                out.add(
                    (
                        server,
                        run[0].replace(tzinfo=None),
                        run[-1].replace(tzinfo=None),
                        len(members),
                        max(cpus) if cpus else None,
                        max(mems) if mems else None,
                    )
                )
                run = []
    return out


def test_gaps_match_brute_force(silver_rows):
    rows, sil = silver_rows
    got = {(r.server_id, r.gap_start, r.gap_end, round(r.gap_seconds, 6)) for r in timeline.reading_gaps(sil).collect()}
    assert got == brute_gaps(rows)


def test_exact_limit_is_not_a_gap(spark):
    rows = [
        ("s", "n", "t", "l", T0, 1.0, 1.0, 1.0, 1.0, 1.0, T0),
        ("s", "n", "t", "l", T0 + dt.timedelta(minutes=10), 1.0, 1.0, 1.0, 1.0, 1.0, T0),
        ("s", "n", "t", "l", T0 + dt.timedelta(minutes=20, microseconds=1), 1.0, 1.0, 1.0, 1.0, 1.0, T0),
    ]
    sil = silver.silver_readings(spark.createDataFrame(rows, schemas.BRONZE))
    got = timeline.reading_gaps(sil).collect()
    assert [(r.gap_start, r.gap_seconds) for r in got] == [((T0 + dt.timedelta(minutes=10)).replace(tzinfo=None), 600.000001)]


def test_episodes_match_brute_force(silver_rows):
    rows, sil = silver_rows
    got = {
        (r.server_id, r.episode_start, r.episode_end, r.readings, r.peak_cpu, r.peak_memory)
        for r in timeline.high_utilization_episodes(sil).collect()
    }
    assert got == brute_episodes(rows)


def test_silent_servers_boundary(spark):
    # Readings made up for the test: one server exactly 60 minutes behind the latest
    # reading (not silent), one a microsecond more (silent), one far behind.
    latest = T0 + dt.timedelta(hours=5)
    rows = [
        ("live", "n", "t", "l", latest, 1.0, 1.0, 1.0, 1.0, 1.0, latest),
        ("edge", "n", "t", "l", latest - dt.timedelta(minutes=60), 1.0, 1.0, 1.0, 1.0, 1.0, latest),
        ("gone", "n", "t", "l", latest - dt.timedelta(minutes=60, microseconds=1), 1.0, 1.0, 1.0, 1.0, 1.0, latest),
        ("old", "n", "t", "l", latest - dt.timedelta(hours=3, seconds=59), 1.0, 1.0, 1.0, 1.0, 1.0, latest),
    ]
    sil = silver.silver_readings(spark.createDataFrame(rows, schemas.BRONZE))
    got = {r.server_id: r.silent_minutes for r in timeline.silent_servers(sil).collect()}
    assert got == {"gone": 60, "old": 180}
