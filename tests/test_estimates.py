"""Approximate and learned queries checked against brute-force values computed in the test."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import distributions, gold, models
from fleetlens.plans.layers import silver_table


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return silver_table(spark, f"{data_dir}/odd").cache()


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_delay_percentiles_within_rank_bound(silver):
    exact = defaultdict(list)
    for r in silver.where("processing_delay_ms IS NOT NULL").select("metric_date", "processing_delay_ms").collect():
        exact[r.metric_date].append(r.processing_delay_ms)
    got = distributions.delay_percentiles(silver).collect()
    assert {r.metric_date for r in got} == set(exact)
    for r in got:
        vals = exact[r.metric_date]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, v, q), (r.metric_date, q, v)


def test_cpu_quantiles_within_rank_bound(silver):
    exact = defaultdict(list)
    for r in silver.where("cpu_usage IS NOT NULL").select("server_type", "metric_date", "cpu_usage").collect():
        exact[(r.server_type, r.metric_date)].append(r.cpu_usage)
    got = distributions.cpu_quantiles(silver).collect()
    assert {(r.server_type, r.metric_date) for r in got} == set(exact)
    for r in got:
        vals = exact[(r.server_type, r.metric_date)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.median_cpu, 0.5) and _rank_ok(vals, r.p90_cpu, 0.9)


def test_approx_distinct_servers_close_to_exact(silver):
    exact = {
        (r.location, r.server_type, r.metric_date): r.num_servers for r in gold.location_rollup(silver).collect()
    }
    got = {(r.location, r.server_type, r.metric_date): r.approx_servers for r in distributions.approx_distinct_servers(silver).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_meet_support_bounds(silver):
    counts = {r.server_id: r["count"] for r in silver.groupBy("server_id").count().collect()}
    n = sum(counts.values())
    got = {r.server_id: r.approx_readings for r in distributions.heavy_hitters(silver).collect()}
    for sid, c in counts.items():
        if c >= 0.01 * n:
            assert sid in got
        if c < 0.005 * n:
            assert sid not in got
    for sid, est in got.items():
        assert abs(est - counts[sid]) <= 0.001 * n


def test_load_clusters_are_a_kmeans_fixed_point(silver):
    rows = models.load_clusters(silver, k=5).collect()
    points = {r.server_id: (r.mean_cpu, r.mean_memory) for r in models.server_points(silver).collect()}
    assert {r.server_id for r in rows} == set(points)
    centroids = {}
    members = defaultdict(list)
    for r in rows:
        centroids[r.cluster] = (r.centroid_cpu, r.centroid_memory)
        members[r.cluster].append(points[r.server_id])
    assert len(centroids) <= 5
    for c, pts in members.items():
        mx = sum(p[0] for p in pts) / len(pts)
        my = sum(p[1] for p in pts) / len(pts)
        assert abs(mx - centroids[c][0]) <= 1e-6 and abs(my - centroids[c][1]) <= 1e-6
    for r in rows:
        p = points[r.server_id]
        own = math.dist(p, centroids[r.cluster])
        assert all(own <= math.dist(p, other) + 1e-9 for other in centroids.values())


def test_forecast_beats_or_matches_baseline(silver):
    got = models.cpu_forecast(silver).collect()
    latest = silver.select(F.max("metric_date")).first()[0]
    hist = silver.where((F.col("metric_date") < latest) & F.col("cpu_usage").isNotNull()).select(
        "server_id", "hour_of_day", "cpu_usage"
    ).collect()
    by_hour, by_server, overall = defaultdict(list), defaultdict(list), []
    for r in hist:
        by_hour[(r.server_id, r.hour_of_day)].append(r.cpu_usage)
        by_server[r.server_id].append(r.cpu_usage)
        overall.append(r.cpu_usage)
    mean = lambda xs: sum(xs) / len(xs)
    today = defaultdict(list)
    for r in silver.where((F.col("metric_date") == latest) & F.col("cpu_usage").isNotNull()).collect():
        today[(r.server_id, r.hour_of_day)].append(r.cpu_usage)
    assert {(r.server_id, r.hour_of_day) for r in got} == set(today)
    base_err, model_err = 0.0, 0.0
    for r in got:
        key = (r.server_id, r.hour_of_day)
        assert math.isclose(r.actual_cpu, mean(today[key]), rel_tol=1e-9)
        if key in by_hour:
            base = mean(by_hour[key])
        elif r.server_id in by_server:
            base = mean(by_server[r.server_id])
        else:
            base = mean(overall)
        base_err += abs(base - r.actual_cpu)
        model_err += abs(r.predicted_cpu - r.actual_cpu)
    assert model_err <= base_err + 1e-9


def test_anomaly_scores_flag_far_readings(silver):
    scored = models.anomaly_scores(silver)
    assert scored.count() == silver.count()
    assert scored.where("anomaly_score < -1e-6").count() == 0
    stats = scored.where("anomaly_score IS NOT NULL").agg(F.avg("anomaly_score").alias("m")).first()
    # The mean squared Mahalanobis distance of a fitted group is close to its dimension.
    assert 3.0 <= stats.m <= 7.0


def test_risk_model_scores_latest_day(silver):
    health = gold.health_summary(silver)
    out = models.risk_model(health).collect()
    latest = health.select(F.max("metric_date")).first()[0]
    expected = health.where(
        (F.col("metric_date") == latest) & F.col("avg_daily_cpu").isNotNull() & F.col("avg_daily_memory").isNotNull()
    ).count()
    assert len(out) == expected
    assert all(0.0 <= r.risk_probability <= 1.0 for r in out)


def test_location_health_spread_bounds(silver):
    from fleetlens.operators.history import location_health_spread

    health = gold.health_summary(silver)
    rows = location_health_spread(health).collect()
    exact = defaultdict(list)
    for r in health.select("location", "metric_date", "server_health_score").collect():
        exact[(r.location, r.metric_date)].append(r.server_health_score)
    assert {(r.location, r.metric_date) for r in rows} == set(exact)
    for r in rows:
        scores = [s for s in exact[(r.location, r.metric_date)] if s is not None]
        assert r.health_rows == len(exact[(r.location, r.metric_date)]) and r.scored_rows == len(scores)
        if scores:
            assert r.min_score == min(scores) and r.max_score == max(scores)
            assert r.min_score <= r.q1_score <= r.median_score <= r.q3_score <= r.max_score
            assert _rank_ok(scores, r.median_score, 0.5)


def test_risk_model_beats_base_rate_on_held_out_day(silver):
    row = models.risk_model_holdout(gold.health_summary(silver)).first()
    assert row.pairs > 0 and 0 < row.positives < row.pairs
    assert row.auc > 0.6
    assert row.brier_model <= row.brier_base_rate


def test_anomaly_scores_equal_numpy_mahalanobis(silver):
    import numpy as np

    from fleetlens.schemas import MEASURES

    scored = models.anomaly_scores(silver).where("anomaly_score IS NOT NULL").collect()
    complete = [r for r in silver.collect() if all(r[m] is not None and np.isfinite(r[m]) for m in MEASURES)]
    by_type = defaultdict(list)
    for r in complete:
        by_type[r.server_type].append([r[m] for m in MEASURES])
    params = {}
    for t, xs in by_type.items():
        if len(xs) >= 30:
            x = np.array(xs)
            params[t] = (x.mean(axis=0), np.linalg.inv(np.cov(x, rowvar=False)))
    checked = 0
    for r in scored[:2000]:
        mu, inv = params[r.server_type]
        d = np.array([r[m] for m in MEASURES]) - mu
        want = float(d @ inv @ d)
        assert abs(r.anomaly_score - want) <= 1e-6 * max(1.0, want)
        checked += 1
    assert checked > 100
