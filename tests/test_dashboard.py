"""One dashboard load carries every panel, each consistent with its stand-alone report."""

import json
import math

from pyspark.sql import functions as F

from fleetlens.plans import dashboard, layers

PANELS = {
    "server_type_options",
    "location_options",
    "recent_dates",
    "worst_servers",
    "health_kpis",
    "hourly_profile",
    "network_traffic",
    "location_profile",
    "cpu_matrix",
}


def test_dashboard_load_has_every_panel(spark, data_dir):
    root = f"{data_dir}/odd"
    out = dashboard.dashboard_load(spark, root)
    assert out.columns == ["panel", "position", "content"]
    rows = out.collect()
    by_panel = {}
    for r in rows:
        by_panel.setdefault(r.panel, []).append(r)
    assert PANELS <= set(by_panel)
    assert len(by_panel["recent_dates"]) == layers.recent_metric_dates(spark, root).count()
    assert len(by_panel["worst_servers"]) <= 20
    assert len(by_panel["network_traffic"]) == 2 * len(by_panel["hourly_profile"])
    options = [json.loads(r.content).get("server_type") for r in sorted(by_panel["server_type_options"], key=lambda r: r.position)]
    expected = [r.server_type for r in layers.server_type_options(spark, root).collect()]
    assert options == expected
    positions = [r.position for r in by_panel["worst_servers"]]
    assert sorted(positions) == list(range(1, len(positions) + 1))
    assert out.where(F.col("content").isNull()).count() == 0


def test_dashboard_worst_panel_equals_bulk_answer_for_latest_request(spark, data_dir):
    from pyspark.sql import functions as F

    from fleetlens.plans import reports_history

    root = f"{data_dir}/odd"
    reqs = layers.requests(spark, root)
    latest = reqs.orderBy(F.desc("requested_at"), F.desc("request_id")).first().request_id
    bulk = (
        reports_history.worst_servers_per_request(spark, root)
        .where(F.col("request_id") == latest)
        .orderBy("rank")
        .collect()
    )
    panel = dashboard.dashboard_load(spark, root).where("panel = 'worst_servers'").orderBy("position").collect()
    got = [(json.loads(r.content).get("server_name"), json.loads(r.content).get("server_health_score")) for r in panel]
    want = [(r.server_name, r.server_health_score) for r in bulk]
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, a), (_, b) in zip(got, want):
        # Means may differ in the last bits with the order of summation.
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)
