"""One dashboard load: every panel the dashboard shows, for the latest stored request.

The panels are returned together as one long DataFrame (panel, position, content) with
each panel row as JSON text, so a single lazy plan carries the whole page. Bronze is
scanned once into a per-hour partial rollup written to the shared folder, and the three
gold tables the page reads are finished from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import gold, reports
from fleetlens.operators.scale import materialize, number_rows
from fleetlens.plans.layers import requests as read_requests
from fleetlens.plans.layers import silver_table


def _panel(name: str, df: DataFrame, order: list) -> DataFrame:
    """One panel's rows as JSON, numbered in display order (panels are a few hundred rows at most)."""
    numbered = number_rows(df, order, "_position")
    return numbered.select(
        F.lit(name).alias("panel"),
        F.col("_position").alias("position"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("content"),
    )


def dashboard_panels(requests: DataFrame, health: DataFrame, hourly: DataFrame, location: DataFrame) -> DataFrame:
    """All panels for the most recent request (each panel is bounded by the dashboard's limits).

    The request's own row (a date and two short lists) is the only value brought to the
    driver; it becomes literal filters, so date filters prune stored partitions.
    """
    latest = requests.orderBy(F.desc("requested_at"), F.desc("request_id")).limit(1).collect()
    date, types, locations = reports.latest_date(health), [], []
    if latest:
        req_row = latest[0]
        if req_row.metric_date is not None:
            date = F.lit(req_row.metric_date)
        types = sorted(set(req_row.server_types), key=lambda v: (v is None, v or ""))
        locations = sorted(set(req_row.locations), key=lambda v: (v is None, v or ""))
    ranked = reports.rank_worst(health, date, types, locations)
    hourly_profile = reports.hourly_profile(reports.slice_filter(hourly, types, locations, date))
    location_profile = reports.location_profile(reports.slice_filter(location, types, locations, date))
    panels = [
        _panel(
            "server_type_options", reports.filter_options(health, "server_type"), [F.asc_nulls_first("server_type")]
        ),
        _panel("location_options", reports.filter_options(health, "location"), [F.asc_nulls_first("location")]),
        _panel("recent_dates", reports.recent_dates(health), [F.desc("metric_date")]),
        _panel("worst_servers", ranked.select("rank", *reports.WORST_COLUMNS), [F.col("rank")]),
        _panel("health_kpis", reports.health_kpis(ranked), [F.lit(1)]),
        _panel("hourly_profile", hourly_profile, [F.asc_nulls_first("server_type"), "hour_of_day"]),
        _panel(
            "network_traffic",
            reports.network_traffic_long(hourly_profile),
            [F.asc_nulls_first("server_type"), "hour_of_day", "traffic_type"],
        ),
        _panel("location_profile", location_profile, [F.asc_nulls_first("location"), F.asc_nulls_first("server_type")]),
        _panel("cpu_matrix", reports.cpu_matrix(location_profile), ["location"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def dashboard_load(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard panel for the most recent stored request, as (panel, position, content JSON)."""
    partial = materialize(gold.partial_rollup(silver_table(spark, root)))
    return dashboard_panels(
        read_requests(spark, root),
        materialize(gold.health_from_partial(partial)),
        materialize(gold.hourly_from_partial(partial)),
        materialize(gold.location_from_partial(partial)),
    )
