"""Answering stored dashboard requests in bulk.

A request names a date (null for the latest) and two lists, types and locations; an empty
list means no restriction and entries match exactly. Many requests ask for the same
selection, so requests are first reduced to their distinct selections (date plus the
sorted, de-duplicated lists). Each selection is expanded to the concrete
(date, type, location) combinations present in the table, and the table is joined to
those on equality (null-safe), so no request ever scans a whole day row by row and a
popular selection is computed once. Results are joined back to the requests; the
per-selection result is broadcast only after its size is checked.

Two reductions keep the join small while staying exact. A selection's slice is a union
of disjoint (date, type, location) groups, so its k least healthy rows are among the k
least healthy of each group: only those candidates are joined. Means and sums of a slice
are combined from per-group partial sums and counts, so profiles join one row per group
and hour instead of one per server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timecols import MICROS_PER_HOUR
from fleetlens.operators import reports
from fleetlens.operators.scale import join_small, materialize, top_k_per_group
from fleetlens.schemas import IDENTITY

SELECTION = ["report_date", "_types", "_locations"]


def _normalized(list_col: str) -> Column:
    return F.array_sort(F.array_distinct(F.col(list_col)))


def resolve_requests(requests: DataFrame, default_date: Column, *more: Column) -> DataFrame:
    """Add the report date (the request's, else ``default_date``) and the selection key."""
    return requests.select(
        "request_id",
        F.coalesce(F.col("metric_date"), default_date).alias("report_date"),
        _normalized("server_types").alias("_types"),
        _normalized("locations").alias("_locations"),
        *more,
    )


def _matches(values: Column, value: Column) -> Column:
    return (F.size(values) == 0) | F.coalesce(F.array_contains(values, value), F.lit(False))


def _selection_groups(selections: DataFrame, combos: DataFrame) -> DataFrame:
    """Each selection with the (type, location) groups of its date that it covers.

    Selections naming types are joined to the groups on (date, type) after exploding their
    type list, those naming only locations on (date, location), and those naming neither
    on the date alone (they cover every group of it). Every join is on equality and
    emits only groups the selection can cover; the remaining list is then checked.
    """
    c = combos.select(F.col("metric_date").alias("_d"), F.col("server_type").alias("_st"), F.col("location").alias("_loc"))
    by_type = (
        selections.where(F.size("_types") > 0)
        .select(*SELECTION, F.explode(F.array_distinct("_types")).alias("_entry"))
        .join(c, (F.col("report_date") == F.col("_d")) & (F.col("_entry") == F.col("_st")))
        .where(_matches(F.col("_locations"), F.col("_loc")))
    )
    by_location = (
        selections.where((F.size("_types") == 0) & (F.size("_locations") > 0))
        .select(*SELECTION, F.explode(F.array_distinct("_locations")).alias("_entry"))
        .join(c, (F.col("report_date") == F.col("_d")) & (F.col("_entry") == F.col("_loc")))
    )
    everything = (
        selections.where((F.size("_types") == 0) & (F.size("_locations") == 0))
        .join(c, F.col("report_date") == F.col("_d"))
    )
    cols = [*SELECTION, "_st", "_loc"]
    return by_type.select(*cols).unionByName(by_location.select(*cols)).unionByName(everything.select(*cols))


def slice_rows(table: DataFrame, selections: DataFrame) -> DataFrame:
    """Rows of ``table`` (with metric_date, server_type, location) in each selection's slice."""
    combos = table.select("metric_date", "server_type", "location").distinct()
    pairs = _selection_groups(selections, combos)
    cond = [
        table["metric_date"] == pairs["report_date"],
        table["server_type"].eqNullSafe(pairs["_st"]),
        table["location"].eqNullSafe(pairs["_loc"]),
    ]
    return join_small(table, pairs, cond, "inner").drop("_st", "_loc")


def _selections(resolved: DataFrame) -> DataFrame:
    return resolved.select(*SELECTION).distinct()


def _per_request(resolved: DataFrame, per_selection: DataFrame) -> DataFrame:
    """Attach per-selection results to every request asking for that selection."""
    return join_small(resolved, per_selection, SELECTION, "inner").drop("_types", "_locations")


GROUP = ["metric_date", "server_type", "location"]


def _candidates(health: DataFrame, k: int) -> DataFrame:
    """The k least healthy rows of every (date, type, location) group."""
    return top_k_per_group(health, GROUP, reports.worst_order(), k).drop("rank")


def worst_per_request(requests: DataFrame, health: DataFrame, k: int = 20) -> DataFrame:
    resolved = resolve_requests(requests, reports.latest_date(health))
    sliced = slice_rows(_candidates(health, k), _selections(resolved))
    ranked = top_k_per_group(sliced, SELECTION, reports.worst_order(), k).select(
        *SELECTION,
        "rank",
        *IDENTITY,
        "server_health_score",
        "avg_daily_cpu",
        "avg_daily_memory",
        "high_utilization_percentage",
    )
    return _per_request(resolved, ranked).select(
        "request_id",
        "rank",
        "report_date",
        *IDENTITY,
        "server_health_score",
        "avg_daily_cpu",
        "avg_daily_memory",
        "high_utilization_percentage",
    )


def kpis_per_request(requests: DataFrame, health: DataFrame, k: int = 20) -> DataFrame:
    resolved = resolve_requests(requests, reports.latest_date(health))
    sliced = slice_rows(_candidates(health, k), _selections(resolved))
    ranked = top_k_per_group(sliced, SELECTION, reports.worst_order(), k)
    kpis = ranked.groupBy(*SELECTION).agg(
        F.avg("server_health_score").alias("avg_health_score"),
        F.avg("avg_daily_cpu").alias("avg_cpu"),
        F.avg("avg_daily_memory").alias("avg_memory"),
    )
    return _per_request(resolved, kpis).select("request_id", "avg_health_score", "avg_cpu", "avg_memory")


def resolution(requests: DataFrame, health: DataFrame) -> DataFrame:
    """Each request's report date and slice size; requests matching nothing give 0 and 0."""
    resolved = resolve_requests(requests, reports.latest_date(health))
    sliced = slice_rows(health, _selections(resolved))
    sizes = sliced.groupBy(*SELECTION).agg(
        F.count(F.lit(1)).alias("health_rows"), F.count_distinct("server_id").alias("servers")
    )
    joined = join_small(resolved, sizes, SELECTION, "left")
    return joined.select(
        "request_id",
        "report_date",
        F.coalesce(F.col("health_rows"), F.lit(0)).cast("long").alias("health_rows"),
        F.coalesce(F.col("servers"), F.lit(0)).cast("long").alias("servers"),
    )


def _mean(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))


def _total(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, F.sum(total))


def hourly_profile_per_request(requests: DataFrame, hourly: DataFrame, default_date: Column) -> DataFrame:
    resolved = resolve_requests(requests, default_date)
    partial = hourly.groupBy(*GROUP, "hour_of_day").agg(
        *[
            agg
            for src, name in (
                ("avg_cpu_usage", "cpu"),
                ("avg_memory_usage", "memory"),
                ("avg_disk_io", "disk"),
                ("total_network_in", "net_in"),
                ("total_network_out", "net_out"),
            )
            for agg in (F.sum(src).alias(f"_s_{name}"), F.count(src).alias(f"_n_{name}"))
        ]
    )
    sliced = slice_rows(partial, _selections(resolved))
    profile = sliced.groupBy(*SELECTION, "server_type", "hour_of_day").agg(
        _mean("_s_cpu", "_n_cpu").alias("avg_cpu"),
        _mean("_s_memory", "_n_memory").alias("avg_memory"),
        _mean("_s_disk", "_n_disk").alias("avg_disk_io"),
        _total("_s_net_in", "_n_net_in").alias("total_net_in"),
        _total("_s_net_out", "_n_net_out").alias("total_net_out"),
    )
    return _per_request(resolved, profile).select(
        "request_id", "server_type", "hour_of_day", "avg_cpu", "avg_memory", "avg_disk_io", "total_net_in", "total_net_out"
    )


def location_profile_per_request(requests: DataFrame, location: DataFrame, default_date: Column) -> DataFrame:
    resolved = resolve_requests(requests, default_date)
    sliced = slice_rows(location, _selections(resolved))
    profile = reports.location_profile(sliced, extra_keys=SELECTION)
    return _per_request(resolved, profile).select(
        "request_id", "location", "server_type", "avg_cpu", "avg_memory", "high_util_count", "high_util_pct"
    )


# What a slice is reported by: rows, and per row whether it has a CPU value, the value, and the flag.
FIGURES = ("rows", "with_cpu", "cpu", "flagged")


# Readings without an ingest time count as known from the start.
NEVER_LATE = -(1 << 62)


def _with_known_date(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """``requests`` with the latest date of which any reading was known at ``requested_at``, in ``known_date``."""
    since = F.min(F.coalesce(F.unix_micros("ingest_timestamp"), F.lit(NEVER_LATE))).alias("since")
    days = silver.groupBy("metric_date").agg(since).select(F.collect_list(F.struct("metric_date", "since"))).scalar()
    known = F.filter("_days", lambda day: day.since <= F.unix_micros("requested_at"))
    latest = F.array_max(F.transform(known, lambda day: day.metric_date))
    return requests.withColumn("_days", days).withColumn("known_date", latest).drop("_days")


def changes_since_request(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Each request's slice as it was known when asked for, beside the same slice now.

    Readings and requests are put on one timeline per (date, type, location) group, readings by
    ingest time, and running sums are read off where a request stands. A group's timeline is
    summed hour by hour, with the totals of earlier hours added from a small table, so neither
    a popular date nor a busy group is ordered in one task.
    """
    requests = _with_known_date(requests, silver)
    resolved = materialize(resolve_requests(requests, F.col("known_date"), F.unix_micros("requested_at").alias("at")))
    groups = _selection_groups(_selections(resolved), silver.select(*GROUP).distinct())
    points = join_small(resolved, groups, SELECTION).select(
        F.col("report_date").alias("metric_date"), F.col("_st").alias("server_type"), F.col("_loc").alias("location"), "at", "request_id"
    )
    readings = silver.select(
        *GROUP,
        F.coalesce(F.unix_micros("ingest_timestamp"), F.lit(NEVER_LATE)).alias("at"),
        F.lit(1).cast("long").alias("rows"),
        F.col("cpu_usage").isNotNull().cast("long").alias("with_cpu"),
        F.coalesce("cpu_usage", F.lit(0.0)).alias("cpu"),
        F.col("is_high_utilization").cast("long").alias("flagged"),
    )
    hour = F.floor(F.col("at") / MICROS_PER_HOUR).alias("hour")
    timeline = readings.unionByName(points, allowMissingColumns=True).select("*", hour)
    hours = timeline.groupBy(*GROUP, "hour").agg(*[F.sum(c).alias(c) for c in FIGURES])
    earlier = Window.partitionBy(*GROUP).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*GROUP)
    before = hours.select(
        *[F.col(c).alias(f"_{c}") for c in (*GROUP, "hour")],
        *[F.sum(c).over(earlier).alias(f"{c}_before") for c in FIGURES],
        *[F.sum(c).over(everything).alias(f"{c}_now") for c in FIGURES],
    )
    # Readings that arrived at the very moment of a request were known to it: a range frame includes them.
    within = Window.partitionBy(*GROUP, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    standing = timeline.select("*", *[F.sum(c).over(within).alias(f"{c}_within") for c in FIGURES]).where("request_id IS NOT NULL")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*GROUP, "hour")]
    zero = F.lit(0)
    sums = standing.join(before, same).groupBy("request_id").agg(
        *[F.sum(F.coalesce(f"{c}_before", zero) + F.coalesce(f"{c}_within", zero)).alias(f"{c}_then") for c in FIGURES],
        *[F.sum(F.coalesce(f"{c}_now", zero)).alias(f"{c}_now") for c in FIGURES],
    )

    def mean(total: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    return (
        resolved.select("request_id", "report_date")
        .join(sums, "request_id", "left")
        .select(
            "request_id",
            "report_date",
            *[F.coalesce(f"rows_{when}", zero).cast("long").alias(f"readings_{when}") for when in ("then", "now")],
            *[mean(f"cpu_{when}", f"with_cpu_{when}").alias(f"avg_cpu_{when}") for when in ("then", "now")],
            *[(mean(f"flagged_{when}", f"rows_{when}") * 100).alias(f"high_utilization_percentage_{when}") for when in ("then", "now")],
        )
    )
