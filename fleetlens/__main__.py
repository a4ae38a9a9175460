"""Command-line entry for running fleetlens jobs, for example with spark-submit.

    python -m fleetlens query worst_servers_latest_date --root /data/raw --out /data/reports/worst
    python -m fleetlens refresh --root /data/raw --tables /data/tables
    python -m fleetlens backfill --late /data/deliveries/late.parquet --bronze /data/tables/raw_server_metrics.parquet --tables /data/tables --delivery 2026-03-22
    python -m fleetlens ingest --topic metrics --format kafka --option kafka.bootstrap.servers=host:9092 --tables /data/tables --checkpoints /data/ck
    python -m fleetlens publish --root /data/raw --target metrics --format kafka --option kafka.bootstrap.servers=host:9092
    python -m fleetlens report worst_servers --tables /data/tables --out /data/reports/worst --date 2026-03-15 --type web --location europe
    python -m fleetlens layers --tables /data/tables --checkpoints /data/ck --interval "15 minutes"
    python -m fleetlens merge --tables /data/tables
    python -m fleetlens withdraw --tables /data/tables --delivery 2026-03-22
    python -m fleetlens expire --tables /data/tables --before 2026-01-01
    python -m fleetlens settle --tables /data/tables --before 2026-03-01
    python -m fleetlens dashboard --root /data/raw --tables /data/tables --out /data/reports/page
    python -m fleetlens mend --tables /data/tables
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from fleetlens import schemas
from fleetlens.session import build_session
from fleetlens.sources.streams import DEFAULT_BATCH_MESSAGES

QUERY_MODULES = ("layers", "quality", "reports_history", "topic", "learned", "dashboard", "refresh", "continuous", "stored")


# Reports over stored gold that take a date, server types and locations.
REPORTS = ("worst_servers", "health_kpis", "hourly_profile", "network_traffic", "location_profile", "cpu_matrix")


def find_query(name: str):
    """The query function named ``name`` in one of the plan modules."""
    for module_name in QUERY_MODULES:
        module = importlib.import_module(f"fleetlens.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens")
    parser.add_argument("--local", action="store_true", help="use local-mode settings instead of the cluster profile")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one query over a data root and write its result")
    q.add_argument("name")
    q.add_argument("--root", required=True)
    q.add_argument("--out", required=True)

    r = sub.add_parser("refresh", help="rebuild silver and the three gold tables from bronze")
    r.add_argument("--root", required=True, help="folder holding raw_server_metrics.parquet")
    r.add_argument("--tables", required=True)

    b = sub.add_parser("backfill", help="append a late delivery and rebuild the dates it touches")
    b.add_argument("--late", required=True)
    b.add_argument("--bronze", required=True)
    b.add_argument("--tables", required=True)
    b.add_argument("--delivery", required=True)

    i = sub.add_parser("ingest", help="continuous topic-to-bronze job")
    i.add_argument("--topic", required=True)
    i.add_argument("--format", default="kafka")
    i.add_argument("--option", action="append", default=[], help="source option key=value")
    i.add_argument("--tables", required=True)
    i.add_argument("--checkpoints", required=True)
    i.add_argument("--interval", default="1 second")
    i.add_argument("--batch", type=int, default=DEFAULT_BATCH_MESSAGES, help="messages per batch; 0 for no limit")

    p = sub.add_parser("publish", help="send stored readings to a topic or to text files")
    p.add_argument("--root", required=True)
    p.add_argument("--target", required=True, help="topic or folder")
    p.add_argument("--format", default="text", choices=("text", "kafka"))
    p.add_argument("--option", action="append", default=[], help="sink option key=value")

    rep = sub.add_parser("report", help="one dashboard report from the stored gold tables")
    rep.add_argument("name", choices=REPORTS)
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--date", type=dt.date.fromisoformat, help="default: the latest day stored")
    rep.add_argument("--type", action="append", default=[], help="server type to include; repeat for more")
    rep.add_argument("--location", action="append", default=[], help="location to include; repeat for more")

    page = sub.add_parser("dashboard", help="all panels for the latest stored request, from the stored gold tables")
    page.add_argument("--root", required=True, help="folder holding report_requests.parquet")
    page.add_argument("--tables", required=True)
    page.add_argument("--out", required=True)

    lay = sub.add_parser("layers", help="continuous silver append and touched-date gold refresh")
    lay.add_argument("--tables", required=True)
    lay.add_argument("--checkpoints", required=True)
    lay.add_argument("--interval", default="15 minutes")

    upkeep = {
        "merge": "take new deliveries in bronze into silver and gold",
        "withdraw": "take a faulty delivery out of all tables",
        "expire": "drop old readings, while gold keeps counting them",
        "settle": "merge the figures of deliveries taken in before a date",
        "mend": "give dead letters a second chance",
    }
    for command, what in upkeep.items():
        u = sub.add_parser(command, help=what)
        u.add_argument("--tables", required=True)
        if command == "withdraw":
            u.add_argument("--delivery", required=True)
        if command == "expire":
            u.add_argument("--before", required=True, type=dt.date.fromisoformat, help="first date to keep")
        if command == "settle":
            u.add_argument("--before", required=True, type=dt.date.fromisoformat, help="first UTC date whose deliveries stay apart")

    args = parser.parse_args(argv)
    spark = build_session(cluster=not args.local)

    if args.command == "query":
        find_query(args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
    elif args.command == "report":
        from fleetlens.plans import stored

        report = getattr(stored, args.name)(spark, args.tables, args.date, args.type, args.location)
        report.write.mode("overwrite").parquet(args.out)
    elif args.command == "dashboard":
        from fleetlens.plans import layers, stored

        panels = stored.dashboard(spark, args.tables, layers.requests(spark, args.root))
        panels.write.mode("overwrite").parquet(args.out)
    elif args.command == "publish":
        from fleetlens.operators.messages import encode_readings
        from fleetlens.sources.streams import publish_messages
        from fleetlens.sources.tables import read_bronze

        options = dict(kv.split("=", 1) for kv in args.option)
        publish_messages(encode_readings(read_bronze(spark, args.root)), args.target, args.format, options)
    elif args.command == "refresh":
        from fleetlens.plans.refresh import refresh_all_layers

        refresh_all_layers(spark, args.root, args.tables).show(truncate=False)
    elif args.command == "backfill":
        from fleetlens.plans.refresh import backfill_late_dates

        late = spark.read.schema(schemas.BRONZE).parquet(args.late).select(*schemas.BRONZE_COLUMNS)
        backfill_late_dates(spark, late, args.bronze, args.tables, args.delivery).show(truncate=False)
    elif args.command == "ingest":
        from fleetlens.sources.streams import read_messages
        from fleetlens.sources.tables import table_path
        from fleetlens.streaming import Trigger
        from fleetlens.streaming.ingest import start_ingest

        options = dict(kv.split("=", 1) for kv in args.option)
        deliveries = read_messages(spark, args.topic, fmt=args.format, max_per_trigger=args.batch, options=options)
        start_ingest(
            deliveries,
            table_path(args.tables, schemas.BRONZE_TABLE),
            table_path(args.tables, schemas.DEAD_LETTER_TABLE),
            f"{args.checkpoints}/ingest",
            Trigger(interval=args.interval),
        )
        spark.streams.awaitAnyTermination()
    elif args.command == "mend":
        from fleetlens.plans.continuous import reprocess_dead_letters

        print(reprocess_dead_letters(spark, args.tables).count(), "readings mended")
    elif args.command in upkeep:
        from fleetlens.plans import upkeep as jobs

        if args.command == "merge":
            print("taken in:", *jobs.refresh(spark, args.tables))
        elif args.command == "withdraw":
            jobs.withdraw(spark, args.tables, args.delivery)
        elif args.command == "settle":
            before = dt.datetime.combine(args.before, dt.time(), dt.timezone.utc)
            print("settled:", *jobs.settle(spark, args.tables, before))
        else:
            jobs.expire(spark, args.tables, args.before)
    elif args.command == "layers":
        from fleetlens.sources.tables import table_path
        from fleetlens.streaming import Trigger
        from fleetlens.streaming.layers import run_incremental_refresh

        bronze = table_path(args.tables, schemas.BRONZE_TABLE)
        run_incremental_refresh(spark, bronze, args.tables, f"{args.checkpoints}/layers", Trigger(interval=args.interval))
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
