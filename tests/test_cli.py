"""The command-line entry runs a query and a refresh end to end."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

import fleetlens
from fleetlens.__main__ import main


def run_cli(*args):
    repo = os.path.dirname(fleetlens.__path__[0])
    return subprocess.run(
        [sys.executable, "-m", "fleetlens", "--local", *args], cwd=repo, check=True, capture_output=True, text=True
    )


def test_query_and_refresh_commands(data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = f"{data_dir}/sf0.001"
    run_cli("query", "recent_metric_dates", "--root", root, "--out", f"{out}/dates")
    assert 0 < pq.read_table(f"{out}/dates").num_rows <= 10
    result = run_cli("refresh", "--root", root, "--tables", f"{out}/tables")
    for name in ("validated_server_metrics", "hourly_server_metrics", "server_health_summary", "location_performance"):
        assert name in result.stdout
    run_cli("report", "worst_servers", "--tables", f"{out}/tables", "--out", f"{out}/worst", "--type", "web")
    assert set(pq.read_table(f"{out}/worst").column("server_type").to_pylist()) == {"web"}


def test_upkeep_commands(spark, data_dir, tmp_path):
    from fleetlens import schemas
    from fleetlens.sources.tables import append_bronze, read_bronze, read_table, table_path

    tables = str(tmp_path)
    append_bronze(read_bronze(spark, f"{data_dir}/odd"), table_path(tables, schemas.BRONZE_TABLE), "first")
    main(["--local", "merge", "--tables", tables])
    reported = read_table(spark, tables, schemas.HEALTH_TABLE).count()
    main(["--local", "expire", "--tables", tables, "--before", "2026-03-09"])
    assert read_table(spark, tables, schemas.HEALTH_TABLE).count() == reported > 0
    main(["--local", "withdraw", "--tables", tables, "--delivery", "first"])
    assert read_table(spark, tables, schemas.HEALTH_TABLE).count() == 0
