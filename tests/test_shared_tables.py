"""Ingest, backfill, full rebuild and continuous refresh work on one folder of tables."""

import os

from pyspark.sql import functions as F
from fleetlens.sources.tables import read_bronze, read_table, replace_table


def test_tables_have_few_files_per_date(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).select("id", F.date_add(F.lit("2026-03-02"), (F.col("id") % 5).cast("int")).alias("metric_date"))
    replace_table(rows, str(tmp_path), "days")
    folders = [names for _, _, names in os.walk(tmp_path / "days.parquet") if any(n.endswith(".parquet") for n in names)]
    assert len(folders) == 5
    assert all(sum(n.endswith(".parquet") for n in names) <= 2 for names in folders)
