"""Reading and writing the layer tables under a data root.

A data root is a folder (local, HDFS or object store) in which each table is stored as
``<root>/<name>.parquet``: a Parquet file or a folder of Parquet files. Gold and silver
tables are partitioned by ``metric_date`` so report filters prune whole days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.session import new_work_dir

FEW_DAYS = 31


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has task slots.

    A table stored as one large row group is read by a single task, which would then do
    all the per-row work alone. Such a scan is repartitioned round-robin across the slots.
    Large tables arrive in many splits, and for them this is a no-op, so no shuffle is
    added where the scan is already parallel.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a table by name with its declared schema, restoring the declared column order."""
    schema = schema or schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_input(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan an input table for CPU-heavy per-row work (such as JSON decoding), spread over
    the task slots when it arrives in few splits."""
    return spread(read_table(spark, root, name, schema))


def read_bronze(spark: SparkSession, root: str, name: str = schemas.BRONZE_TABLE) -> DataFrame:
    return read_table(spark, root, name, schemas.BRONZE)


def by_partition(df: DataFrame, column: str) -> DataFrame:
    """Rows gathered by partition value before a write, so that each value gets few files.

    Adaptive execution splits values with much data and merges small ones.
    """
    return df.hint("rebalance", F.col(column))


def by_day(readings: DataFrame) -> DataFrame:
    """Readings ready to be written by ``metric_date``.

    They are wide and many, so they are gathered by date only if there are more than ``FEW_DAYS``.
    Otherwise each task writes a file for every date that its own split holds.
    """
    few = readings.select("metric_date").distinct().count() <= FEW_DAYS
    return readings if few else by_partition(readings, "metric_date")


def in_date_order(figures: DataFrame) -> DataFrame:
    """Figures of servers dealt out by date and server.

    Each task then holds few dates, whole days of a server together: what follows can be written
    as it is, and sums over a day are complete before they are shuffled.
    """
    return figures.repartitionByRange("metric_date", "server_id")


def replace_table(df: DataFrame, root: str, name: str, partition_by: str | None = "metric_date", gather: bool = True) -> str:
    """Create or wholly replace a table from a query.

    Overwrite is not atomic for concurrent readers of the same folder; readers that need
    a consistent view read a table only after its refresh job has finished. With ``gather``
    off, rows are written from where they are.
    """
    path = table_path(root, name)
    if partition_by and partition_by in df.columns:
        rows = by_partition(df, partition_by) if gather else df
        writer = rows.write.mode("overwrite").partitionBy(partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, root: str, name: str, partition_by: str = "metric_date", gather: bool = True) -> str:
    """Overwrite only the ``partition_by`` values present in ``df``; other partitions stay as written."""
    path = table_path(root, name)
    (
        (by_partition(df, partition_by) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return path


def read_deliveries(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored delivery by delivery, with its declared columns and ``delivery``; empty if not yet written."""
    schema = T.StructType([*schemas.TABLE_SCHEMAS[name].fields, T.StructField("delivery", T.StringType())])
    return _read_if_written(spark, table_path(root, name), schema)


def _read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def empty_partition(spark: SparkSession, root: str, name: str, **values) -> None:
    """Leave a partition of a table without rows, its subpartitions included.

    ``values`` name the partition, outermost column first. Writing rows cannot do this: a dynamic
    overwrite leaves partitions alone for which it has no rows.
    """
    fields = [field for field in schemas.TABLE_SCHEMAS[name].fields if field.name not in values]
    folder = "/".join(f"{column}={value}" for column, value in values.items())
    # A subpartition column writes no file at all, so the folder stays free of stray rows.
    nothing = spark.createDataFrame([], T.StructType([*fields, T.StructField("_none", T.StringType())]))
    nothing.write.mode("overwrite").partitionBy("_none").parquet(f"{table_path(root, name)}/{folder}")


def replace_deliveries(kept: DataFrame, root: str, name: str, deliveries: list[str]) -> None:
    """Replace whole ``deliveries`` of a table with the rows ``kept`` of them, which may be read from that table.

    The rows are stored elsewhere first and noted beside the table. A replacement that was
    interrupted is finished by ``finish_replacement``, so no rows are lost half way.
    """
    spark = kept.sparkSession
    staged = new_work_dir(spark, "replacement")
    kept.write.partitionBy("delivery").parquet(staged)
    left = {row.delivery for row in spark.read.schema(kept.schema).parquet(staged).select("delivery").distinct().collect()}
    write_notes(spark, root, name, [(staged, sorted(set(deliveries) - left))])
    finish_replacement(spark, root, name)


def replace_date(rows: DataFrame, root: str, name: str, day: dt.date) -> None:
    """Replace all that a table kept by date and delivery has of one date; ``rows`` are read from elsewhere."""
    writer = rows.where(F.col("metric_date") == F.lit(day)).drop("metric_date").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy("delivery").parquet(f"{table_path(root, name)}/metric_date={day}")


# Where the new rows of a table are stored, and the deliveries that are left without rows of their own.
PENDING = T.StructType([T.StructField("staged", T.StringType()), T.StructField("emptied", T.ArrayType(T.StringType()))])


def _pending(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_pending/{name}"


def read_notes(spark: SparkSession, root: str, name: str) -> list[tuple[str, list[str]]]:
    """The replacements noted for a table that have not been carried out to their end."""
    return [tuple(row) for row in _read_if_written(spark, _pending(root, name), PENDING).collect()]


def write_notes(spark: SparkSession, root: str, name: str, notes: list[tuple[str, list[str]]]) -> None:
    """Note replacements for a table, in place of those noted before."""
    spark.createDataFrame(notes, PENDING).coalesce(1).write.mode("overwrite").parquet(_pending(root, name))


def finish_replacement(spark: SparkSession, root: str, name: str) -> None:
    """Carry out the replacement noted for a table, if any; doing so again changes nothing."""
    notes = read_notes(spark, root, name)
    for staged, emptied in notes:
        schema = T.StructType([*schemas.TABLE_SCHEMAS[name].fields, T.StructField("delivery", T.StringType())])
        rows = spark.read.schema(schema).parquet(staged).select(*schema.fieldNames())
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery")
        writer.parquet(table_path(root, name))
        for delivery in emptied:
            empty_partition(spark, root, name, delivery=delivery)
    if notes:
        write_notes(spark, root, name, [])


def append_delivery(rows: DataFrame, path: str, delivery_id: str) -> None:
    """Append one delivery to a table, idempotently.

    The rows land in their own ``delivery=<id>`` partition through dynamic partition
    overwrite: files already stored are never touched, a retried delivery replaces its own
    earlier attempt instead of adding a second copy, and the commit publishes its files together.
    """
    (
        rows.withColumn("delivery", F.lit(delivery_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery")
        .parquet(path)
    )


def append_bronze(batch: DataFrame, bronze_path: str, delivery_id: str) -> None:
    """Append one delivered batch of readings to bronze; a retry replaces its first attempt."""
    append_delivery(batch.select(*schemas.BRONZE_COLUMNS), bronze_path, delivery_id)


def write_concurrently(writes) -> None:
    """Run independent table writes as concurrent Spark jobs and wait for all of them.

    The gold tables all read the same stored silver and do not depend on each other;
    submitting them together lets the scheduler fill the cluster while one job's last
    tasks finish. The first failure is raised after every write has ended.
    """
    from concurrent.futures import ThreadPoolExecutor

    writes = list(writes)
    with ThreadPoolExecutor(max_workers=min(16, max(1, len(writes)))) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
