"""Jobs on the message topic: replay, second chances for dead letters, new fields, live status."""

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import messages
from fleetlens.sources.tables import read_bronze, read_table
from tests.streaming_helpers import same_rows


def made_up(spark, bodies):
    """Message deliveries with bodies that are made up for the test."""
    rows = [(n, None, body.encode()) for n, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "message_id long, attr_server_id string, data binary")
    return df.withColumn("publish_time", F.timestamp_seconds(F.col("message_id"))).select(*schemas.MESSAGES.fieldNames())


def test_infinite_measures_survive_a_replay(spark):
    rows = [("a", float(value)) for value in ("inf", "-inf", "nan", "1e-7")] + [('"disk_io":"Infinity"', None)]
    readings = spark.createDataFrame([], schemas.BRONZE).unionByName(
        spark.createDataFrame(rows, "server_id string, disk_io double"), allowMissingColumns=True
    )
    sent = made_up(spark, [row.value for row in messages.encode_readings(readings).collect()])
    same_rows(messages.decode_messages(sent).drop("message_id"), readings.drop("ingest_timestamp"))
