"""The Spark message decoder against a plain-Python decoder, and the encode/decode round trip."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import messages
from tests.plain_decoder import FIELDS, decode

# Message bodies made up for the test, covering every accepted and rejected form.
BODIES = [
    b'{"timestamp": "2026-03-10T11:00:55.356051", "server_id": "a", "cpu_usage": 1.5}',
    b'{"timestamp": "2026-03-10T11:00:55Z", "server_id": "a", "cpu_usage": NaN}',
    b'{"timestamp": "2026-03-10T11:00:55.5+05:30", "server_name": 466, "cpu_usage": "NaN"}',
    b'{"timestamp": "2026-03-10T11:00:55-02:00", "memory_usage": Infinity}',
    b'{"timestamp": null, "server_type": "  Web "}',
    b"{}",
    b'{"cpu_usage": 1} trailing text',
    b'{"location": "\\u00e9urope"}',
    '{"location": "éurope"}'.encode(),
    b'{"timestamp": "1741234567"}',
    b'{"timestamp": ""}',
    b'{"timestamp": "yesterday"}',
    b'{"timestamp": "2026-13-10T11:00:55"}',
    b'{"timestamp": "2026-03-10 11:00:55"}',
    b'{"cpu_usage": "86.8"}',
    b'{"cpu_usage": "n/a"}',
    b'{"agent_version": "1.2"}',
    b'{"CPU_usage": 1}',
    b"",
    b"   ",
    b"null",
    b"42",
    b'[{"cpu_usage": 1}]',
    b"{'cpu_usage': 1}",
    b'{"cpu_usage": 1',
    b'{"server_name": "web\xff\xfe"}',
    b'{"server_type": true}',
    b'{"location": {"region": "eu"}}',
    b'{"server_id": ["a"]}',
    b'{"server_name": 12.5}',
    b'{"cpu_usage": true}',
    b'{"disk_io": "Infinity"}',
    b'{"network_in": "-NaN"}',
    b'{"server_id":"a"} {"cpu_usage":"5"}',
    b'{"server_id": "}{", "location": "x\\"}"} {"server_type": true}',
    b'{"server_id": 1.50, "server_name": 1e3, "location": -0, "server_type": "2.50"}',
    b'{"server_id": NaN}',
    b'{"server_id": -Infinity}',
]


@pytest.fixture(scope="module")
def deliveries(spark):
    t0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    rows = [(i, t0 + dt.timedelta(seconds=i), None, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(b, dt.datetime):
        b = b.replace(tzinfo=None)
    return a == b


def check_against_plain_decoder(classified_rows):
    for r in classified_rows:
        expected, reason = decode(bytes(r.data))
        assert (expected is None) == (r.reason is not None), (bytes(r.data), reason, r.reason)
        if expected:
            for k in FIELDS:
                assert _same(expected[k], getattr(r, k)), (k, expected[k], getattr(r, k), bytes(r.data))


def test_decoder_matches_plain_decoder_on_made_up_bodies(deliveries):
    check_against_plain_decoder(messages.classify(deliveries).collect())


def test_numbers_keep_their_spelling_and_trailing_text_is_ignored(deliveries):
    rows = {bytes(r.data): r for r in messages.classify(deliveries).collect()}
    followed = rows[b'{"server_id":"a"} {"cpu_usage":"5"}']
    assert (followed.reason, followed.server_id, followed.cpu_usage) == (None, "a", None)
    numbers = rows[b'{"server_id": 1.50, "server_name": 1e3, "location": -0, "server_type": "2.50"}']
    assert (numbers.server_id, numbers.server_name, numbers.location, numbers.server_type) == ("1.50", "1e3", "-0", "2.50")
    assert rows[b'{"server_id": NaN}'].reason is not None


def test_decoder_matches_plain_decoder_on_odd_topic(spark, data_dir):
    topic = spark.read.schema(schemas.MESSAGES).parquet(f"{data_dir}/odd/metric_messages.parquet")
    check_against_plain_decoder(messages.classify(topic).collect())


def test_decoded_plus_dead_letters_is_every_delivery(spark, data_dir):
    topic = spark.read.schema(schemas.MESSAGES).parquet(f"{data_dir}/odd/metric_messages.parquet")
    decoded = messages.decode_messages(topic)
    dead = messages.dead_letters(topic)
    assert decoded.count() + dead.count() == topic.count()
    assert dead.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    ids = decoded.select("message_id").union(dead.select("message_id")).groupBy("message_id").count()
    per_id = topic.groupBy("message_id").count()
    assert ids.exceptAll(per_id).count() == 0


def test_encode_round_trip(spark, data_dir):
    bronze = spark.read.schema(schemas.BRONZE).parquet(f"{data_dir}/odd/raw_server_metrics.parquet")
    finite = F.lit(True)
    for m in schemas.MEASURES:
        finite = finite & (F.col(m).isNull() | (~F.isnan(m) & (F.abs(F.col(m)) < float("inf"))))
    rows = bronze.where(finite).select(*schemas.BRONZE_COLUMNS[:-1]).withColumn("_id", F.monotonically_increasing_id())
    encoded = messages.encode_readings(rows).withColumn("_id", F.monotonically_increasing_id())
    assert encoded.columns == ["key", "value", "_id"]
    as_topic = rows.select("_id", "server_id").join(encoded, "_id").select(
        F.col("_id").alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.col("key").alias("attr_server_id"),
        F.encode("value", "UTF-8").alias("data"),
    )
    back = messages.classify(as_topic)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    cols = schemas.MESSAGE_FIELDS
    left = rows.select("_id", *cols)
    right = back.select(F.col("message_id").alias("_id"), *cols)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_encoded_timestamp_has_six_fraction_digits(spark):
    ts = dt.datetime(2026, 3, 1, 1, 2, 3, tzinfo=dt.timezone.utc)
    row = [("s", "n", "t", "l", ts, 1.0, None, None, None, None, ts)]
    value = messages.encode_readings(spark.createDataFrame(row, schemas.BRONZE)).first().value
    assert '"timestamp":"2026-03-01T01:02:03.000000"' in value
    assert "memory_usage" not in value


def test_dead_letter_reason_counts_add_up(spark, data_dir):
    topic = spark.read.schema(schemas.MESSAGES).parquet(f"{data_dir}/odd/metric_messages.parquet")
    counts = messages.dead_letter_reasons(topic)
    total = counts.agg(F.sum("deliveries")).first()[0]
    assert total == messages.dead_letters(topic).count()
    kinds = {r.reason_kind for r in counts.collect()}
    assert "unknown field" in kinds and all(":" not in k for k in kinds)


def test_attribute_mismatch_and_hourly_rates_match_brute_force(spark, data_dir):
    import collections

    topic = spark.read.schema(schemas.MESSAGES).parquet(f"{data_dir}/odd/metric_messages.parquet")
    rows = topic.collect()
    seen, mismatched = set(), {}
    per_hour = collections.Counter()
    decoded_hour = collections.Counter()
    for r in rows:
        fields, _ = decode(bytes(r.data))
        hour = r.publish_time.replace(minute=0, second=0, microsecond=0)
        per_hour[hour] += 1
        if fields is not None:
            decoded_hour[hour] += 1
            if r.message_id not in seen:
                seen.add(r.message_id)
                if r.attr_server_id != fields["server_id"]:
                    mismatched[r.message_id] = (r.attr_server_id, fields["server_id"])
    got = {r.message_id: (r.attr_server_id, r.body_server_id) for r in messages.attribute_mismatch(topic).collect()}
    assert got == mismatched
    rates = {r.hour_start: r for r in messages.decode_rate_by_hour(topic).collect()}
    assert set(rates) == set(per_hour)
    for hour, r in rates.items():
        assert r.deliveries == per_hour[hour] and r.decoded == decoded_hour[hour]
        assert r.dead_lettered == r.deliveries - r.decoded
        assert math.isclose(r.dead_letter_percentage, r.dead_lettered / r.deliveries * 100)
