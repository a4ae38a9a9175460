"""Message-topic operators: decode, dead-letter, encode, and delivery statistics.

All of them are row-wise or simple aggregations, so they run unchanged on a stream of
deliveries and on a stored export of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import messages as M
from fleetlens.functions.timecols import utc_date, utc_hour_start, utc_minute
from fleetlens.operators.silver import run_time
from fleetlens.schemas import BRONZE_COLUMNS, IDENTITY, MEASURES


def classify(messages: DataFrame, more_fields: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Every delivery with its decoded fields and a ``reason`` (null when it decodes).

    ``more_fields`` are text fields that agents may send beside the ten of a reading; ``keep``
    names columns to carry along.

    The body is parsed once per delivery. The decoded fields leave through ``inline`` of a
    one-element array, which the optimizer does not inline into later filters, so routing
    on ``reason`` does not parse the body a second time.
    """
    text = M.first_object(M.body_text(F.col("data")))
    staged = messages.select(
        "message_id",
        "publish_time",
        "attr_server_id",
        "data",
        *keep,
        text.alias("_text"),
    ).select("*", M.parse_body(F.col("_text"), more_fields).alias("_body"), M.body_keys(F.col("_text")).alias("_keys"))
    decoded = F.struct(
        M.dead_letter_reason(F.col("_text"), F.col("_body"), F.col("_keys"), more_fields).alias("reason"),
        M.parse_timestamp(F.col("_body.timestamp")).alias("timestamp"),
        *[M.identity_value(F.col("_text"), c, F.col(f"_body.{c}")).alias(c) for c in IDENTITY],
        *[F.col(f"_body.{c}").alias(c) for c in MEASURES],
        *[M.identity_value(F.col("_text"), c, F.col(f"_body.{c}")).alias(c) for c in more_fields],
    )
    return staged.select("message_id", "publish_time", "attr_server_id", "data", *keep, F.inline(F.array(decoded)))


def decoded(classified: DataFrame, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """The readings among classified deliveries."""
    return classified.where(F.col("reason").isNull()).select("message_id", *IDENTITY, "timestamp", *MEASURES, *more_fields)


def rejected(classified: DataFrame) -> DataFrame:
    """The dead letters among classified deliveries."""
    return classified.where(F.col("reason").isNotNull()).select("message_id", "publish_time", "data", "reason")


def decode_messages(messages: DataFrame) -> DataFrame:
    """One typed reading per decodable delivery (redeliveries repeat)."""
    return decoded(classify(messages))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Every delivery that cannot become a bronze row, with its raw bytes and why."""
    return rejected(classify(messages))


def mend(dead: DataFrame, *keep: str) -> DataFrame:
    """Dead letters classified again once harmless faults are mended: unknown fields, numbers sent as text.

    Rows with a null ``reason`` now decode; the others have the reason they still fail for. The
    body as it was sent is in ``as_sent``.
    """
    body = M.mended(M.body_text(F.col("data")))
    repaired = dead.select(
        "message_id",
        "publish_time",
        F.lit(None).cast("string").alias("attr_server_id"),
        F.coalesce(body.cast("binary"), F.col("data")).alias("data"),
        F.col("data").alias("as_sent"),
        *keep,
    )
    return classify(repaired, keep=("as_sent", *keep))


def dead_letter_reasons(messages: DataFrame) -> DataFrame:
    """Dead-lettered deliveries per UTC publish date and kind of failure.

    The kind is the reason up to any colon, so every unknown field name counts as one
    kind; a rise in one kind points at an agent or encoder change.
    """
    dead = dead_letters(messages)
    return dead.groupBy(
        utc_date("publish_time").alias("publish_date"),
        F.split(F.col("reason"), ":")[0].alias("reason_kind"),
    ).agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages"))


def stamp_ingest_time(df: DataFrame, now=None) -> DataFrame:
    """Set ``ingest_timestamp`` to the processing time, overwriting any value carried along."""
    return df.withColumn("ingest_timestamp", run_time(now))


def to_bronze(messages: DataFrame, now=None) -> DataFrame:
    """Decodable deliveries as bronze rows stamped with their ingest time."""
    return stamp_ingest_time(decode_messages(messages), now).select(*BRONZE_COLUMNS)


def read_back(lines: DataFrame) -> DataFrame:
    """Messages stored as text, one body a line in ``value``, with their keys."""
    return lines.select(F.get_json_object("value", "$.server_id").alias("key"), "value")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as messages: ``key`` is the server_id, ``value`` the JSON body."""
    return readings.select(F.col("server_id").alias("key"), M.encode_reading().alias("value"))


def delivery_counts(messages: DataFrame) -> DataFrame:
    """How often each message was delivered; copies of one message agree on their attributes."""
    return messages.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"),
        F.min("attr_server_id").alias("attr_server_id"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def rate_by_minute(messages: DataFrame) -> DataFrame:
    """Deliveries and distinct messages per UTC minute of publish time."""
    return (
        messages.groupBy(utc_minute("publish_time").alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages"))
        .withColumn("redelivered", F.col("deliveries") - F.col("messages"))
    )


def decode_rate_by_hour(messages: DataFrame) -> DataFrame:
    """Decoded and dead-lettered deliveries per UTC hour of publish time."""
    classified = classify(messages)
    return (
        classified.groupBy(utc_hour_start("publish_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("reason").isNull()).alias("decoded"))
        .withColumn("dead_lettered", F.col("deliveries") - F.col("decoded"))
        .withColumn("dead_letter_percentage", F.col("dead_lettered") / F.col("deliveries") * 100)
    )


def attribute_mismatch(messages: DataFrame) -> DataFrame:
    """Decoded messages whose ``server_id`` attribute disagrees with the body (null-aware)."""
    decoded = classify(messages).where(F.col("reason").isNull())
    once = decoded.select("message_id", "attr_server_id", F.col("server_id").alias("body_server_id")).dropDuplicates(
        ["message_id"]
    )
    return once.where(~F.col("attr_server_id").eqNullSafe(F.col("body_server_id")))
