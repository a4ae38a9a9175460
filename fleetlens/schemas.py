"""Explicit schemas of every table the engine reads or writes (never inferred)."""

from pyspark.sql import types as T

IDENTITY = ["server_id", "server_name", "server_type", "location"]
MEASURES = ["cpu_usage", "memory_usage", "disk_io", "network_in", "network_out"]
MESSAGE_FIELDS = ["timestamp", *IDENTITY, *MEASURES]

BRONZE = T.StructType(
    [T.StructField(c, T.StringType()) for c in IDENTITY]
    + [T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField("ingest_timestamp", T.TimestampType())]
)
BRONZE_COLUMNS = BRONZE.fieldNames()


def widened_bronze(*more_fields: str) -> T.StructType:
    """Bronze with further text columns; files written before they existed read as null there."""
    return T.StructType([*BRONZE.fields, *(T.StructField(name, T.StringType()) for name in more_fields)])


SILVER = T.StructType(
    [T.StructField(c, T.StringType()) for c in IDENTITY]
    + [T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [
        T.StructField("processing_delay_ms", T.LongType()),
        T.StructField("is_high_utilization", T.BooleanType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("ingest_timestamp", T.TimestampType()),
        T.StructField("silver_processing_timestamp", T.TimestampType()),
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()

HOURLY = T.StructType(
    [T.StructField(c, T.StringType()) for c in IDENTITY]
    + [
        T.StructField("metric_date", T.DateType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("num_metrics", T.LongType()),
        T.StructField("avg_cpu_usage", T.DoubleType()),
        T.StructField("max_cpu_usage", T.DoubleType()),
        T.StructField("avg_memory_usage", T.DoubleType()),
        T.StructField("max_memory_usage", T.DoubleType()),
        T.StructField("avg_disk_io", T.DoubleType()),
        T.StructField("total_network_in", T.DoubleType()),
        T.StructField("total_network_out", T.DoubleType()),
        T.StructField("high_utilization_count", T.LongType()),
        T.StructField("gold_processing_timestamp", T.TimestampType()),
    ]
)

HEALTH = T.StructType(
    [T.StructField(c, T.StringType()) for c in IDENTITY]
    + [
        T.StructField("metric_date", T.DateType()),
        T.StructField("avg_daily_cpu", T.DoubleType()),
        T.StructField("avg_daily_memory", T.DoubleType()),
        T.StructField("peak_cpu", T.DoubleType()),
        T.StructField("peak_memory", T.DoubleType()),
        T.StructField("total_metrics", T.LongType()),
        T.StructField("high_utilization_minutes", T.LongType()),
        T.StructField("high_utilization_percentage", T.DoubleType()),
        T.StructField("daily_network_in", T.DoubleType()),
        T.StructField("daily_network_out", T.DoubleType()),
        T.StructField("gold_processing_timestamp", T.TimestampType()),
        T.StructField("server_health_score", T.DoubleType()),
    ]
)

LOCATION = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("server_type", T.StringType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("num_servers", T.LongType()),
        T.StructField("avg_cpu_usage", T.DoubleType()),
        T.StructField("avg_memory_usage", T.DoubleType()),
        T.StructField("avg_disk_io", T.DoubleType()),
        T.StructField("total_network_in", T.DoubleType()),
        T.StructField("total_network_out", T.DoubleType()),
        T.StructField("high_utilization_count", T.LongType()),
        T.StructField("high_utilization_percentage", T.DoubleType()),
        T.StructField("gold_processing_timestamp", T.TimestampType()),
    ]
)

# What one delivery adds to the figures of a server identity in an hour.
PARTIALS = T.StructType(
    [T.StructField(c, T.StringType()) for c in IDENTITY]
    + [
        T.StructField("metric_date", T.DateType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("flagged", T.LongType()),
        T.StructField("sum_cpu", T.DoubleType()),
        T.StructField("n_cpu", T.LongType()),
        T.StructField("sum_mem", T.DoubleType()),
        T.StructField("n_mem", T.LongType()),
        T.StructField("sum_disk", T.DoubleType()),
        T.StructField("n_disk", T.LongType()),
        T.StructField("max_cpu", T.DoubleType()),
        T.StructField("max_mem", T.DoubleType()),
        T.StructField("net_in", T.DoubleType()),
        T.StructField("net_out", T.DoubleType()),
    ]
)

# Deliveries that silver and gold have taken in, with the dates they touched.
TAKEN = T.StructType(
    [
        T.StructField("dates", T.ArrayType(T.DateType())),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("settled", T.BooleanType()),
    ]
)

# One delivery from the message topic, as stored by a topic export.
MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("attr_server_id", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# A delivery that cannot become a reading, and why.
DEAD_LETTERS = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The JSON body of a message; timestamp is kept as text and validated separately.
MESSAGE_BODY = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in IDENTITY]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField("_corrupt_record", T.StringType())]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("server_types", T.ArrayType(T.StringType())),
        T.StructField("locations", T.ArrayType(T.StringType())),
    ]
)

# Table names as they are stored under a data root.
BRONZE_TABLE = "raw_server_metrics"
LATE_BRONZE_TABLE = "late_server_metrics"
DEAD_LETTER_TABLE = "dead_letter_messages"
MESSAGES_TABLE = "metric_messages"
REQUESTS_TABLE = "report_requests"
SILVER_TABLE = "validated_server_metrics"
HOURLY_TABLE = "hourly_server_metrics"
HEALTH_TABLE = "server_health_summary"
LOCATION_TABLE = "location_performance"
PARTIALS_TABLE = "hourly_partials"
TAKEN_TABLE = "taken_deliveries"

TABLE_SCHEMAS = {
    BRONZE_TABLE: BRONZE,
    LATE_BRONZE_TABLE: BRONZE,
    MESSAGES_TABLE: MESSAGES,
    DEAD_LETTER_TABLE: DEAD_LETTERS,
    REQUESTS_TABLE: REPORT_REQUESTS,
    SILVER_TABLE: SILVER,
    HOURLY_TABLE: HOURLY,
    HEALTH_TABLE: HEALTH,
    LOCATION_TABLE: LOCATION,
    PARTIALS_TABLE: PARTIALS,
    TAKEN_TABLE: TAKEN,
}
