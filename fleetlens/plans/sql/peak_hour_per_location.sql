-- The hour with the highest mean CPU per location and day.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH silver AS (
    SELECT
        server_id, server_name, server_type, location, "timestamp",
        cpu_usage, memory_usage, disk_io, network_in, network_out,
        date_sub('millisecond', "timestamp", ingest_timestamp) AS processing_delay_ms,
        (coalesce(cpu_usage > 90, false) OR coalesce(memory_usage > 90, false)) AS is_high_utilization,
        CAST(timezone('UTC', "timestamp") AS DATE) AS metric_date,
        CAST(hour(timezone('UTC', "timestamp")) AS BIGINT) AS hour_of_day,
        ingest_timestamp
    FROM raw_server_metrics
    WHERE "timestamp" IS NOT NULL AND server_id IS NOT NULL
        AND (cpu_usage IS NULL OR (cpu_usage >= 0 AND cpu_usage <= 100 AND NOT isnan(cpu_usage)))
        AND (memory_usage IS NULL OR (memory_usage >= 0 AND memory_usage <= 100 AND NOT isnan(memory_usage)))
        AND (disk_io IS NULL OR (disk_io >= 0 AND NOT isnan(disk_io)))
        AND (network_in IS NULL OR (network_in >= 0 AND NOT isnan(network_in)))
        AND (network_out IS NULL OR (network_out >= 0 AND NOT isnan(network_out)))
)
SELECT location, metric_date, hour_of_day AS peak_hour, a AS peak_avg_cpu, n AS readings_in_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY location, metric_date ORDER BY a DESC, hour_of_day ASC) AS rn
    FROM (SELECT location, metric_date, hour_of_day, avg(cpu_usage) AS a, count(*) AS n FROM silver GROUP BY location, metric_date, hour_of_day)
    WHERE a IS NOT NULL
) WHERE rn = 1
