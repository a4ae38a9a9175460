-- Per event date, bronze rows failing each silver rule.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH kept AS (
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
SELECT b.metric_date, b.bronze_rows, coalesce(k.kept_rows, 0) AS kept_rows,
    b.null_server_id, b.null_timestamp, b.bad_cpu, b.bad_memory, b.bad_disk, b.bad_network_in, b.bad_network_out
FROM (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS metric_date,
        count(*) AS bronze_rows,
        count(*) FILTER (WHERE server_id IS NULL) AS null_server_id,
        count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
        count(*) FILTER (WHERE cpu_usage IS NOT NULL AND NOT (cpu_usage >= 0 AND cpu_usage <= 100 AND NOT isnan(cpu_usage))) AS bad_cpu,
        count(*) FILTER (WHERE memory_usage IS NOT NULL AND NOT (memory_usage >= 0 AND memory_usage <= 100 AND NOT isnan(memory_usage))) AS bad_memory,
        count(*) FILTER (WHERE disk_io IS NOT NULL AND NOT (disk_io >= 0 AND NOT isnan(disk_io))) AS bad_disk,
        count(*) FILTER (WHERE network_in IS NOT NULL AND NOT (network_in >= 0 AND NOT isnan(network_in))) AS bad_network_in,
        count(*) FILTER (WHERE network_out IS NOT NULL AND NOT (network_out >= 0 AND NOT isnan(network_out))) AS bad_network_out
    FROM raw_server_metrics GROUP BY 1
) b
LEFT JOIN (SELECT metric_date, count(*) AS kept_rows FROM kept GROUP BY 1) k
    ON b.metric_date IS NOT DISTINCT FROM k.metric_date
