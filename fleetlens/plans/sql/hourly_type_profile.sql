-- Load by type and hour on the latest date.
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
),
hourly AS (
    SELECT
        server_id, server_name, server_type, location, metric_date, hour_of_day,
        count(*) AS num_metrics,
        avg(cpu_usage) AS avg_cpu_usage, max(cpu_usage) AS max_cpu_usage,
        avg(memory_usage) AS avg_memory_usage, max(memory_usage) AS max_memory_usage,
        avg(disk_io) AS avg_disk_io,
        sum(network_in) AS total_network_in, sum(network_out) AS total_network_out,
        count(*) FILTER (WHERE is_high_utilization) AS high_utilization_count
    FROM silver
    GROUP BY server_id, server_name, server_type, location, metric_date, hour_of_day
),
htp AS (
    SELECT server_type, hour_of_day,
        avg(avg_cpu_usage) AS avg_cpu, avg(avg_memory_usage) AS avg_memory, avg(avg_disk_io) AS avg_disk_io,
        sum(total_network_in) AS total_net_in, sum(total_network_out) AS total_net_out
    FROM hourly
    WHERE metric_date = (SELECT max(metric_date) FROM silver)
    GROUP BY server_type, hour_of_day
)
SELECT * FROM htp ORDER BY server_type, hour_of_day
