-- Mean CPU by location and type as a matrix.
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
loc AS (
    SELECT
        location, server_type, metric_date,
        count(DISTINCT server_id) AS num_servers,
        avg(cpu_usage) AS avg_cpu_usage, avg(memory_usage) AS avg_memory_usage, avg(disk_io) AS avg_disk_io,
        sum(network_in) AS total_network_in, sum(network_out) AS total_network_out,
        count(*) FILTER (WHERE is_high_utilization) AS high_utilization_count,
        count(*) FILTER (WHERE is_high_utilization) / count(*) * 100 AS high_utilization_percentage
    FROM silver
    GROUP BY location, server_type, metric_date
),
ltp AS (
    SELECT location, server_type,
        avg(avg_cpu_usage) AS avg_cpu, avg(avg_memory_usage) AS avg_memory,
        CAST(sum(high_utilization_count) AS BIGINT) AS high_util_count, avg(high_utilization_percentage) AS high_util_pct
    FROM loc
    WHERE metric_date = (SELECT max(metric_date) FROM silver)
    GROUP BY location, server_type
)
SELECT location,
    max(avg_cpu) FILTER (WHERE server_type = 'web') AS web,
    max(avg_cpu) FILTER (WHERE server_type = 'database') AS database,
    max(avg_cpu) FILTER (WHERE server_type = 'application') AS application,
    max(avg_cpu) FILTER (WHERE server_type = 'cache') AS cache,
    max(avg_cpu) FILTER (WHERE server_type = 'file') AS file
FROM ltp WHERE location IS NOT NULL GROUP BY location
