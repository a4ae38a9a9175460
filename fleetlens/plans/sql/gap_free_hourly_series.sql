-- Hourly series per server without gaps.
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
days AS (SELECT DISTINCT metric_date FROM silver),
spans AS (SELECT server_id, min(metric_date) AS first_day, max(metric_date) AS last_day FROM silver GROUP BY server_id),
grid AS (
    SELECT s.server_id, d.metric_date, CAST(h.h AS BIGINT) AS hour_of_day
    FROM spans s JOIN days d ON d.metric_date BETWEEN s.first_day AND s.last_day, range(24) h(h)
),
hours AS (
    SELECT server_id, metric_date, hour_of_day, count(*) AS n, avg(cpu_usage) AS cpu, avg(memory_usage) AS memory
    FROM silver GROUP BY server_id, metric_date, hour_of_day
),
filled AS (
    SELECT g.*, coalesce(h.n, 0) AS readings, h.cpu, h.memory,
        last_value(h.cpu IGNORE NULLS) OVER so_far AS last_cpu,
        last_value(h.memory IGNORE NULLS) OVER so_far AS last_memory
    FROM grid g LEFT JOIN hours h USING (server_id, metric_date, hour_of_day)
    WINDOW so_far AS (PARTITION BY g.server_id ORDER BY g.metric_date, g.hour_of_day ROWS UNBOUNDED PRECEDING)
)
SELECT server_id, metric_date, hour_of_day, readings,
    last_cpu AS avg_cpu, cpu IS NULL AND last_cpu IS NOT NULL AS cpu_filled,
    last_memory AS avg_memory, memory IS NULL AND last_memory IS NOT NULL AS memory_filled
FROM filled
