-- Runs of consecutive flagged timestamps per server.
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
SELECT server_id, min(ts) AS episode_start, max(ts) AS episode_end,
    CAST(sum(n) AS BIGINT) AS readings, max(peak_cpu) AS peak_cpu, max(peak_memory) AS peak_memory
FROM (
    SELECT *, sum(CASE WHEN flag THEN 0 ELSE 1 END) OVER (PARTITION BY server_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run_id
    FROM (
        SELECT server_id, "timestamp" AS ts, bool_or(is_high_utilization) AS flag, count(*) AS n,
            max(cpu_usage) AS peak_cpu, max(memory_usage) AS peak_memory
        FROM silver GROUP BY server_id, "timestamp"
    )
) WHERE flag GROUP BY server_id, run_id
