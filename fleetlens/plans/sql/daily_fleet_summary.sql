-- One line per day for the fleet.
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
health AS (
    SELECT
        server_id, server_name, server_type, location, metric_date,
        avg(cpu_usage) AS avg_daily_cpu,
        avg(memory_usage) AS avg_daily_memory,
        max(cpu_usage) AS peak_cpu,
        max(memory_usage) AS peak_memory,
        count(*) AS total_metrics,
        count(*) FILTER (WHERE is_high_utilization) AS high_utilization_minutes,
        count(*) FILTER (WHERE is_high_utilization) / count(*) * 100 AS high_utilization_percentage,
        sum(network_in) AS daily_network_in,
        sum(network_out) AS daily_network_out,
        100 - (avg(cpu_usage) * 0.4 + avg(memory_usage) * 0.4
            + (count(*) FILTER (WHERE is_high_utilization) / count(*) * 100) * 0.2) AS server_health_score
    FROM silver
    GROUP BY server_id, server_name, server_type, location, metric_date
)
SELECT metric_date, count(DISTINCT server_id) AS servers, count(*) AS health_rows,
    CAST(sum(total_metrics) AS BIGINT) AS readings, CAST(sum(high_utilization_minutes) AS BIGINT) AS flagged,
    avg(server_health_score) AS avg_score,
    count(*) FILTER (WHERE server_health_score < 50) AS red,
    count(*) FILTER (WHERE server_health_score >= 50 AND server_health_score < 80) AS orange,
    count(*) FILTER (WHERE server_health_score >= 80) AS green,
    count(*) FILTER (WHERE server_health_score IS NULL) AS null_scores
FROM health GROUP BY metric_date
