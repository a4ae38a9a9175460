-- Readings over three deviations from their server's mean CPU.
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
SELECT s.server_id, s."timestamp", s.cpu_usage, st.m AS server_mean, st.sd AS server_std, (s.cpu_usage - st.m) / st.sd AS z
FROM silver s JOIN (
    SELECT server_id, avg(cpu_usage) AS m, stddev_pop(cpu_usage) AS sd, count(*) AS n
    FROM silver WHERE cpu_usage IS NOT NULL GROUP BY server_id
) st ON s.server_id = st.server_id
WHERE st.n >= 10 AND st.sd > 0 AND s.cpu_usage IS NOT NULL AND abs(s.cpu_usage - st.m) > 3 * st.sd
