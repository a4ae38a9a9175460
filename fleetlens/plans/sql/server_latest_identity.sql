-- Each server's identity at its latest reading.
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
SELECT l.server_id, l.server_name, l.server_type, l.location, l."timestamp" AS last_seen, c.identities, c.readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY "timestamp" DESC, server_name DESC NULLS LAST, server_type DESC NULLS LAST, location DESC NULLS LAST) AS rn
    FROM silver
) l
JOIN (
    SELECT server_id, count(DISTINCT (server_name, server_type, location)) AS identities, count(*) AS readings
    FROM silver GROUP BY server_id
) c ON l.server_id = c.server_id
WHERE l.rn = 1
