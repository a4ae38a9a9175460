-- Each requested slice as known at the time of the request, and as known now.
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
    FROM (SELECT * FROM raw_server_metrics UNION ALL BY NAME SELECT * FROM late_server_metrics)
    WHERE "timestamp" IS NOT NULL AND server_id IS NOT NULL
        AND (cpu_usage IS NULL OR (cpu_usage >= 0 AND cpu_usage <= 100 AND NOT isnan(cpu_usage)))
        AND (memory_usage IS NULL OR (memory_usage >= 0 AND memory_usage <= 100 AND NOT isnan(memory_usage)))
        AND (disk_io IS NULL OR (disk_io >= 0 AND NOT isnan(disk_io)))
        AND (network_in IS NULL OR (network_in >= 0 AND NOT isnan(network_in)))
        AND (network_out IS NULL OR (network_out >= 0 AND NOT isnan(network_out)))
),
resolved AS (
    SELECT request_id, requested_at, server_types, locations, coalesce(r.metric_date, (
        SELECT max(s.metric_date) FROM silver s WHERE s.ingest_timestamp IS NULL OR s.ingest_timestamp <= r.requested_at
    )) AS report_date
    FROM report_requests r
),
slice AS (
    SELECT r.request_id, s.cpu_usage, s.is_high_utilization,
        s.ingest_timestamp IS NULL OR s.ingest_timestamp <= r.requested_at AS known
    FROM resolved r JOIN silver s ON s.metric_date = r.report_date
        AND (len(r.server_types) = 0 OR list_contains(r.server_types, s.server_type))
        AND (len(r.locations) = 0 OR list_contains(r.locations, s.location))
)
SELECT r.request_id, r.report_date,
    count(*) FILTER (WHERE s.known) AS readings_then,
    count(s.known) AS readings_now,
    avg(s.cpu_usage) FILTER (WHERE s.known) AS avg_cpu_then,
    avg(s.cpu_usage) AS avg_cpu_now,
    count(*) FILTER (WHERE s.known AND s.is_high_utilization) / nullif(count(*) FILTER (WHERE s.known), 0) * 100
        AS high_utilization_percentage_then,
    count(*) FILTER (WHERE s.is_high_utilization) / nullif(count(s.known), 0) * 100 AS high_utilization_percentage_now
FROM resolved r LEFT JOIN slice s ON s.request_id = r.request_id
GROUP BY r.request_id, r.report_date
