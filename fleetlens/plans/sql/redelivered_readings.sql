-- Readings stored with several ingest times.
-- DuckDB SQL over the stored tables, registered as views under their names.
SELECT server_id, server_name, server_type, location, "timestamp", cpu_usage, memory_usage, disk_io, network_in, network_out, count(*) AS copies, min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest
FROM raw_server_metrics GROUP BY ALL HAVING count(DISTINCT ingest_timestamp) >= 2
