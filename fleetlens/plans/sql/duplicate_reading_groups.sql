-- Bronze rows stored at least twice.
-- DuckDB SQL over the stored tables, registered as views under their names.
SELECT server_id, server_name, server_type, location, "timestamp", cpu_usage, memory_usage, disk_io, network_in, network_out, ingest_timestamp, count(*) AS copies
FROM raw_server_metrics GROUP BY ALL HAVING count(*) >= 2
