-- Bronze readings with out-of-range measures blanked out.
-- DuckDB SQL over the stored tables, registered as views under their names.
SELECT
    server_id, server_name, server_type, location, "timestamp",
    CASE WHEN cpu_usage >= 0 AND cpu_usage <= 100 AND NOT isnan(cpu_usage) THEN cpu_usage END AS cpu_usage,
    CASE WHEN memory_usage >= 0 AND memory_usage <= 100 AND NOT isnan(memory_usage) THEN memory_usage END AS memory_usage,
    CASE WHEN disk_io >= 0 AND NOT isnan(disk_io) THEN disk_io END AS disk_io,
    CASE WHEN network_in >= 0 AND NOT isnan(network_in) THEN network_in END AS network_in,
    CASE WHEN network_out >= 0 AND NOT isnan(network_out) THEN network_out END AS network_out,
    ingest_timestamp
FROM raw_server_metrics
