-- Topic throughput per minute.
-- DuckDB SQL over the stored tables, registered as views under their names.
SELECT date_trunc('minute', timezone('UTC', publish_time)) AT TIME ZONE 'UTC' AS minute_start,
    count(*) AS deliveries, count(DISTINCT message_id) AS messages, count(*) - count(DISTINCT message_id) AS redelivered
FROM metric_messages GROUP BY 1
