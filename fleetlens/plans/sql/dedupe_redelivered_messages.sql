-- Deliveries per topic message.
-- DuckDB SQL over the stored tables, registered as views under their names.
SELECT message_id, min(publish_time) AS publish_time, min(attr_server_id) AS attr_server_id, count(*) AS deliveries
FROM metric_messages GROUP BY message_id
