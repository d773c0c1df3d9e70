SELECT
    table_name,
    count(DISTINCT (app_id, execution_id)) FILTER (list_contains(tables_read, table_name)) AS reads,
    count(DISTINCT (app_id, execution_id)) FILTER (list_contains(tables_written, table_name)) AS writes,
    count(DISTINCT app_id) AS apps,
    max(execution_ms) AS last_used_ms
FROM (SELECT *, unnest(tables_read || tables_written) AS table_name FROM query_plans)
WHERE execution_id IS NOT NULL
GROUP BY table_name
