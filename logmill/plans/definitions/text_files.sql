-- The log files that are kept as text and still exist.
SELECT kind, path, dt, hour, app_id, content
FROM (
    SELECT 'container' AS kind, path, content FROM container_logs
    UNION ALL SELECT 'metric', path, content FROM metric_logs
    UNION ALL SELECT 'service', path, content FROM service_logs
    UNION ALL SELECT 'report', path, content FROM run_reports
    UNION ALL SELECT 'tenant', path, content FROM tenant_event_logs
) JOIN log_files USING (kind, path)
WHERE content IS NOT NULL
