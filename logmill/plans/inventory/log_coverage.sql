SELECT
    app_id,
    count(*) FILTER (kind = 'event') AS event_logs,
    count(*) FILTER (kind = 'packed') AS packed_event_logs,
    count(*) FILTER (kind = 'container') AS container_logs,
    count(*) FILTER (kind = 'aggregated') AS aggregated_logs,
    count(*) FILTER (kind = 'metric') AS metric_logs,
    count(*) FILTER (kind = 'service') AS service_logs,
    count(*) FILTER (kind = 'report') AS run_reports
FROM log_files
WHERE kind NOT IN ('tenant', 'restored_packed', 'restored_aggregated')
GROUP BY app_id
