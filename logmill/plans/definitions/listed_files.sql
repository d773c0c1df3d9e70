-- Every file of every kind of log, with the reason why it is not read, if there is one.
SELECT
    kind,
    path,
    modified_at,
    CASE
        WHEN regexp_matches(path, '(^|/)[._]') THEN 'hidden'
        WHEN regexp_matches(path, '\.inprogress(/|$)') THEN 'in_progress'
        WHEN regexp_matches(path, '^eventlog_v2_[^/]*/') AND NOT regexp_matches(path, '/events_[^/]*$')
            THEN 'not_a_segment'
    END AS reason
FROM (
    SELECT 'event' AS kind, path, modified_at FROM event_log_files
    UNION ALL SELECT 'container', path, modified_at FROM container_logs
    UNION ALL SELECT 'metric', path, modified_at FROM metric_logs
    UNION ALL SELECT 'service', path, modified_at FROM service_logs
    UNION ALL SELECT 'report', path, modified_at FROM run_reports
    UNION ALL SELECT 'packed', path, modified_at FROM packed_event_logs
    UNION ALL SELECT 'aggregated', path, modified_at FROM aggregated_logs
    UNION ALL SELECT 'tenant', path, modified_at FROM tenant_event_logs
    UNION ALL SELECT 'restored_packed', path, modified_at FROM restored_event_logs
    UNION ALL SELECT 'restored_aggregated', path, modified_at FROM restored_aggregated_logs
)
