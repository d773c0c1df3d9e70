SELECT DISTINCT spec, 'dt=' || dt || '/hour=' || hour || '/app_id=' || app_id AS partition, dt, hour, app_id
FROM (
    SELECT 'by_hour' AS spec, * FROM event_files WHERE hour = '10'
    UNION ALL SELECT 'by_day_and_hour', * FROM event_files WHERE dt = '2022-11-08' AND hour = '10'
    UNION ALL SELECT 'by_app', * FROM event_files WHERE app_id = 'application_1646092800000_0003'
)
