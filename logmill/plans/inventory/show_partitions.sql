SELECT DISTINCT 'dt=' || dt || '/hour=' || hour || '/app_id=' || app_id AS partition, dt, hour, app_id
FROM event_files
ORDER BY dt, hour, app_id
