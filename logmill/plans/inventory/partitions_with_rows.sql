SELECT DISTINCT dt, hour, app_id FROM event_records
