SELECT path, line, dt, hour, app_id FROM event_records WHERE doc IS NULL
