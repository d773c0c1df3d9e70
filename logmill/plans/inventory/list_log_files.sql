SELECT path, dt, hour, app_id, size_bytes, modified_at FROM event_files
