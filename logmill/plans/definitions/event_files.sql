-- The log files of the event-log folder.
SELECT path, dt, hour, app_id, size_bytes, make_timestamp(epoch_us(modified_at)) AS modified_at
FROM event_log_files JOIN log_files USING (path)
WHERE kind = 'event'
