SELECT path, reason, size_bytes, make_timestamp(epoch_us(modified_at)) AS modified_at
FROM event_log_files JOIN listed_files USING (path, modified_at)
WHERE kind = 'event' AND reason IS NOT NULL
