SELECT dt, hour, app_id, count(*) AS files, sum(size_bytes)::BIGINT AS bytes, max(modified_at) AS last_modified
FROM event_files
GROUP BY ALL
