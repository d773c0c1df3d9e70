SELECT dt, hour, app_id, count(*) AS files, sum(size_bytes)::BIGINT AS bytes FROM event_files GROUP BY ALL
