SELECT
    app_id, stage_id, stage_attempt_id, task_count,
    ms / 1000 AS executor_run_seconds,
    bytes / 1048576 AS processed_mib,
    -- Hundredths of a MiB per second, rounded half up in whole numbers.
    ((bytes * 200000 + ms * 1048576) // (ms * 2097152)) / 100 AS processed_mib_per_sec
FROM (
    SELECT
        app_id, stage_id, stage_attempt_id,
        count(*) AS task_count,
        sum(run_ms) AS ms,
        sum(input_bytes) + sum(remote_read_bytes + local_read_bytes)
            + sum(shuffle_write_bytes) + sum(output_bytes) AS bytes
    FROM task_ends
    WHERE reason = 'Success' AND run_ms IS NOT NULL
    GROUP BY ALL
)
WHERE ms > 0 AND bytes / 1048576 >= 10240
ORDER BY processed_mib_per_sec, app_id, stage_id NULLS FIRST, stage_attempt_id NULLS FIRST
LIMIT 100
