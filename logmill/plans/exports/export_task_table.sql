SELECT
    app_id, task_id, launch_ms, finish_ms, stage_id, stage_attempt_id, host, reason, run_ms, input_bytes,
    shuffle_write_bytes, dt
FROM distinct_tasks
