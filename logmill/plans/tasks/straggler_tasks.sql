SELECT
    app_id, task_id, launch_ms, stage_id, host, run_ms,
    quantile_cont(run_ms, 0.75) OVER (PARTITION BY app_id, stage_id) AS p75
FROM distinct_tasks
WHERE reason = 'Success' AND run_ms IS NOT NULL AND stage_id IS NOT NULL
QUALIFY run_ms > 2 * p75
