SELECT app_id, task_id, launch_ms, min(stage_id) AS stage_id, min(host) AS host
FROM spark_events ANTI JOIN task_ends USING (app_id, task_id, launch_ms)
WHERE event_kind = 'TaskStart' AND task_id IS NOT NULL AND launch_ms IS NOT NULL
GROUP BY ALL
