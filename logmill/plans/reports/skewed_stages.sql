SELECT app_id, stage_id, quantile_cont(run_ms, 0.75) AS p75, max(run_ms) AS max_runtime
FROM task_ends
WHERE run_ms IS NOT NULL
GROUP BY app_id, stage_id
ORDER BY max_runtime DESC, app_id, stage_id NULLS FIRST
LIMIT 100
