SELECT app_id, stage_id, stage_attempt_id, task_id, deserialize_ms AS deserialize_time
FROM task_ends
ORDER BY deserialize_ms DESC NULLS LAST, app_id, stage_id NULLS FIRST, stage_attempt_id NULLS FIRST, task_id NULLS FIRST
LIMIT 50
