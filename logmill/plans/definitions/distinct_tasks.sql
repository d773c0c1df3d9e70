-- Every task once.
SELECT DISTINCT ON (app_id, task_id, launch_ms) * FROM task_ends ORDER BY app_id, task_id, launch_ms, dt
