WITH timed AS (SELECT app_id, reason, greatest(coalesce(finish_ms - launch_ms, 0), 0) AS wall_ms FROM distinct_tasks)
SELECT
    app_id,
    reason,
    count(*) AS tasks,
    sum(wall_ms)::BIGINT AS wasted_ms,
    wasted_ms / (SELECT nullif(sum(wall_ms), 0) FROM timed WHERE app_id = task.app_id) AS share
FROM timed AS task
WHERE reason <> 'Success'
GROUP BY app_id, reason
