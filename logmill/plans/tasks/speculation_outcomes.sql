SELECT
    app_id,
    count(*) FILTER (speculative) AS copies,
    count(*) FILTER (speculative AND reason = 'Success') AS copies_won,
    (sum(wall_ms) FILTER (speculative))::BIGINT AS copy_ms,
    copy_ms / nullif(sum(wall_ms), 0) AS share
FROM (SELECT *, greatest(coalesce(finish_ms - launch_ms, 0), 0) AS wall_ms FROM distinct_tasks)
GROUP BY app_id
HAVING copies > 0
