SELECT
    app_id,
    count(*) AS tasks,
    count(*) FILTER (failed) AS failed_tasks,
    coalesce(sum(run_ms), 0)::BIGINT AS run_ms,
    min(run) AS first_run,
    max(run) AS last_run
FROM (SELECT *, CASE WHEN modified_at < TIMESTAMP '2022-11-06 10:00:00' THEN 1 ELSE 2 END AS run FROM task_ends)
GROUP BY app_id
