SELECT
    (floor(finish_ms / 900000)::BIGINT - steps_back) * 900000 AS window_start_ms,
    count(*) AS tasks,
    count(*) FILTER (failed) AS failed_tasks,
    sum(run_ms)::BIGINT AS run_ms,
    max(run_ms) AS max_runtime
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM task_ends)
WHERE finish_ms IS NOT NULL
GROUP BY ALL
