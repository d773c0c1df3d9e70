WITH changes AS (
    SELECT unnest([launch_ms, finish_ms]) AS at_ms, unnest([1, -1]) AS change
    FROM distinct_tasks
    WHERE finish_ms > launch_ms
)
SELECT
    floor(at_ms / 3600000)::BIGINT * 3600000 AS hour_start_ms,
    count(*) AS launched,
    max(running)::BIGINT AS peak_tasks,
    first(at_ms ORDER BY running DESC, at_ms) AS peak_ms
FROM (SELECT *, sum(change) OVER (ORDER BY at_ms) AS running FROM changes)
WHERE change = 1
GROUP BY ALL
