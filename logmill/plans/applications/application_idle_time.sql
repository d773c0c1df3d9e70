-- Each task adds the part of the lifetime that no task launched before it has covered.
WITH spans AS (
    SELECT
        app_id, launch_ms, finish_ms,
        max(finish_ms) OVER (
            PARTITION BY app_id ORDER BY launch_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until_ms
    FROM task_ends
    WHERE finish_ms > launch_ms
)
SELECT
    app_id,
    end_ms - start_ms AS duration_ms,
    duration_ms - coalesce(sum(added_ms) FILTER (launch_ms IS NOT NULL), 0)::BIGINT AS idle_ms,
    idle_ms / duration_ms AS idle_share
FROM (
    SELECT *, greatest(least(finish_ms, end_ms) - greatest(launch_ms, covered_until_ms, start_ms), 0) AS added_ms
    FROM app_lifetimes LEFT JOIN spans USING (app_id)
)
WHERE end_ms > start_ms
GROUP BY app_id, start_ms, end_ms
