WITH executors AS (
    SELECT
        app_id,
        doc ->> '/Executor ID' AS executor_id,
        min(doc ->> '/Executor Info/Host') FILTER (event_kind = 'ExecutorAdded') AS host,
        min(executor_cores) FILTER (event_kind = 'ExecutorAdded') AS cores,
        min(timestamp_ms) FILTER (event_kind = 'ExecutorAdded') AS added_ms,
        max(timestamp_ms) FILTER (event_kind = 'ExecutorRemoved') AS removed_ms
    FROM spark_events
    WHERE executor_id IS NOT NULL
    GROUP BY app_id, executor_id
    HAVING bool_or(event_kind = 'ExecutorAdded')
), busy AS (
    SELECT app_id, executor_id, sum(finish_ms - launch_ms) AS task_ms
    FROM distinct_tasks
    WHERE finish_ms >= launch_ms
    GROUP BY ALL
)
SELECT
    app_id, executor_id, host, cores, added_ms,
    coalesce(removed_ms, end_ms) AS ended_ms,
    coalesce(task_ms, 0)::BIGINT AS busy_ms,
    CASE WHEN cores * (ended_ms - added_ms) > 0 THEN busy_ms / (cores * (ended_ms - added_ms)) END AS utilization
FROM executors
JOIN app_lifetimes USING (app_id)
LEFT JOIN busy USING (app_id, executor_id)
