WITH executions AS (
    SELECT
        app_id, execution_id,
        min(doc ->> '/description') FILTER (event_kind = 'SQLExecutionStart') AS description,
        max(execution_ms) FILTER (event_kind = 'SQLExecutionEnd')
            - min(execution_ms) FILTER (event_kind = 'SQLExecutionStart') AS duration_ms
    FROM spark_events
    WHERE execution_id IS NOT NULL
    GROUP BY app_id, execution_id
    HAVING bool_or(event_kind = 'SQLExecutionStart')
), job_starts AS (
    SELECT app_id, job_id, doc FROM spark_events WHERE event_kind = 'JobStart' AND job_id IS NOT NULL
), owned_jobs AS (
    SELECT
        app_id, job_id,
        min(try_cast(regexp_extract(doc ->> '/Properties/spark.sql.execution.id', '^-?[0-9]+$') AS BIGINT))
            AS execution_id
    FROM job_starts
    GROUP BY ALL
), owned_stages AS (
    SELECT app_id, stage_id, min(job_id) AS job_id
    FROM (SELECT app_id, job_id, unnest(try_cast(doc -> '/Stage IDs' AS INT[])) AS stage_id FROM job_starts)
    GROUP BY ALL
)
SELECT
    app_id, execution_id, description, duration_ms,
    count(DISTINCT job_id) AS jobs,
    count(task.dt) AS tasks,
    coalesce(sum(run_ms), 0)::BIGINT AS run_ms,
    coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes
FROM executions
LEFT JOIN owned_jobs USING (app_id, execution_id)
LEFT JOIN owned_stages USING (app_id, job_id)
LEFT JOIN distinct_tasks AS task USING (app_id, stage_id)
GROUP BY ALL
