WITH starts AS (
    SELECT app_id, job_id, submitted_ms, doc -> '/Stage IDs' AS stage_ids FROM spark_events WHERE event_kind = 'JobStart'
), failures AS (
    SELECT DISTINCT
        app_id, job_id, completed_ms AS failed_ms,
        (
            SELECT max(submitted_ms) FROM starts
            WHERE app_id = ends.app_id AND job_id = ends.job_id AND starts.submitted_ms <= ends.completed_ms
        ) AS submitted_ms
    FROM spark_events AS ends
    WHERE event_kind = 'JobEnd' AND job_result = 'JobFailed' AND job_id IS NOT NULL AND completed_ms IS NOT NULL
), stages AS (
    SELECT DISTINCT app_id, job_id, failed_ms, submitted_ms, unnest(try_cast(stage_ids AS INT[])) AS stage_id
    FROM failures JOIN starts USING (app_id, job_id, submitted_ms)
), culprits AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY app_id, job_id, failed_ms) AS failed_tasks,
        count(*) OVER same_work AS tries,
        count(DISTINCT host) OVER same_work AS hosts_tried
    FROM stages JOIN distinct_tasks USING (app_id, stage_id)
    WHERE failed AND finish_ms BETWEEN submitted_ms AND failed_ms
    WINDOW same_work AS (PARTITION BY app_id, job_id, failed_ms, stage_id, stage_attempt_id, task_index)
    QUALIFY row_number() OVER (
        PARTITION BY app_id, job_id, failed_ms ORDER BY finish_ms DESC, task_id DESC NULLS LAST, launch_ms DESC NULLS LAST
    ) = 1
)
SELECT
    app_id, job_id, failed_ms, coalesce(failed_tasks, 0) AS failed_tasks, stage_id, task_id, host, reason,
    exception_class, coalesce(tries, 0) AS tries, coalesce(hosts_tried, 0) AS hosts_tried
FROM failures LEFT JOIN culprits USING (app_id, job_id, failed_ms)
