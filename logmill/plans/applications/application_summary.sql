SELECT
    app_id, app_name, user_name, start_ms, end_ms,
    end_ms - start_ms AS duration_ms,
    (SELECT count(*) FROM job_outcomes WHERE app_id = app.app_id) AS jobs,
    (SELECT count(*) FROM job_outcomes WHERE app_id = app.app_id AND failed) AS failed_jobs,
    (SELECT count(*) FROM distinct_tasks WHERE app_id = app.app_id) AS tasks,
    (SELECT count(*) FROM distinct_tasks WHERE app_id = app.app_id AND failed) AS failed_tasks
FROM app_lifetimes AS app
