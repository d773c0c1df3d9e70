SELECT
    make_timestamp(finish_ms * 1000)::DATE AS finish_date,
    user_name,
    queue,
    count(DISTINCT app_id) AS apps,
    count(*) AS tasks,
    sum(run_ms)::BIGINT AS run_ms,
    sum(cpu_ns) / 1e9 AS cpu_seconds,
    sum(input_bytes)::BIGINT AS input_bytes
FROM distinct_tasks
JOIN app_lifetimes USING (app_id)
LEFT JOIN (
    SELECT app_id, min(value) AS queue FROM spark_properties WHERE property = 'spark.yarn.queue' GROUP BY app_id
) USING (app_id)
GROUP BY ALL
