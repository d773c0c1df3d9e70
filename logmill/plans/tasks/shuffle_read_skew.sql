SELECT
    app_id,
    stage_id,
    count(*) AS tasks,
    quantile_cont(bytes, 0.5) AS median_bytes,
    max(bytes) AS max_bytes,
    max_bytes / nullif(median_bytes, 0) AS skew
FROM (SELECT *, remote_read_bytes + local_read_bytes AS bytes FROM distinct_tasks)
WHERE reason = 'Success' AND bytes IS NOT NULL
GROUP BY app_id, stage_id
HAVING max_bytes > 0
