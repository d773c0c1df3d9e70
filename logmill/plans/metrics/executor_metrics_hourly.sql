SELECT
    app_id,
    floor(sampled_ms / 3600000)::BIGINT * 3600000 AS hour_start_ms,
    count(*) AS samples,
    count(DISTINCT executor_id) AS executors,
    max(heap_mb) AS max_heap_mb,
    avg(cpu_load) AS mean_cpu_load,
    count(*) FILTER (active_tasks = 0) AS idle_samples
FROM executor_samples
WHERE sampled_ms IS NOT NULL
GROUP BY ALL
