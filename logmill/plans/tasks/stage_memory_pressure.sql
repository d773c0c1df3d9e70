SELECT
    app_id, stage_id, stage_attempt_id,
    count(*) AS tasks,
    sum(memory_spilled)::BIGINT AS memory_spilled,
    sum(disk_spilled)::BIGINT AS disk_spilled,
    max(peak_memory) AS peak_memory,
    sum(gc_ms) FILTER (run_ms IS NOT NULL) / nullif(sum(run_ms) FILTER (gc_ms IS NOT NULL), 0) AS gc_share
FROM distinct_tasks
GROUP BY ALL
