SELECT sampled_ms, executor_id, dt, hour, app_id
FROM executor_samples
WHERE len(cells) = 7
    AND (cells[1] IS NULL) = (sampled_ms IS NULL)
    AND (cells[4] IS NULL) = (heap_mb IS NULL)
    AND (cells[5] IS NULL) = (cpu_load IS NULL)
    AND (cells[6] IS NULL) = (active_tasks IS NULL)
