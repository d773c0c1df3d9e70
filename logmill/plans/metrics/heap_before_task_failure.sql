SELECT task.app_id, task_id, launch_ms, task.executor_id, finish_ms, sampled_ms, heap_mb
FROM distinct_tasks AS task
LEFT JOIN executor_samples AS heap
    ON heap.app_id = task.app_id AND heap.executor_id = task.executor_id
    AND sampled_ms <= finish_ms AND heap_mb IS NOT NULL
WHERE failed
QUALIFY row_number() OVER (PARTITION BY task.app_id, task_id, launch_ms ORDER BY sampled_ms DESC, heap_mb DESC) = 1
