SELECT sampled_ms, host, heap_mb, cpu_load, dt, hour, app_id FROM executor_samples
