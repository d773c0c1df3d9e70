SELECT event, job_id, dt, hour, app_id FROM spark_events
