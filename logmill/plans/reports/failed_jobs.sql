SELECT app_id, job_id, string_split(job_error, chr(10))[1] AS error_message
FROM spark_events
WHERE event_kind = 'JobEnd' AND job_result = 'JobFailed'
