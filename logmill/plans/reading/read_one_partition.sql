SELECT event, job_id, stage_id, dt, hour, app_id
FROM spark_events
WHERE dt = '2022-11-09' AND hour = '06' AND app_id = 'application_1646092800000_0001'
