SELECT app_id, event, count(*) AS records
FROM spark_events
WHERE starts_with(app_id, 'application_1646179200000_')
GROUP BY ALL
