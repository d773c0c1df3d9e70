SELECT dt, hour, event, count(*) AS records, count(DISTINCT app_id) AS apps
FROM spark_events
WHERE dt >= '2022-11-03' AND dt < '2022-11-09' AND hour > '07' AND hour <= '18'
GROUP BY ALL
