-- Every application that has an event, with what its starts and ends say.
SELECT
    app_id,
    min(app_name) FILTER (event_kind = 'ApplicationStart') AS app_name,
    min(user_name) FILTER (event_kind = 'ApplicationStart') AS user_name,
    min(timestamp_ms) FILTER (event_kind = 'ApplicationStart') AS start_ms,
    max(timestamp_ms) FILTER (event_kind = 'ApplicationEnd') AS end_ms
FROM spark_events
WHERE event IS NOT NULL
GROUP BY app_id
