-- Every non-null Spark property of every environment update.
SELECT dt, app_id, entry.key AS property, entry.value ->> '$' AS value
FROM spark_events, json_each(doc -> '/Spark Properties') AS entry
WHERE event_kind = 'EnvironmentUpdate' AND json_type(doc, '/Spark Properties') = 'OBJECT' AND entry.type <> 'NULL'
