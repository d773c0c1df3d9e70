WITH settings AS (
    SELECT app_id, property, string_agg(DISTINCT value, '|' ORDER BY value) AS setting
    FROM spark_properties
    GROUP BY ALL
), runs AS (
    SELECT app_id, app_name, lag(app_id) OVER (PARTITION BY app_name ORDER BY start_ms, app_id) AS previous_app_id
    FROM app_lifetimes
    WHERE app_name IS NOT NULL AND start_ms IS NOT NULL AND app_id IN (SELECT app_id FROM settings)
    QUALIFY previous_app_id IS NOT NULL
)
SELECT app_id, property, app_name, previous_app_id, old_value, new_value
FROM (SELECT runs.*, property, setting AS old_value FROM runs JOIN settings ON settings.app_id = previous_app_id)
FULL JOIN (SELECT runs.*, property, setting AS new_value FROM runs JOIN settings USING (app_id))
    USING (app_id, property, app_name, previous_app_id)
WHERE old_value IS DISTINCT FROM new_value
