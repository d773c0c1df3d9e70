WITH segments AS (
    SELECT app_id, path, try_cast(regexp_extract(path, '/events_([0-9]{1,18})([^0-9/][^/]*)?$', 1) AS BIGINT) AS number
    FROM event_files
    WHERE starts_with(path, 'eventlog_v2_') AND number IS NOT NULL
), bases AS (
    SELECT app_id, coalesce(max(number) FILTER (ends_with(path, '.compact')), 1) AS base FROM segments GROUP BY app_id
)
SELECT
    app_id,
    coalesce(lag(number) OVER (PARTITION BY app_id ORDER BY number) + 1, base) AS first_missing,
    number - 1 AS last_missing
FROM segments JOIN bases USING (app_id)
WHERE number >= base
QUALIFY first_missing <= last_missing
