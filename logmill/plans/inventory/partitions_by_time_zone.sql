SELECT zone, strftime(clock, '%Y-%m-%d') AS dt, strftime(clock, '%H') AS hour, app_id, count(*) AS files
FROM (
    SELECT
        app_id,
        unnest(['UTC', 'Asia/Shanghai', '+8:00', 'America/Los_Angeles']) AS zone,
        unnest([
            modified_at,
            timezone('Asia/Shanghai', timezone('UTC', modified_at)),
            modified_at + INTERVAL 8 HOUR,
            timezone('America/Los_Angeles', timezone('UTC', modified_at))
        ]) AS clock
    FROM event_files
)
GROUP BY ALL
