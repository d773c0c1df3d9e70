SELECT
    host,
    coalesce(ran, 0) AS tasks,
    coalesce(failures, 0) AS failed_tasks,
    coalesce(apps, 0) AS apps_hit,
    coalesce(blames, 0) AS fetch_failures,
    failures / ran AS failure_rate
FROM (
    SELECT host, count(*) AS ran, count(*) FILTER (failed) AS failures, count(DISTINCT app_id) FILTER (failed) AS apps
    FROM distinct_tasks
    GROUP BY host
)
FULL JOIN (
    SELECT blamed_host AS host, count(*) AS blames FROM distinct_tasks WHERE reason = 'FetchFailed' GROUP BY blamed_host
) USING (host)
WHERE host IS NOT NULL
