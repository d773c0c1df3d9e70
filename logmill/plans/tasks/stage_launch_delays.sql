WITH records AS (
    SELECT app_id, doc FROM event_records
    UNION ALL
    SELECT app_id, CASE WHEN json_valid(line) THEN line::JSON END FROM text_lines WHERE kind = 'tenant'
), typed AS (
    SELECT
        app_id,
        doc ->> '/Event' AS event,
        doc ->> '/Spark Properties/spark.yarn.queue' AS queue,
        list_transform(
            json_extract(doc, [
                '/Stage Info/Stage ID', '/Stage Info/Stage Attempt ID', '/Stage Info/Submission Time',
                '/Stage ID', '/Stage Attempt ID', '/Task Info/Launch Time'
            ]),
            lambda number: try_cast(regexp_extract(number::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        ) AS numbers
    FROM records
), submissions AS (
    SELECT *, lead(since) OVER (PARTITION BY app_id, stage, attempt ORDER BY since) AS until
    FROM (
        SELECT DISTINCT app_id, numbers[1] AS stage, numbers[2] AS attempt, numbers[3] AS since FROM typed
        WHERE event = 'SparkListenerStageSubmitted' AND list_count(numbers[1:3]) = 3
    )
), waits AS (
    SELECT
        app_id,
        since,
        (SELECT min(queue) FROM typed WHERE app_id = s.app_id AND event = 'SparkListenerEnvironmentUpdate') AS queue,
        (
            SELECT min(numbers[6]) FROM typed
            WHERE app_id = s.app_id AND event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')
                AND numbers[4] = stage AND numbers[5] = attempt
                AND numbers[6] >= since AND (until IS NULL OR numbers[6] < until)
        ) - since AS wait_ms
    FROM submissions AS s
)
SELECT
    queue,
    since - (since % 3600000 + 3600000) % 3600000 AS hour_start_ms,
    count(*) AS submissions,
    count(*) - count(wait_ms) AS unlaunched,
    count(DISTINCT app_id) AS apps,
    sum(wait_ms)::BIGINT AS total_wait_ms,
    max(wait_ms) AS max_wait_ms,
    quantile_cont(wait_ms, 0.5) AS p50_wait_ms,
    quantile_cont(wait_ms, 0.95) AS p95_wait_ms
FROM waits
GROUP BY ALL
