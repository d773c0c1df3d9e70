WITH executors AS (
    SELECT
        app_id,
        doc ->> '/Executor ID' AS executor_id,
        coalesce(max(timestamp_ms) FILTER (event_kind = 'ExecutorRemoved'), max(end_ms))
            - min(timestamp_ms) FILTER (event_kind = 'ExecutorAdded') AS lifetime_ms
    FROM spark_events JOIN app_lifetimes USING (app_id)
    WHERE executor_id IS NOT NULL
    GROUP BY app_id, executor_id
    HAVING bool_or(event_kind = 'ExecutorAdded')
), requests AS (
    SELECT
        app_id,
        try_cast(regexp_extract(value, '[0-9]+') AS BIGINT)
            * MAP {'k': 1, 'm': 1024, 'g': 1048576, 't': 1073741824}[regexp_extract(lower(value), '[kmgt]')]
            // 1024 AS megabytes
    FROM spark_properties
    WHERE property = 'spark.executor.memory' AND regexp_full_match(value, ' *[0-9]{1,9}[kmgtKMGT][bB]? *')
), apps AS (
    SELECT
        app_id,
        count(*) AS executors,
        (sum(lifetime_ms) FILTER (lifetime_ms >= 0))::BIGINT AS held_ms,
        (SELECT max(megabytes) FROM requests WHERE app_id = executors.app_id) AS requested_mb,
        (SELECT max(heap_mb) FROM executor_samples WHERE app_id = executors.app_id) AS peak_heap_mb
    FROM executors
    GROUP BY app_id
)
SELECT
    *,
    CASE WHEN requested_mb < peak_heap_mb THEN 0 ELSE requested_mb - peak_heap_mb END AS unused_mb,
    unused_mb / 1024 * held_ms / 3600000 AS unused_gib_hours
FROM apps
