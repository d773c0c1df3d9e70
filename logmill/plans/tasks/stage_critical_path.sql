WITH RECURSIVE completions AS (
    SELECT
        app_id,
        list_transform(
            json_extract(doc -> '/Stage Info', ['/Stage ID', '/Submission Time', '/Completion Time']),
            lambda number: try_cast(regexp_extract(number::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        ) AS numbers,
        try_cast(numbers[1] AS INT) AS stage_id,
        numbers[3] - numbers[2] AS took_ms,
        try_cast(doc -> '/Stage Info/Parent IDs' AS INT[]) AS parents
    FROM spark_events
    WHERE event_kind = 'StageCompleted'
), stages AS (
    SELECT app_id, stage_id, greatest(coalesce(max(took_ms), 0), 0) AS duration_ms
    FROM completions
    WHERE stage_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT DISTINCT * FROM (SELECT app_id, stage_id, unnest(parents) AS parent FROM completions) WHERE parent < stage_id
), chains AS (
    SELECT app_id, stage_id, duration_ms AS path_ms, 1 AS depth FROM stages
    UNION ALL
    SELECT stages.app_id, stages.stage_id, max(path_ms + duration_ms), depth + 1
    FROM chains
    JOIN links ON links.app_id = chains.app_id AND links.parent = chains.stage_id
    JOIN stages ON stages.app_id = links.app_id AND stages.stage_id = links.stage_id
    GROUP BY stages.app_id, stages.stage_id, depth
), best AS (
    SELECT app_id, stage_id, max(path_ms) AS path_ms, max(depth) AS depth FROM chains GROUP BY ALL
), critical AS (
    SELECT links.app_id, links.stage_id, first(parent ORDER BY path_ms DESC, parent) AS critical_parent
    FROM links JOIN best ON best.app_id = links.app_id AND best.stage_id = links.parent
    GROUP BY ALL
)
SELECT app_id, stage_id, duration_ms, path_ms, depth, critical_parent
FROM stages JOIN best USING (app_id, stage_id) LEFT JOIN critical USING (app_id, stage_id)
