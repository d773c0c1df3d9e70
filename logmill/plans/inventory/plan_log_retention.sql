WITH entries AS (
    SELECT
        split_part(path, '/', 1) AS entry,
        count(*) AS files,
        sum(size_bytes)::BIGINT AS bytes,
        make_timestamp(max(epoch_us(modified_at))) AS last_modified,
        bool_or(regexp_matches(path, '\.inprogress(/|$)')) AS unfinished
    FROM event_log_files
    GROUP BY entry
)
SELECT
    entry, files, bytes, last_modified,
    CASE
        WHEN unfinished THEN 'in_progress'
        WHEN last_modified < TIMESTAMP '2022-11-03' THEN 'expired'
        WHEN sum(bytes) OVER (ORDER BY unfinished DESC, last_modified DESC, entry) > sum(bytes) OVER () // 2
            THEN 'over_budget'
        ELSE 'keep'
    END AS verdict
FROM entries
