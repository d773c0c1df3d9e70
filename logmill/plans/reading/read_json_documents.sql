SELECT
    doc ->> '/step' AS step,
    doc ->> '/status' AS status,
    try_cast(regexp_extract((doc -> '/rows_written')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS rows_written,
    dt, hour, app_id
FROM (
    SELECT
        dt, hour, app_id,
        unnest(CASE
            WHEN NOT json_valid(content) THEN [NULL::JSON]
            WHEN regexp_matches(content, '^\s*\[') THEN json_extract(content, '$[*]')
            ELSE [content::JSON]
        END) AS doc
    FROM text_files
    WHERE kind = 'report' AND regexp_matches(content, '\S')
)
