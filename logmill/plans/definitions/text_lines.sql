-- The lines of those files.
SELECT
    kind, path, dt, hour, app_id, file_bytes,
    generate_subscripts(ended_lines, 1) AS line_no,
    rtrim(unnest(ended_lines), chr(13) || chr(10)) AS line
FROM (
    SELECT
        * EXCLUDE (content),
        strlen(content) AS file_bytes,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS ended_lines
    FROM text_files
)
