SELECT
    rtrim(unnest(regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '[^\n]*\n|[^\n]+')), chr(10)) AS value,
    dt, hour, app_id
FROM text_files
WHERE kind = 'container'
