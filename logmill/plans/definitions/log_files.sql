-- The files that are read, with their partition columns in UTC.
SELECT
    kind,
    path,
    strftime(make_timestamp(epoch_us(modified_at)), '%Y-%m-%d') AS dt,
    strftime(make_timestamp(epoch_us(modified_at)), '%H') AS hour,
    regexp_replace(
        CASE
            WHEN contains(path, '/') THEN split_part(path, '/', 1)
            ELSE regexp_replace(path, '\.(lz4|snappy|zstd|lzf|gz|bz2)$', '')
        END,
        '^eventlog_v2_', ''
    ) AS app_id
FROM listed_files
WHERE reason IS NULL
