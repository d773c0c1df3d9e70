-- The lines that start a record in the container logs.
SELECT
    path, dt, app_id, line_no, part.level, part.logger, part.message,
    epoch_ms(try_strptime('20' || part.clock, '%Y/%m/%d %H:%M:%S')) AS logged_ms
FROM (
    SELECT
        *,
        regexp_extract(
            line,
            '^(\d\d/\d\d/\d\d \d\d:\d\d:\d\d) (TRACE|DEBUG|INFO|WARN|ERROR|FATAL) ([^ :]+): (.*)$',
            ['clock', 'level', 'logger', 'message']
        ) AS part
    FROM text_lines
    WHERE kind = 'container'
)
WHERE logged_ms IS NOT NULL
