-- The records of the metric logs.
SELECT
    try_cast(regexp_extract(cells[1], '^[-+]?[0-9]+$') AS BIGINT) AS sampled_ms,
    cells[2] AS executor_id,
    cells[3] AS host,
    try_cast(regexp_extract(cells[4], '^[-+]?[0-9]+$') AS INT) AS heap_mb,
    try_cast(cells[5] AS DOUBLE) AS cpu_load,
    try_cast(regexp_extract(cells[6], '^[-+]?[0-9]+$') AS INT) AS active_tasks,
    cells[7] AS note,
    dt, hour, app_id, cells
FROM csv_rows
WHERE NOT is_header
