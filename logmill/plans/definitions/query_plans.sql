-- Every start of a SQL execution, with the tables that its plan reads and writes.
SELECT
    app_id,
    execution_id,
    execution_ms,
    [lower(name) FOR name IN regexp_extract_all(plan, 'Scan parquet ([A-Za-z0-9_.]+)', 1)] AS tables_read,
    [lower(name) FOR name IN regexp_extract_all(plan, 'Insert into ([A-Za-z0-9_.]+)', 1)] AS tables_written
FROM (SELECT *, doc ->> '/physicalPlanDescription' AS plan FROM spark_events WHERE event_kind = 'SQLExecutionStart')
