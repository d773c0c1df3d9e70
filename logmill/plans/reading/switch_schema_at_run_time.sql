SELECT
    load_name, "position", column_name,
    (SELECT count(*) FROM service_records) AS row_count,
    (SELECT count(doc ->> ('/' || column_name)) FROM service_records) AS non_null_count
FROM (
    VALUES
        ('original', 1, 'value'), ('original', 2, 'level'),
        ('changed', 1, 'value'), ('changed', 2, 'ts'),
        ('cleared', 1, 'value'),
        ('restored', 1, 'value'), ('restored', 2, 'level')
) AS loads (load_name, "position", column_name)
