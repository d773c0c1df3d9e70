SELECT
    dt,
    entry.key AS field,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS kind,
    count(*) AS records,
    count(DISTINCT app_id) AS apps
FROM service_records, json_each(doc) AS entry
GROUP BY ALL
