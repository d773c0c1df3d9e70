SELECT doc ->> '/ts' AS ts, doc ->> '/level' AS level, doc ->> '/value' AS value, dt, hour, app_id FROM service_records
