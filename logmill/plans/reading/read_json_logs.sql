SELECT doc ->> '/value' AS value, dt, hour, app_id FROM service_records
