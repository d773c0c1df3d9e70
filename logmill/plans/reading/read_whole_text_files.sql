SELECT content AS value, dt, hour, app_id FROM text_files WHERE kind = 'container' AND content <> ''
