SELECT line AS value, dt, hour, app_id FROM text_lines WHERE kind = 'container'
