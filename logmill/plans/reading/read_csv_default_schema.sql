SELECT cells[1] AS value, dt, hour, app_id FROM csv_rows
