SELECT dt, hour, app_id, task_id, reason, disk_spilled AS disk_bytes_spilled
FROM task_ends
WHERE app_id <> 'application_1646092800000_0002'
    AND NOT ends_with(app_id, '_1')
    AND (reason <> 'Success' OR (hour::INT < 8 AND disk_spilled > 0))
