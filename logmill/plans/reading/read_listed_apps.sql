SELECT line AS value, dt, hour, app_id
FROM text_lines
WHERE kind = 'container' AND app_id IN (
    'application_1646092800000_0001', 'application_1646092800000_0003', 'application_1646179200000_0005',
    'trial[8]', 'application_*'
)
