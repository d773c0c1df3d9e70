SELECT
    epoch_ms(finish_ms)::DATE AS finish_date,
    (dt::DATE - epoch_ms(finish_ms)::DATE)::INT AS days_late,
    count(*) AS tasks,
    count(DISTINCT app_id) AS apps
FROM task_ends
WHERE finish_ms IS NOT NULL
GROUP BY ALL
