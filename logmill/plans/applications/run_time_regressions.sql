SELECT *, duration_ms / nullif(baseline_ms, 0) AS slowdown
FROM (
    SELECT
        app_id,
        app_name,
        end_ms - start_ms AS duration_ms,
        quantile_cont(end_ms - start_ms, 0.5) OVER (
            PARTITION BY app_name ORDER BY start_ms, app_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        ) AS baseline_ms
    FROM app_lifetimes
    WHERE app_name IS NOT NULL AND end_ms >= start_ms
)
