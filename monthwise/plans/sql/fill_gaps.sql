SELECT market_id, series_name, month_end, coalesce(earlier, later) AS filled_value,
       CASE WHEN obs_value IS NOT NULL THEN 'observed' WHEN earlier IS NOT NULL THEN 'forward'
            WHEN later IS NOT NULL THEN 'backward' ELSE 'none' END AS fill_kind
FROM (
    SELECT *, last_value(obs_value IGNORE NULLS) OVER (series ORDER BY month_end) AS earlier,
           last_value(obs_value IGNORE NULLS) OVER (series ORDER BY month_end DESC) AS later
    FROM {monthly_last_value} WINDOW series AS (PARTITION BY market_id, series_name)
)
