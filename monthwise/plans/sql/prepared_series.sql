-- Fills, clips and extends a relation named aligned, and keeps the months that are complete in all series.
WITH filled AS (
    SELECT *, coalesce(last_value(reading IGNORE NULLS) OVER (series ORDER BY month_end),
                       last_value(reading IGNORE NULLS) OVER (series ORDER BY month_end DESC)) AS filled_value
    FROM aligned WINDOW series AS (PARTITION BY market_id, series_name)
), series_months AS (
    SELECT market_id, series_name, month_end, strftime(month_end, '%Y-%m') AS month_label,
           least(greatest(filled_value, q[1] - 1.5 * (q[2] - q[1])), q[2] + 1.5 * (q[2] - q[1])) AS obs_value
    FROM filled JOIN (
        SELECT market_id, series_name, quantile_cont(filled_value, [0.25, 0.75]) AS q FROM filled GROUP BY ALL
    ) USING (market_id, series_name)
)
SELECT * FROM {series_history} QUALIFY bool_and(lag_12 IS NOT NULL) OVER (PARTITION BY market_id, month_end)
