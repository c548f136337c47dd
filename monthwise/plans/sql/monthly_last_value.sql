WITH readings AS {monthly_readings}
SELECT market_id, series_name, last_day(month_start) AS month_end, obs_value
FROM (
    SELECT market_id, series_name,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM readings GROUP BY market_id, series_name
) LEFT JOIN readings USING (market_id, series_name, month_start)
