-- The last finite value of every series month that has a row.
SELECT market_id, series_name, date_trunc('month', obs_date)::DATE AS month_start,
       last(obs_value ORDER BY obs_date, loaded_at, obs_value) FILTER (isfinite(obs_value)) AS obs_value
FROM indicator_values WHERE obs_date IS NOT NULL GROUP BY ALL
