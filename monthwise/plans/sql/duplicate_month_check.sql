SELECT market_id, series_name, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT obs_date) AS n_dates, count(DISTINCT loaded_at) AS n_loads,
       count(DISTINCT obs_value) FILTER (isfinite(obs_value)) AS n_values,
       min(obs_value) FILTER (isfinite(obs_value)) AS min_value,
       max(obs_value) FILTER (isfinite(obs_value)) AS max_value, n_values > 1 AS is_conflict
FROM indicator_values WHERE obs_date IS NOT NULL
GROUP BY market_id, series_name, month_start HAVING count(*) > 1
