SELECT market_id, series_name, count(*) AS n_rows, count(*) - count(obs_date) AS n_undated,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(date_diff('month', first_date, last_date) + 1, 0) AS n_months,
       count(DISTINCT last_day(obs_date)) FILTER (isfinite(obs_value)) AS n_valued_months,
       n_months >= 12 AS has_history
FROM indicator_values GROUP BY market_id, series_name
