SELECT market_id, target_name, model_name, count(*) AS n_scored, max(forecast_date) AS last_date,
       avg(miss) AS mean_error, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
       100 * avg(abs(miss / nullif(actual, 0))) AS mape_pct
FROM (SELECT *, actual - predicted AS miss FROM {read_forecast_files}) WHERE miss IS NOT NULL GROUP BY ALL
