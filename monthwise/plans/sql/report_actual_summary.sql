SELECT market_id, target_name, model_name, count(actual) AS n_values, avg(actual) AS mean_value,
       stddev_samp(actual) AS std_value, min(actual) AS min_value, quantile_cont(actual, 0.25) AS q1,
       quantile_cont(actual, 0.5) AS median_value, quantile_cont(actual, 0.75) AS q3, max(actual) AS max_value
FROM {read_forecast_files} GROUP BY ALL
